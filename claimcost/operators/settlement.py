"""What unfinished and young months will still cost, from how registries were finished before.

Claims are first added up per registry and service month.  Registries are
joined to these sums, not to the claim rows, and what is learned from them is
a table with a row per month or day of the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, month_start, to_date
from claimcost.functions.dates import first_of_month, lit_date, months_between_starts
from claimcost.operators import lookups as L
from claimcost.operators.claims import in_scope
from claimcost.operators.joins import lookup
from claimcost.sources.tables import Sources

PRICE = "registry_record_total_price"
_MONEY = "decimal(38,2)"


def registry_month_sums(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope claim rows and their billed cost per registry and service month, with the registry's dates."""
    holdings = L.eligible_holdings(src.table("holding_profiles")).select(F.col("id").alias("holding_id"))
    claims = in_scope(src.table("claim_records"), rules).join(
        lookup(holdings, src.bounded("holding_profiles", limit=rules.max_broadcast_bytes)), "holding_id", "left_semi")
    sums = claims.groupBy("registry_id", first_of_month(F.col("registry_record_date")).alias("registry_month")).agg(
        F.count(F.lit(1)).alias("claim_rows"), F.coalesce(F.sum(PRICE), F.lit(0)).cast(_MONEY).alias("loss"))
    registries = src.table("registry_batches")
    months = L.registry_finalization_months(registries)
    dates = registries.withColumnRenamed("id", "registry_id")
    return sums.join(dates, "registry_id").join(months, "registry_id")


def ultimate_loss(sums: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Final cost of every finished service month, projected by how earlier months grew at the same age (chain ladder).

    The growth from one age to the next is that of all months old enough to
    show it, taken together; a month's completion factor chains the growth it
    still has ahead.
    """
    last = add_months(month_start(to_date(as_of)), -1)
    month = F.col("registry_month")
    age = months_between_starts(lit_date(last), month)
    lag = F.greatest(months_between_starts(F.col("registry_finalized_date"), month), F.lit(0))
    known = sums.where(month <= lit_date(last))
    cells = known.groupBy("registry_month", F.when(F.col("is_finished_at").isNotNull(), lag).alias("age")).agg(
        F.sum("loss").alias("loss"))
    # A row for every age that a month has reached, whether or not cost was finalized at it.
    ages = known.select("registry_month").distinct().select(
        "registry_month", F.explode(F.sequence(F.lit(0), age)).alias("age"), F.lit(0).cast(_MONEY).alias("loss"))
    by_age = Window.partitionBy("registry_month").orderBy("age")
    grown = (cells.where(F.col("age") <= age).unionByName(ages).groupBy("registry_month", "age").agg(F.sum("loss").alias("loss"))
             .withColumn("total", F.sum("loss").over(by_age).cast(_MONEY)).withColumn("next", F.lead("total").over(by_age)))
    growth = grown.where(F.col("next").isNotNull()).groupBy("age").agg(
        F.sum("next").cast("double").alias("after"), F.sum("total").cast("double").alias("before")).select(
        "age", F.coalesce(F.try_divide("after", "before"), F.lit(1.0)).alias("growth"))
    # One row per month of age in all, so a single task may chain them.
    ahead = Window.orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    factors = growth.select(F.col("age").alias("age_months"), F.product("growth").over(ahead).alias("factor"))
    factor = F.when(F.col("age_months") > 0, F.coalesce("factor", F.lit(1.0)))
    return (grown.where(F.col("next").isNull()).select("registry_month", F.col("age").alias("age_months"), "total")
            .join(factors, "age_months", "left")
            .select("registry_month", "age_months", F.col("total").alias("finalized_loss"), factor.alias("completion_factor"),
                    (F.col("total").cast("double") * factor).alias("final_loss")))


def finishing_curve(sums: DataFrame, cutoff: dt.date) -> DataFrame:
    """Share of claim rows whose registry is still unfinished ``day`` days after upload (Kaplan-Meier).

    Only what was known before ``cutoff`` counts: registries uploaded by then,
    and whether they were finished by then.  The last row is the share that
    stays open for good.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    finished = F.coalesce(F.col("is_finished_at") < end, F.lit(False))
    day = F.greatest(F.datediff(F.when(finished, F.col("is_finished_at")).otherwise(end), F.col("created_at")), F.lit(0))
    days = sums.where(F.col("created_at") < end).groupBy(day.alias("day")).agg(
        F.sum("claim_rows").alias("rows"), F.sum(F.when(finished, F.col("claim_rows")).otherwise(0)).alias("finished"))
    # A row per day of age at most, so a single task may accumulate them.
    at_risk = F.sum("rows").over(Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = 1 - F.col("finished") / F.col("at_risk")
    return (days.withColumn("at_risk", at_risk)
            .select("day", F.product(stays).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
                    .alias("open_share")))


def late_cost_to_come(sums: DataFrame, cutoff, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cost that waited in open registries at ``cutoff``, how much of it was expected to end up late, and what did.

    A registry that has been open for some days finishes with a chance read
    off the finishing curve.  It is late if it finishes after the month that
    follows the service month, or arrived after that month already.
    """
    cutoff = to_date(cutoff)
    end = F.lit(cutoff).cast("timestamp_ntz")
    finish = F.col("is_finished_at")
    month = F.col("registry_month")
    waiting = sums.where((F.col("created_at") < end) & (finish.isNull() | (finish >= end)))
    # The last day on which finishing is still in time; none if the registry itself came too late.
    deadline = F.last_day(F.add_months(month, rules.grace_months))
    arrived = F.greatest(F.col("created_at").cast("date"), F.when(F.col("recieved_date") < lit_date(cutoff), F.col("recieved_date")))
    today = F.datediff(end, F.col("created_at"))
    waiting = waiting.withColumn("today", today).withColumn("in_time_until", F.when(
        arrived > deadline, F.col("today")).otherwise(F.greatest(F.datediff(deadline, F.col("created_at")), F.col("today"))))
    curve = finishing_curve(sums, cutoff)
    # The curve has at most a row per day, so its steps fit into one value.
    steps = curve.agg(F.sort_array(F.collect_list(F.struct("day", "open_share"))).alias("steps"))

    def open_at(day: str):
        before = F.filter("steps", lambda step: step["day"] <= F.col(day))
        return F.coalesce(F.try_element_at(before, F.lit(-1))["open_share"], F.lit(1.0))

    rows = waiting.join(F.broadcast(steps))
    for_good = F.coalesce(F.try_element_at("steps", F.lit(-1))["open_share"], F.lit(1.0))
    chance = F.coalesce(F.try_divide(open_at("in_time_until") - for_good, open_at("today")), F.lit(0.0))
    timely = F.col("registry_finalized_date") <= F.add_months(month, rules.grace_months)

    def part(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("loss"))), F.lit(0)).cast(_MONEY)

    return rows.withColumn("chance", chance).groupBy("registry_month").agg(
        F.sum("claim_rows").cast("long").alias("open_rows"), F.sum("loss").cast(_MONEY).alias("open_loss"),
        F.sum(F.col("loss").cast("double") * F.col("chance")).alias("expected_late_loss"),
        part(finish.isNotNull() & timely).alias("timely_loss"), part(finish.isNotNull() & ~timely).alias("late_loss"),
        part(finish.isNull()).alias("unfinished_loss"))
