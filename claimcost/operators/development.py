"""How claim cost develops: run-off, late share, totals, vintages and plan back-tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, month_start, to_date
from claimcost.functions.dates import lit_date, month_sequence, months_between_starts
from claimcost.functions.measures import LOSSES, ratio
from claimcost.operators.cube import is_timely
from claimcost.operators.forecast import plan_base_rows, plan_rows
from claimcost.operators.metrics import forecast_avg_bill, rolling_measures
from claimcost.operators.rolling import report_window


def runoff_triangle(cube: DataFrame) -> DataFrame:
    """Loss per service month and months-to-finalization, with its running total."""
    lag = months_between_starts(F.col("registry_finalized_date"), F.col("registry_month"))
    cells = cube.withColumn("lag_months", lag).groupBy("registry_month", "lag_months").agg(
        F.sum("services").cast("long").alias("services"),
        F.sum("loss").cast("decimal(38,2)").alias("loss"))
    w = (Window.partitionBy("registry_month").orderBy(F.col("lag_months").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.when(F.col("lag_months").isNotNull(), F.col("loss"))).over(w)
    return cells.withColumn("cumulative_loss",
                            F.when(F.col("lag_months").isNotNull(), running).cast("decimal(38,2)"))


def late_loss_share(cube: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per service month: timely, late and never-finalized loss and services."""
    fin = F.col("registry_finalized_date")
    classes = {"timely": fin.isNotNull() & is_timely(rules.grace_months),
               "late": fin.isNotNull() & ~is_timely(rules.grace_months),
               "open": fin.isNull()}
    aggs = []
    for name, cond in classes.items():
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("loss"))), F.lit(0)).cast("decimal(38,2)")
                    .alias(f"{name}_loss"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("services"))), F.lit(0)).cast("long")
                    .alias(f"{name}_services"))
    out = cube.groupBy("registry_month").agg(*aggs)
    total = F.col("timely_loss") + F.col("late_loss") + F.col("open_loss")
    return out.select("registry_month", "timely_loss", "late_loss", "open_loss",
                      ratio(F.col("late_loss") + F.col("open_loss"), total).alias("late_share"),
                      "timely_services", "late_services", "open_services")


def monthly_totals(cube: DataFrame, by: str = "service_type_id") -> DataFrame:
    return cube.groupBy("registry_month", by).agg(
        F.sum("services").cast("long").alias("services"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in LOSSES])


def expertise_savings(cube: DataFrame) -> DataFrame:
    """Per service month: the share of billed cost removed by deductible and audit."""
    full = cube.where(F.col("loss").isNotNull() & F.col("loss_fr").isNotNull()
                      & F.col("loss_exp").isNotNull() & F.col("loss_fr_exp").isNotNull())
    out = full.groupBy("registry_month").agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in LOSSES])
    share = {"franchise_share": "loss_fr", "expertise_share": "loss_exp", "combined_share": "loss_fr_exp"}
    return out.select("registry_month", *LOSSES,
                      *[(F.lit(1.0) - ratio(F.col(c), F.col("loss"))).alias(n) for n, c in share.items()])


def avg_bill_vintages(cube: DataFrame, as_of, first_vintage="2021-01-01", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rolling average bill of each report month as it stood at each later month start.

    Vintage ``V`` sees the cube rows finalized before ``V`` and report
    months before ``V``.  A pair counts at (``V``, ``R``) once one of its
    rows in ``R``'s window is finalized before ``V``: with ``f`` the earliest
    such finalization, from vintage ``max(f, R) + 1 month`` on.  So per pair
    only that threshold is needed for each covered report month (computed
    from the pair's calendar-bounded list of months), and pairs are counted
    per (report month, threshold) and accumulated over vintages; no row is
    repeated per vintage.  Losses come from (service month, finalization
    month) sums, a table bounded by the calendar.
    """
    first_v = month_start(to_date(first_vintage))
    last_v = month_start(to_date(as_of))
    first_r, _ = report_window(as_of, rules)
    n = rules.window_months
    fin, m = F.col("registry_finalized_date"), F.col("registry_month")
    last_r = F.add_months(lit_date(last_v), -1)
    rows = cube.where(fin.isNotNull() & (fin < lit_date(last_v))
                      & (m >= lit_date(add_months(first_r, -(n - 1)))) & (m < lit_date(last_v)))

    def report_months(month: Column) -> Column:
        return month_sequence(F.greatest(month, lit_date(first_r)), F.least(F.add_months(month, n - 1), last_r))

    def vintages_from(threshold: Column) -> Column:
        return month_sequence(F.greatest(F.add_months(threshold, 1), lit_date(first_v)), lit_date(last_v))

    loss = (rows.groupBy("registry_month", "registry_finalized_date").agg(F.sum("loss").alias("loss"))
            .withColumn("report_month", F.explode(report_months(m)))
            .withColumn("vintage", F.explode(vintages_from(F.greatest(fin, F.col("report_month")))))
            .groupBy("vintage", "report_month").agg(F.sum("loss").cast("decimal(38,2)").alias("loss")))

    months = (rows.groupBy("patient_id", "clinic_legal_id", "registry_month")
              .agg(F.min("registry_finalized_date").alias("f"))
              .groupBy("patient_id", "clinic_legal_id")
              .agg(F.collect_list(F.struct(F.col("registry_month").alias("m"), "f")).alias("ms")))
    covered = F.array_distinct(F.flatten(F.transform("ms", lambda x: report_months(x["m"]))))

    def earliest(r: Column) -> Column:
        inside = F.filter("ms", lambda x: (x["m"] <= r) & (F.add_months(x["m"], n - 1) >= r))
        return F.aggregate(inside, F.lit(None).cast("date"), lambda acc, x: F.least(acc, x["f"]))

    thresholds = F.transform(covered, lambda r: F.struct(r.alias("report_month"),
                                                         F.greatest(r, earliest(r)).alias("t")))
    pairs = (months.select(F.explode(thresholds).alias("e")).select("e.report_month", "e.t")
             .groupBy("report_month", "t").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("vintage", F.explode(vintages_from(F.col("t"))))
             .groupBy("vintage", "report_month").agg(F.sum("n").cast("long").alias("pairs")))
    return (loss.join(pairs, ["vintage", "report_month"], "left")
            .select("vintage", "report_month", "loss", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"))
            .withColumn("avg_bill", ratio(F.col("loss"), F.col("pairs"))))


def plan_backtest(cube: DataFrame, as_of, first_start="2021-01-01", last_start="2022-07-01",
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast against actual timely rolling average bill for every plan start month.

    All plans are built in one job: each pair's set of months (or each
    month's sums) is matched to the starts whose base year holds them.
    """
    starts = []
    s = month_start(to_date(first_start))
    while s <= month_start(to_date(last_start)):
        starts.append(s)
        s = add_months(s, 1)
    rows = plan_rows(plan_base_rows(cube, starts, rules), starts, "chronological", rules)
    forecast = forecast_avg_bill(rows, ("plan_start",)).select(
        "plan_start", "report_month", F.col("avg_bill").alias("forecast_avg_bill"))
    actual = (rolling_measures(cube, as_of, (), ("timely",), rules)
              .select("report_month", F.col("avg_bill").alias("actual_avg_bill")))
    limit = lit_date(month_start(to_date(as_of)))
    return (forecast.where(F.col("report_month") < limit).join(actual, "report_month", "left")
            .select("plan_start", "report_month", "forecast_avg_bill", "actual_avg_bill",
                    (F.col("forecast_avg_bill") / F.when(F.col("actual_avg_bill") != 0, F.col("actual_avg_bill"))
                     - 1).alias("error")))
