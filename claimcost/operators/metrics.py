"""The average bill: loss per distinct patient-clinic pair, rolling and monthly.

The rolling average bill of report month ``R`` adds the loss of service
months ``R-11 .. R`` and counts the distinct (patient, clinic) pairs seen in
them.  Pairs are recounted at the requested grain; averages are never
averaged.

Computed straight from the cube, without repeating rows twelve times:

* loss: monthly sums (a small table) expanded over the twelve report months
  each month feeds;
* pairs: one row per (slice, pair) with the service months it appears in as
  bits of one number for each method; a pair counts for a report month if its
  number shares a bit with that month's window.

Slices by several dimensions are taken from rows that are already dealt out by
pair, so the cube moves once, whatever the number of dimensions.

Late claims are either included (method ``all``) or cut off (``timely``:
finalized no later than the month after service).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, to_date
from claimcost.functions.dates import lit_date, month_sequence, months_between_starts
from claimcost.functions.measures import current_month_key, ratio
from claimcost.operators.cube import is_timely
from claimcost.operators.lookups import registry_finalization_months
from claimcost.operators.rolling import report_window

METHODS = ("all", "timely")
# Dimensions the average bill is sliced by, one at a time.
DIMENSIONS = ("service_type_id", "region", "gwp_holding_size_cluster", "price_category", "patient_age",
              "priority")
PLAN_DIMENSIONS = ("service_type_id", "region", "gwp_holding_size_cluster", "price_category")


def _timely_flag(rules: Rules) -> Column:
    return F.col("registry_finalized_date").isNotNull() & is_timely(rules.grace_months)


def _stack_methods(df: DataFrame, methods, rules: Rules) -> DataFrame:
    """One copy of each row per method it belongs to (``timely`` only for timely rows)."""
    flag = _timely_flag(rules)
    options = [F.when(flag, F.lit(m)) if m == "timely" else F.lit(m) for m in methods]
    return df.withColumn("method", F.explode(F.filter(F.array(*options), lambda x: x.isNotNull())))


def dimension_slices(df: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """One copy of each row per dimension: ``dimension`` and the value as text."""
    slices = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
                       for d in dims])
    return df.withColumn("_slice", F.explode(slices)).select("*", "_slice.dimension", "_slice.dimension_value") \
        .drop("_slice")


# Cube rows that a task slices by all dimensions at a time.
ROWS_PER_TASK = 100_000


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with the same keys together, in as many parts as it takes for each to be sliced in memory."""
    return rows.repartition(max(8, -(-rows.count() // ROWS_PER_TASK)), *keys)


# Months in one 64-bit number; a longer history takes several.
MONTHS_PER_WORD = 60


def _month_bits(first: dt.date, count: int) -> list[Column]:
    """``registry_month`` as a bit in one of the numbers that hold ``count`` months from ``first`` on."""
    place = months_between_starts(F.col("registry_month"), lit_date(first))
    one = F.lit(1).cast("long")
    return [F.when(place.between(start, start + MONTHS_PER_WORD - 1), F.call_function("shiftleft", one, place - start))
            .otherwise(F.lit(0).cast("long")) for start in range(0, count, MONTHS_PER_WORD)]


def _in_window(words: list[Column], report: int, months: int) -> Column:
    """Whether the month bits have one in the window of ``months`` that ends with the given report month."""
    window = ((1 << months) - 1) << report
    parts = [window >> (i * MONTHS_PER_WORD) & ((1 << MONTHS_PER_WORD) - 1) for i in range(len(words))]
    return reduce(lambda a, b: a | b, [word.bitwiseAND(F.lit(part).cast("long")) != 0
                                       for word, part in zip(words, parts, strict=True) if part])


def rolling_measures(cube: DataFrame, as_of, by=(), methods=METHODS, rules: Rules = DEFAULT_RULES, dims=()) -> DataFrame:
    """Per method, slice and report month: rolling loss and distinct pairs.

    Slices are the values of the ``by`` columns or, with ``dims``, those of
    each of these columns in turn, as ``dimension`` and ``dimension_value``.
    ``methods`` may also map names of its own to conditions on the rows.
    """
    first, last = report_window(as_of, rules)
    n = rules.window_months
    start = add_months(first, -(n - 1))
    reports = [add_months(first, i) for i in range((last.year - first.year) * 12 + last.month - first.month + 1)]
    conditions = methods if isinstance(methods, dict) else {m: _timely_flag(rules) if m == "timely" else F.lit(True) for m in methods}
    rows = cube.where((F.col("registry_month") >= lit_date(start)) & (F.col("registry_month") <= lit_date(last))) \
        .withColumns({f"_own_{m}": condition for m, condition in conditions.items()})
    own = {m: F.col(f"_own_{m}") for m in methods}
    pair = ["patient_id", "clinic_legal_id"]
    grain, by = list(dims or by), ["dimension", "dimension_value"] if dims else list(by)

    # Pairs: which months each one has, then in which windows it counts.
    bits = _month_bits(start, len(reports) + n - 1)
    words = {(m, i): F.bit_or(F.when(own[m], bit).otherwise(F.lit(0).cast("long"))).alias(f"_{m}_{i}")
             for m in methods for i, bit in enumerate(bits)}
    placed = rows.select(*dict.fromkeys([*grain, *pair, "registry_month", *(f"_own_{m}" for m in methods)]))
    if dims:
        placed = dealt_out(placed, *pair)
    months = placed.groupBy(*dict.fromkeys([*grain, *pair])).agg(*words.values())
    if dims:
        months = dimension_slices(months, dims).groupBy(*by, *pair).agg(
            *[F.bit_or(f"_{m}_{i}").alias(f"_{m}_{i}") for m, i in words])

    def seen(method: str, report: int) -> Column:
        return _in_window([F.col(f"_{method}_{i}") for i in range(len(bits))], report, n)

    counts = months.groupBy(*by).agg(*[F.count(F.when(seen(m, r), 1)).alias(f"_{m}_{r}") for m in methods for r in range(len(reports))])
    pairs = counts.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), lit_date(month).alias("report_month"), F.col(f"_{m}_{r}").alias("n"))
        for m in methods for r, month in enumerate(reports)])).alias("_c")).select(
        "_c.method", *by, "_c.report_month", F.lit(None).cast("decimal(38,2)").alias("loss"), "_c.n").where(F.col("n") > 0)

    # Loss: monthly sums spread over the report months each month feeds.
    sums = rows.groupBy(*grain, "registry_month").agg(*[F.struct(
        F.lit(m).alias("method"), F.sum(F.when(own[m], F.col("loss"))).alias("loss"), F.count(F.when(own[m], 1)).alias("rows"))
        .alias(f"_{m}") for m in methods])
    if dims:
        sums = dimension_slices(sums, dims)
    month = F.col("registry_month")
    loss = (sums.select(*by, "registry_month", F.explode(F.array(*[f"_{m}" for m in methods])).alias("_m"))
            .where(F.col("_m.rows") > 0)
            .select("_m.method", *by, F.explode(month_sequence(F.greatest(month, lit_date(first)), F.least(
                F.add_months(month, n - 1), lit_date(last)))).alias("report_month"),
                F.col("_m.loss").cast("decimal(38,2)").alias("loss"), F.lit(0).cast("long").alias("n")))
    # One aggregation over both (no join): partial sums combine before the shuffle.
    out = loss.unionByName(pairs).groupBy("method", *by, "report_month").agg(
        F.sum("loss").cast("decimal(38,2)").alias("loss"), F.sum("n").cast("long").alias("pairs"))
    return out.withColumn("avg_bill", ratio(F.col("loss"), F.col("pairs")))


def monthly_measures(cube: DataFrame, as_of, by=(), methods=METHODS, rules: Rules = DEFAULT_RULES, dims=()) -> DataFrame:
    """Per method, slice and report month: loss and pairs of that single month.

    Slices are chosen as in ``rolling_measures``.  Pairs are the distinct
    ``<patient or 0>-<clinic>`` keys, so a NULL patient and patient 0 at one
    clinic are one pair.
    """
    first, last = report_window(as_of, rules)
    rows = cube.where((F.col("registry_month") >= lit_date(first)) & (F.col("registry_month") <= lit_date(last)))
    rows = rows.withColumn("_key", current_month_key(F.col("patient_id"), F.col("clinic_legal_id"))).where(F.col("_key").isNotNull())
    if dims:
        rows = dimension_slices(dealt_out(rows.select(*dims, "registry_month", "registry_finalized_date", "loss", "_key"), "_key"), dims)
        by = ("dimension", "dimension_value")
    out = _stack_methods(rows, methods, rules).groupBy("method", *by, F.col("registry_month").alias("report_month")).agg(
        F.sum("loss").cast("decimal(38,2)").alias("loss"),
        F.count_distinct("_key").alias("pairs"))
    return out.withColumn("avg_bill", ratio(F.col("loss"), F.col("pairs")))


def avg_bill_rolling(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rolling_measures(cube, as_of, (), METHODS, rules).select(
        "method", "report_month", "loss", "pairs", "avg_bill")


def avg_bill_monthly(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly_measures(cube, as_of, (), METHODS, rules).select(
        "method", "report_month", "loss", "pairs", "avg_bill")


def avg_bill_by_dimension(cube: DataFrame, as_of, dims=DIMENSIONS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rolling_measures(cube, as_of, (), METHODS, rules, dims).select(
        "method", "report_month", "dimension", "dimension_value", "loss", "pairs", "avg_bill")


def avg_bill_monthly_by_dimension(cube: DataFrame, as_of, dims=DIMENSIONS,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return monthly_measures(cube, as_of, (), METHODS, rules, dims).select(
        "method", "report_month", "dimension", "dimension_value", "loss", "pairs", "avg_bill")


def avg_bill_methods(cube: DataFrame, as_of, by: str = "service_type_id", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both methods side by side per report month and ``by`` value."""
    def of(method: str, column: str) -> Column:
        return F.max(F.when(F.col("method") == method, F.col(column)))  # one row per method

    return rolling_measures(cube, as_of, (by,), METHODS, rules).groupBy("report_month", by).agg(
        of("all", "loss").alias("loss_all"), of("all", "pairs").alias("pairs_all"),
        of("all", "avg_bill").alias("avg_bill_all"), of("timely", "loss").alias("loss_timely"),
        F.coalesce(of("timely", "pairs"), F.lit(0)).cast("long").alias("pairs_timely"),
        of("timely", "avg_bill").alias("avg_bill_timely"))


def avg_bill_by(cube: DataFrame, as_of, column: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rolling loss, pairs and average bill per method, report month and ``column``."""
    return rolling_measures(cube, as_of, (column,), METHODS, rules).select(
        "method", "report_month", column, "loss", "pairs", "avg_bill")


def top_clinics(clinic_measures: DataFrame, n: int = 10, method: str = "timely") -> DataFrame:
    """Per report month, the ``n`` clinics with the largest rolling loss (ties: smaller id)."""
    w = Window.partitionBy("report_month").orderBy(F.col("loss").desc(), F.col("clinic_legal_id").asc())
    ranked = (clinic_measures.where((F.col("method") == method) & F.col("loss").isNotNull())
              .withColumn("loss_rank", F.row_number().over(w)))
    return ranked.where(F.col("loss_rank") <= n).select(
        "report_month", F.col("loss_rank").cast("int").alias("loss_rank"), "clinic_legal_id", "loss", "pairs",
        "avg_bill")


def avg_bill_yoy(cube: DataFrame, as_of, by: str = "service_type_id", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Year-over-year change of the timely rolling average bill per ``by`` value."""
    cur = rolling_measures(cube, as_of, (by,), ("timely",), rules).select("report_month", by, "avg_bill").alias("c")
    prev = cur.select(F.add_months("report_month", 12).alias("report_month"), by,
                      F.col("avg_bill").alias("avg_bill_prev")).alias("p")
    cond = (F.col("c.report_month") == F.col("p.report_month")) & F.col(f"c.{by}").eqNullSafe(F.col(f"p.{by}"))
    return cur.join(prev, cond, "left").select(
        F.col("c.report_month").alias("report_month"), F.col(f"c.{by}").alias(by),
        F.col("c.avg_bill").alias("avg_bill"), F.col("p.avg_bill_prev").alias("avg_bill_prev"),
        (F.col("c.avg_bill") / F.when(F.col("p.avg_bill_prev") != 0, F.col("p.avg_bill_prev")) - 1)
        .alias("yoy_change"))


def pair_overlap(cube: DataFrame, as_of, by: str = "service_type_id", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per report month, pairs counted more than once when summed across ``by`` values."""
    total = rolling_measures(cube, as_of, (), ("timely",), rules).select("report_month", "pairs")
    per = (rolling_measures(cube, as_of, (by,), ("timely",), rules)
           .groupBy("report_month").agg(F.sum("pairs").alias("pairs_summed")))
    return total.join(per, "report_month", "left").select(
        "report_month", F.col("pairs").alias("pairs_total"),
        F.col("pairs_summed").cast("long").alias("pairs_summed"),
        (F.col("pairs_summed") - F.col("pairs")).cast("long").alias("overlap"))


def forecast_avg_bill(plans: DataFrame, by=()) -> DataFrame:
    """Per plan rows' report month (and ``by``): summed forecast loss over summed forecast pairs."""
    out = plans.groupBy(*by, "report_month").agg(
        F.sum("loss_plan").alias("forecast_loss"),
        F.sum("unique_patient_clinic_plan").alias("forecast_pairs"))
    return out.withColumn("avg_bill", ratio(F.col("forecast_loss"), F.col("forecast_pairs")))


def forecast_by_dimension(plans: DataFrame, dims=PLAN_DIMENSIONS) -> DataFrame:
    sliced = dimension_slices(plans, dims)
    return forecast_avg_bill(sliced, ("plan", "dimension", "dimension_value")).select(
        "plan", "report_month", "dimension", "dimension_value", "forecast_loss", "forecast_pairs", "avg_bill")


def change_drivers(cube: DataFrame, as_of, dims=DIMENSIONS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The yearly change of the timely average bill, split by slice into a use and a price effect.

    The use effect is a slice's change in share of pairs at its mean bill, the
    price effect its change in bill at its mean share.  Over the slices of a
    dimension they add up to the change in the average bill.
    """
    months = 12
    whole = rolling_measures(cube, as_of, (), ("timely",), rules).select("report_month", F.col("pairs").alias("all"))
    slices = rolling_measures(cube, as_of, (), ("timely",), rules, dims).join(whole, "report_month").select(
        "report_month", "dimension", "dimension_value", "pairs", (F.col("pairs") / F.col("all")).alias("share"),
        (F.coalesce(F.col("loss"), F.lit(0)).cast("double") / F.col("pairs")).alias("bill"))
    figures = F.struct("pairs", "share", "bill")
    # Every slice is "now" in its own month and "before" a year later; a grouping brings both together.
    nothing = F.lit(None).cast("struct<pairs:bigint,share:double,bill:double>")
    turns = slices.select("dimension", "dimension_value", F.explode(F.array(
        F.struct("report_month", figures.alias("now"), nothing.alias("before")),
        F.struct(F.add_months("report_month", months).alias("report_month"), nothing.alias("now"), figures.alias("before")))).alias("t"))
    both = turns.groupBy("t.report_month", "dimension", "dimension_value").agg(F.max("t.now").alias("now"), F.max("t.before").alias("before"))
    compared = whole.select("report_month").join(whole.select(F.add_months("report_month", months).alias("report_month")), "report_month")

    def share(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.share"), F.lit(0.0))

    now, before = F.coalesce("now.bill", "before.bill"), F.coalesce("before.bill", "now.bill")
    return both.join(F.broadcast(compared), "report_month").select(
        "report_month", "dimension", "dimension_value", F.coalesce("before.pairs", F.lit(0)).cast("long").alias("pairs_before"),
        F.coalesce("now.pairs", F.lit(0)).cast("long").alias("pairs_now"),
        ((share("now") - share("before")) * (now + before) / 2).alias("use_effect"),
        ((now - before) * (share("now") + share("before")) / 2).alias("price_effect"))


def restatements(enriched: DataFrame, registries: DataFrame, day, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Timely average bills as they were on ``day`` and as they are now, and the cost that arrived or dropped out since.

    A claim that was in time on that day drops out if its registry was
    finished late afterwards.  Both states come from one pass over the claims.
    """
    end = F.lit(to_date(day)).cast("timestamp_ntz")
    finished = F.when(F.col("is_finished_at") < end, F.col("is_finished_at"))
    known = registries.where(F.col("created_at") < end).withColumn("is_finished_at", finished)
    then = registry_finalization_months(known).select("registry_id", F.col("registry_finalized_date").alias("_then"), F.lit(True).alias("_known"))
    cells = enriched.groupBy("registry_id", "registry_month", "registry_finalized_date", "patient_id", "clinic_legal_id").agg(
        F.sum(F.col("registry_record_total_price") * F.col("copies")).alias("loss")).join(then, "registry_id", "left")
    deadline = F.add_months("registry_month", rules.grace_months)
    before = F.coalesce(F.col("_then") <= deadline, F.lit(False))
    now = F.coalesce(F.col("registry_finalized_date") <= deadline, F.lit(False))
    sums = rolling_measures(cells, day, (), {"before": before, "now": now, "arrived": now & F.col("_known").isNull(),
                                             "dropped": before & ~now}, rules)

    def of(method: str, column: str, kind: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("method") == method, F.col(column))), F.lit(0)).cast(kind)

    money = "decimal(38,2)"
    out = sums.groupBy("report_month").agg(
        of("before", "loss", money).alias("loss_before"), of("now", "loss", money).alias("loss_now"),
        of("before", "pairs", "long").alias("pairs_before"), of("now", "pairs", "long").alias("pairs_now"),
        of("arrived", "loss", money).alias("arrived_loss"), of("dropped", "loss", money).alias("dropped_loss"))
    return out.select("report_month", "loss_before", "loss_now", "pairs_before", "pairs_now",
                      ratio(F.col("loss_before"), F.col("pairs_before")).alias("avg_bill_before"),
                      ratio(F.col("loss_now"), F.col("pairs_now")).alias("avg_bill_now"), "arrived_loss", "dropped_loss")


def change_significance(cube: DataFrame, as_of, dims=DIMENSIONS, rules: Rules = DEFAULT_RULES, least_units: int = 30,
                        deviations: float = 1.96) -> DataFrame:
    """Yearly changes of the timely average bill per slice, with the standard error that single patients cause.

    A patient is a unit of its own, and so are a clinic's rows without a
    patient.  The error follows from sums of squares and products over the
    units, so one grouping per unit and one per slice are enough; the cube is
    dealt out by unit once, for all dimensions.
    """
    first, last = report_window(as_of, rules)
    n, month = rules.window_months, F.col("registry_month")
    start = add_months(first, -(n - 1))
    reports = [add_months(first, i) for i in range((last.year - first.year) * 12 + last.month - first.month + 1)]
    rows = dealt_out(cube.where((month >= lit_date(start)) & (month <= lit_date(last)) & _timely_flag(rules)).select(
        *dims, "patient_id", "clinic_legal_id", "registry_month", F.coalesce("loss", F.lit(0)).cast("double").alias("loss"),
        F.when(F.col("patient_id").isNull(), F.col("clinic_legal_id")).alias("_clinic")), "patient_id", "_clinic")
    unit = ["dimension", "dimension_value", "patient_id", "_clinic"]
    # One row per pair, then per unit, with a column for every report month.
    bits = _month_bits(start, len(reports) + n - 1)
    pairs = dimension_slices(rows, dims).groupBy(*unit, "clinic_legal_id").agg(
        *[F.bit_or(bit).alias(f"_w{i}") for i, bit in enumerate(bits)],
        *[F.sum(F.when(month.between(lit_date(add_months(report, -(n - 1))), lit_date(report)), F.col("loss")).otherwise(0.0)).alias(f"_l{r}")
          for r, report in enumerate(reports)])
    words = [F.col(f"_w{i}") for i in range(len(bits))]
    units = pairs.groupBy(*unit).agg(
        *[F.sum(f"_l{r}").alias(f"_l{r}") for r in range(len(reports))],
        *[F.count(F.when(_in_window(words, r, n), 1)).cast("double").alias(f"_p{r}") for r in range(len(reports))])
    # Every report month beside that of a year before.
    years = [F.struct(lit_date(reports[r]).alias("report_month"), *[F.col(f"_{column}{at}").alias(name) for name, column, at in (
        ("a", "l", r), ("p", "p", r), ("b", "l", r - 12), ("q", "p", r - 12))]) for r in range(12, len(reports))]
    if not years:
        years = [F.struct(lit_date(last).alias("report_month"), *[F.lit(0.0).alias(x) for x in "apbq"])]
    turns = units.select("dimension", "dimension_value", F.explode(F.filter(
        F.array(*years), lambda t: (t["p"] > 0) | (t["q"] > 0))).alias("t")).select("dimension", "dimension_value", "t.*")
    products = {x + y: F.sum(F.col(x) * F.col(y)).alias(x + y) for x, y in ("aa", "ap", "pp", "bb", "bq", "qq", "ab", "aq", "pb", "pq")}
    sums = turns.groupBy("dimension", "dimension_value", "report_month").agg(
        *[F.sum(x).alias(x) for x in "apbq"], *products.values(), F.count(F.when(F.col("p") > 0, 1)).alias("units_now"),
        F.count(F.when(F.col("q") > 0, 1)).alias("units_before")).where((F.col("p") > 0) & (F.col("q") > 0))
    c, now, before = F.col, F.col("a") / F.col("p"), F.col("b") / F.col("q")
    variance = ((c("aa") - 2 * now * c("ap") + now * now * c("pp")) / (c("p") * c("p"))
                + (c("bb") - 2 * before * c("bq") + before * before * c("qq")) / (c("q") * c("q"))
                - 2 * (c("ab") - before * c("aq") - now * c("pb") + now * before * c("pq")) / (c("p") * c("q")))
    enough = (c("units_now") >= least_units) & (c("units_before") >= least_units)
    error = F.when(enough, F.sqrt(F.greatest(variance, F.lit(0.0))))
    return sums.select("report_month", "dimension", "dimension_value", c("q").cast("long").alias("pairs_before"),
                       c("p").cast("long").alias("pairs_now"), before.alias("bill_before"), now.alias("bill_now"),
                       error.alias("standard_error"), (F.abs(now - before) > deviations * error).alias("significant"))
