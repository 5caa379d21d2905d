"""Forecast of the rolling-year loss and patient-clinic pairs (the plan).

For a plan starting in month ``S`` the base is the timely cube rows of the
twelve service months before ``S``.  For each report month ``R`` of the plan
year (``k`` = 1..12) and each segment of the base:

* remaining actuals: pairs and losses of the base rows still inside ``R``'s
  trailing year;
* plan pairs  = remaining pairs + k/12 * base pairs;
* plan losses = remaining loss + k/12 * base loss * (1 + uplift).

Which base rows count as "still inside" is the ``mode``:

* ``"month_of_year"`` keeps rows whose month number exceeds ``R``'s month
  number, the rule the published plans use (for a July start it keeps 5
  months in July and 11 in January);
* ``"chronological"`` keeps rows with ``registry_month > R - 12 months``,
  a true trailing window.  Both agree for a January start.

Either way a row counts for ``R`` iff ``key(m) > threshold(R)``, so a pair
counts iff its largest key exceeds the threshold.  The remaining actuals are
therefore computed from per-pair maxima and per-month sums, expanded over
at most twelve report months, instead of crossing every base row with the
calendar and counting distinct pairs twelve times.  Several plan starts are
built in one job without repeating rows per start: a pair's set of months
(bounded by the calendar) tells which starts' base years it falls in.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, month_start
from claimcost.functions.dates import lit_date, month_index, month_sequence, months_between_starts
from claimcost.functions.measures import LOSSES
from claimcost.operators.cube import timely
from claimcost.operators.metrics import dealt_out

# Keys of the base-year totals, and the segment of the remaining actuals.
BASE_KEYS = ("service_type_id", "region", "gwp_holding_size_cluster", "clinic_legal_id", "price_category")
SEGMENT_KEYS = ("gwp_holding_size_cluster", "region", "price_category", "service_type_id", "service_type",
                "clinic_legal_title", "clinic_legal_id")
PLAN_COLUMNS = (
    "report_month", "holding_id", "holding_name", "gwp_holding_size_cluster", "region", "price_category",
    "service_type_id", "service_type", "clinic_legal_title", "priority", "patient_age",
    "unique_patient_clinic_plan", "clinic_legal_id", "loss_plan", "loss_fr_plan", "loss_exp_plan",
    "loss_fr_exp_plan", "patient_clinic_current_month",
)
MODES = ("month_of_year", "chronological")


def plan_name(start) -> str:
    s = month_start(start)
    return f"plan_{s.year}_{s.month:02d}"


def _row_key(mode: str, month: Column) -> Column:
    return F.month(month) if mode == "month_of_year" else month_index(month)


def _threshold(mode: str, report_month: Column) -> Column:
    return F.month(report_month) if mode == "month_of_year" else month_index(report_month) - 12


def plan_base_rows(cube: DataFrame, starts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Timely cube rows of the base years of ``starts``, reduced to the keys plans use.

    The base year of a start ``S`` is the service months ``S - 12 .. S - 1``.
    Rows are not repeated per start: each later step finds the starts a
    month (or a pair's set of months) belongs to.
    """
    starts = _starts(starts)
    lo, hi = add_months(starts[0], -12), add_months(starts[-1], -1)
    rows = timely(cube, rules.grace_months).where(
        (F.col("registry_month") >= lit_date(lo)) & (F.col("registry_month") <= lit_date(hi)))
    keys = sorted(set(BASE_KEYS) | set(SEGMENT_KEYS) | {"patient_id", "registry_month"})
    return rows.select(*keys, *LOSSES)


def _months_per_pair(rows: DataFrame, keys) -> DataFrame:
    """Per slice and pair the set of its months; only keys move, once, in parts that grow in number with the rows."""
    return dealt_out(rows.select(*keys, "patient_id", "registry_month"), "patient_id", "clinic_legal_id") \
        .groupBy(*keys, "patient_id").agg(F.collect_set("registry_month").alias("_ms"))


def _starts(starts) -> list:
    return sorted({month_start(s) for s in starts})


def _in_base(start: Column, month: Column) -> Column:
    return (month >= F.add_months(start, -12)) & (month < start)


def _starts_of_month(starts, month: Column) -> Column:
    """The plan starts whose base year holds ``month`` (at most twelve)."""
    return F.filter(F.array(*[lit_date(s) for s in starts]), lambda s: _in_base(s, month))


def _plan_months(start: Column) -> Column:
    return month_sequence(start, F.add_months(start, 11))


DECIMAL = "decimal(38,2)"


def _no_losses():
    return [F.lit(None).cast(DECIMAL).alias(c) for c in LOSSES]


def base_totals(rows: DataFrame, starts) -> DataFrame:
    """Per plan start and base key: distinct (patient, clinic) pairs (NULL members count) and loss sums.

    A pair counts for a start when one of its months lies in that start's
    base year, found from the pair's set of months (bounded by the
    calendar), so rows are never repeated per start.
    """
    starts = _starts(starts)
    candidates = F.array(*[lit_date(s) for s in starts])
    per_pair = _months_per_pair(rows, BASE_KEYS)
    pairs = per_pair.select(
        F.explode(F.filter(candidates, lambda s: F.exists("_ms", lambda m: _in_base(s, m)))).alias("plan_start"),
        *BASE_KEYS, F.lit(1).cast("long").alias("n"), *_no_losses())
    monthly = rows.groupBy(*BASE_KEYS, "registry_month").agg(*[F.sum(c).alias(c) for c in LOSSES])
    losses = monthly.select(F.explode(_starts_of_month(starts, F.col("registry_month"))).alias("plan_start"),
                            *BASE_KEYS, F.lit(0).cast("long").alias("n"),
                            *[F.col(c).cast(DECIMAL).alias(c) for c in LOSSES])
    return pairs.unionByName(losses).groupBy("plan_start", *BASE_KEYS).agg(
        F.sum("n").cast("long").alias("base_pairs"),
        *[F.sum(c).cast(DECIMAL).alias(f"base_{c}") for c in LOSSES])


def remaining_actuals(rows: DataFrame, starts, mode: str = "month_of_year") -> DataFrame:
    """Per plan start, report month and segment: base pairs and losses still in the window.

    Every segment of a base gets all twelve report months; a month with no
    remaining rows has 0 pairs and NULL losses.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    starts = _starts(starts)
    candidates = F.array(*[lit_date(s) for s in starts])
    keys = ["plan_start", "report_month", *SEGMENT_KEYS]

    def expand(df: DataFrame) -> DataFrame:
        months = F.filter(_plan_months(F.col("plan_start")), lambda r: _threshold(mode, r) < F.col("_key"))
        return df.withColumn("report_month", F.explode(months))

    # Pairs: per (segment, pair) its set of months; per start the largest key
    # of those inside the base year decides the report months it counts in.
    per_pair = _months_per_pair(rows, SEGMENT_KEYS)
    largest = F.transform(candidates, lambda s: F.struct(
        s.alias("plan_start"),
        F.array_max(F.transform(F.filter("_ms", lambda m: _in_base(s, m)), lambda m: _row_key(mode, m)))
        .alias("_key")))
    pair_keys = (per_pair.select(*SEGMENT_KEYS, F.explode(F.filter(largest, lambda e: e["_key"].isNotNull()))
                                 .alias("_e"))
                 .select(*SEGMENT_KEYS, "_e.plan_start", "_e._key"))
    pairs = (expand(pair_keys.groupBy("plan_start", *SEGMENT_KEYS, "_key").agg(F.count(F.lit(1)).alias("n")))
             .select(*keys, F.col("n").cast("long").alias("n"), *_no_losses()))
    # Losses: per (segment, month) sums, for the starts whose base holds the month.
    monthly = (rows.groupBy(*SEGMENT_KEYS, "registry_month").agg(*[F.sum(c).alias(c) for c in LOSSES])
               .withColumn("plan_start", F.explode(_starts_of_month(starts, F.col("registry_month"))))
               .withColumn("_key", _row_key(mode, F.col("registry_month"))))
    losses = expand(monthly).select(*keys, F.lit(0).cast("long").alias("n"),
                                    *[F.col(c).cast(DECIMAL).alias(c) for c in LOSSES])
    # Every segment of a base gets all twelve months, even with nothing remaining.
    grid = (monthly.select("plan_start", *SEGMENT_KEYS).distinct()
            .withColumn("report_month", F.explode(_plan_months(F.col("plan_start"))))
            .select(*keys, F.lit(0).cast("long").alias("n"), *_no_losses()))
    # One aggregation over the three parts (grouping treats NULL keys as values; no join).
    return grid.unionByName(pairs).unionByName(losses).groupBy(*keys).agg(
        F.sum("n").cast("long").alias("remaining_pairs"),
        *[F.sum(c).cast(DECIMAL).alias(f"remaining_{c}") for c in LOSSES])


def uplift(rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for service_type, u in rules.uplift_by_service_type.items():
        cond = F.col("service_type_id") == service_type
        expr = F.when(cond, F.lit(u)) if expr is None else expr.when(cond, F.lit(u))
    return (expr.otherwise(F.lit(rules.default_uplift)) if expr is not None
            else F.lit(rules.default_uplift)).cast("double")


def plan_rows(rows: DataFrame, starts, mode: str = "month_of_year", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The plan rows, with ``plan_start``: remaining actuals blended with the base.

    Remaining actuals are matched to base totals on the five base keys with
    plain equality, so a NULL key matches nothing and its row's forecast is
    NULL.
    """
    actual = remaining_actuals(rows, starts, mode)
    base = base_totals(rows, starts)
    joined = actual.join(base, ["plan_start", *BASE_KEYS], "left")
    k = (months_between_starts(F.col("report_month"), F.col("plan_start")) + 1).cast("double")
    weight = k / F.lit(12.0)
    growth = F.lit(1.0) + uplift(rules)
    plan_pairs = F.col("remaining_pairs").cast("double") + weight * F.col("base_pairs").cast("double")
    plan_losses = [
        (F.coalesce(F.col(f"remaining_{c}"), F.lit(0)).cast("double")
         + weight * F.col(f"base_{c}").cast("double") * growth).alias(f"{c}_plan")
        for c in LOSSES]
    return joined.select(
        "plan_start", "report_month",
        F.lit(None).cast("bigint").alias("holding_id"),
        F.lit(None).cast("string").alias("holding_name"),
        "gwp_holding_size_cluster", "region", "price_category", "service_type_id", "service_type",
        "clinic_legal_title",
        F.lit(None).cast("int").alias("priority"),
        F.lit(None).cast("int").alias("patient_age"),
        plan_pairs.alias("unique_patient_clinic_plan"),
        "clinic_legal_id",
        *plan_losses,
        F.lit(None).cast("string").alias("patient_clinic_current_month"),
    )


def plan(cube: DataFrame, start, mode: str = "month_of_year", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The plan for the year starting ``start``, in the stored plan layout."""
    return plan_rows(plan_base_rows(cube, [start], rules), [start], mode, rules).select(*PLAN_COLUMNS)


def plan_calendar_year(cube: DataFrame, year: int = 2022, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return plan(cube, dt.date(year, 1, 1), "month_of_year", rules)


def plan_midyear(cube: DataFrame, year: int = 2022, mode: str = "month_of_year",
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    return plan(cube, dt.date(year, 7, 1), mode, rules)


def plan_order(plans: dict[str, DataFrame]) -> DataFrame:
    """Rows of several plans in report order: by plan, month, then size class as text, NULLs last.

    ``order_group`` numbers the distinct pairs of month and size class of a
    plan in that order.  The numbers come from the few distinct pairs, not
    from a window over all rows.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("plan"), "*") for name, df in plans.items()])
    keys = [F.col("report_month").asc_nulls_last(), F.col("gwp_holding_size_cluster").asc_nulls_last()]
    groups = (rows.select("plan", "report_month", "gwp_holding_size_cluster").distinct()
              .withColumn("order_group", F.row_number().over(Window.partitionBy("plan").orderBy(*keys)))
              .select(F.col("plan").alias("_plan"), F.col("report_month").alias("_month"),
                      F.col("gwp_holding_size_cluster").alias("_size"), "order_group"))
    numbered = rows.join(groups, (F.col("plan") == F.col("_plan")) & F.col("report_month").eqNullSafe(F.col("_month"))
                         & F.col("gwp_holding_size_cluster").eqNullSafe(F.col("_size")))
    return numbered.select("plan", "order_group", *[c for c in rows.columns if c != "plan"]).orderBy("plan", "order_group")
