"""Rolling twelve-month series: every cube row repeated for the report months it covers.

A cube row of service month ``m`` belongs to every report month ``R`` whose
trailing year ``R-11 .. R`` contains ``m``, i.e. ``R = m .. m+11``.  Report
months run from the first full window up to the month before ``as_of``.
Repeating rows (rather than a window function) keeps the series sliceable:
distinct patient-clinic pairs can be recounted at any grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, month_start, to_date
from claimcost.functions.dates import lit_date, month_sequence
from claimcost.functions.measures import current_month_key
from claimcost.operators.cube import timely

SERIES_COLUMNS = (
    "report_month", "holding_id", "holding_name", "gwp_holding_size_cluster", "region",
    "price_category", "service_type_id", "service_type", "clinic_legal_title", "priority",
    "patient_age", "patient_id", "clinic_legal_id", "loss", "loss_fr", "loss_exp", "loss_fr_exp",
    "patient_clinic_current_month",
)


def report_window(as_of, rules: Rules = DEFAULT_RULES):
    """First and last report month for a snapshot taken on ``as_of``."""
    last = add_months(month_start(to_date(as_of)), -1)
    return rules.first_report_month, last


def expand_rolling_months(cube: DataFrame, first, last, months: int = 12) -> DataFrame:
    """Repeat each row for the report months ``first..last`` its service month falls in.

    Rows whose service month cannot reach the report range are filtered out
    before the expansion (a filter on ``registry_month`` that reaches the
    scan, and prunes partitions of a stored cube); the kept rows get the
    clipped month sequence, never an empty or reversed one.
    """
    lo = lit_date(add_months(first, -(months - 1)))
    hi = lit_date(last)
    kept = cube.where((F.col("registry_month") >= lo) & (F.col("registry_month") <= hi))
    start = F.greatest(F.col("registry_month"), lit_date(first))
    stop = F.least(F.add_months(F.col("registry_month"), months - 1), hi)
    return kept.withColumn("report_month", F.explode(month_sequence(start, stop)))


def rolling_series(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES, timely_only: bool = False) -> DataFrame:
    """The rolling series: all claims, or with ``timely_only`` late claims cut off."""
    first, last = report_window(as_of, rules)
    rows = timely(cube, rules.grace_months) if timely_only else cube
    expanded = expand_rolling_months(rows, first, last, rules.window_months)
    key = F.when(F.col("report_month") == F.col("registry_month"),
                 current_month_key(F.col("patient_id"), F.col("clinic_legal_id")))
    return expanded.select(*[c for c in SERIES_COLUMNS if c != "patient_clinic_current_month"],
                           key.alias("patient_clinic_current_month"))


def rolling_all(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rolling_series(cube, as_of, rules, timely_only=False)


def rolling_timely(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rolling_series(cube, as_of, rules, timely_only=True)

