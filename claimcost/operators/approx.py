"""Approximate measures for dashboards at large scale (mergeable sketches).

Distinct pairs are estimated with HyperLogLog sketches: one sketch per
month and method, unioned over the twelve months of each report window, so
no row is repeated and no exact distinct set is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months
from claimcost.functions.dates import first_of_month, lit_date, month_sequence
from claimcost.functions.measures import ratio
from claimcost.operators.metrics import METHODS, _stack_methods
from claimcost.operators.rolling import report_window

# log2 of the sketch size: 2**14 buckets give about 0.8% relative error.
SKETCH_LG_K = 14


def pair_text(patient: str = "patient_id", clinic: str = "clinic_legal_id") -> F.Column:
    """A text form of the (patient, clinic) pair in which NULL is its own value."""
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("n"))
    return F.concat(part(patient), F.lit("|"), part(clinic))


def approx_rolling_pairs(cube: DataFrame, as_of, rules: Rules = DEFAULT_RULES, lg_k: int = SKETCH_LG_K) -> DataFrame:
    first, last = report_window(as_of, rules)
    months = rules.window_months
    rows = cube.where((F.col("registry_month") >= lit_date(add_months(first, -(months - 1))))
                      & (F.col("registry_month") <= lit_date(last)))
    rows = _stack_methods(rows, METHODS, rules)
    monthly = rows.groupBy("method", "registry_month").agg(
        F.sum("loss").alias("loss"), F.hll_sketch_agg(pair_text(), lg_k).alias("sketch"))
    spread = monthly.withColumn("report_month", F.explode(month_sequence(
        F.greatest(F.col("registry_month"), lit_date(first)),
        F.least(F.add_months(F.col("registry_month"), months - 1), lit_date(last)))))
    out = spread.groupBy("method", "report_month").agg(
        F.sum("loss").cast("decimal(38,2)").alias("loss"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_pairs"))
    return out.withColumn("approx_avg_bill", ratio(F.col("loss"), F.col("approx_pairs")))


def approx_price_quantiles(scoped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the billed price per service type."""
    priced = scoped.where(F.col("registry_record_total_price").isNotNull())
    q = F.percentile_approx(F.col("registry_record_total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = priced.groupBy("service_type_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("service_type_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_clinic_patients(scoped: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct patients per clinic and service year (0 when none is known)."""
    out = scoped.groupBy("clinic_legal_id", F.year(first_of_month(F.col("registry_month"))).alias("service_year")) \
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("patient_id"), lg_k)).alias("_n"))
    return out.select("clinic_legal_id", F.col("service_year").cast("int"),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("approx_patients"))
