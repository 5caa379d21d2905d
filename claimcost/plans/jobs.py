"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the twelve claim-cost sources (or the subset it needs) from
``source_dir`` (``<source_dir>/<table>.parquet``) and returns a DataFrame.
Jobs that produce a stored table (cube, series, plans, dataset) write it
under the session's shared checkpoint folder, or ``store_dir``, through
:class:`~claimcost.plans.pipeline.Pipeline`, and return the stored table.
Reports built on the cube read the stored cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, SNAPSHOT_DATE, Rules, to_date
from claimcost.operators import approx as A
from claimcost.operators import development as D
from claimcost.operators import lookups as L
from claimcost.operators import metrics as M
from claimcost.operators import quality as Q
from claimcost.operators import settlement as S
from claimcost.operators.claims import enriched_claims, scoped_claims
from claimcost.operators.cube import loss_cube as build_cube
from claimcost.operators.forecast import base_totals, plan_base_rows, plan_name, plan_order, remaining_actuals
from claimcost.operators.prices import clinic_price_inflation as clinic_inflation
from claimcost.plans.pipeline import CALENDAR_PLAN_START, MIDYEAR_PLAN_START, Pipeline
from claimcost.sources.tables import LOOKUP_TABLES, Sources

PLAN_STARTS = (CALENDAR_PLAN_START, MIDYEAR_PLAN_START)


def _pipeline(spark, source_dir, as_of, store_dir, rules) -> Pipeline:
    return Pipeline(spark, source_dir, as_of, store_dir, rules)


# -- the stored pipeline ------------------------------------------------------

def loss_cube(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The claim-cost cube, rebuilt and stored (replacing the stored copy) partitioned by service month."""
    return Pipeline(spark, source_dir, as_of, store_dir, rules, rebuild=("loss_cube",)).cube()


def loss_cube_dedup_lab(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cube with each claim's laboratory links counted once."""
    return build_cube(enriched_claims(Sources(spark, source_dir), as_of, rules, dedupe_lab=True))


def rolling_all_claims(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).rolling_all()


def rolling_timely_claims(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                          store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).rolling_timely()


def plan_jan_2022(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).plan(CALENDAR_PLAN_START)


def plan_jul_2022(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).plan(MIDYEAR_PLAN_START)


def plan_jul_2022_chronological(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).plan(MIDYEAR_PLAN_START, "chronological")


def report_dataset(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _pipeline(spark, source_dir, as_of, store_dir, rules).dataset()


def nightly_refresh(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild (or resume) cube, series, plans and dataset for ``as_of``; return the dataset."""
    return _pipeline(spark, source_dir, as_of, store_dir, rules).refresh()


def plan_base_year_totals(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                          store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cube = _pipeline(spark, source_dir, as_of, store_dir, rules).cube()
    out = base_totals(plan_base_rows(cube, PLAN_STARTS, rules), PLAN_STARTS)
    return out.select(_plan_tag(), "service_type_id", "region", "gwp_holding_size_cluster", "clinic_legal_id",
                      "price_category", F.col("base_pairs").cast("long").alias("base_pairs"),
                      "base_loss", "base_loss_fr", "base_loss_exp", "base_loss_fr_exp")


def plan_remaining_actuals(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                           store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cube = _pipeline(spark, source_dir, as_of, store_dir, rules).cube()
    out = remaining_actuals(plan_base_rows(cube, PLAN_STARTS, rules), PLAN_STARTS, "month_of_year")
    return out.select(_plan_tag(), "report_month", "gwp_holding_size_cluster", "region", "price_category",
                      "service_type_id", "service_type", "clinic_legal_title", "clinic_legal_id",
                      "remaining_pairs", "remaining_loss", "remaining_loss_fr", "remaining_loss_exp",
                      "remaining_loss_fr_exp")


def _plan_tag() -> F.Column:
    expr = None
    for s in PLAN_STARTS:
        cond = F.col("plan_start") == F.lit(s)
        expr = F.when(cond, F.lit(plan_name(s))) if expr is None else expr.when(cond, F.lit(plan_name(s)))
    return expr.alias("plan")


# -- lookups --------------------------------------------------------------------

def ingest_lookup_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return Q.lookup_key_report({t: src.table(t) for t in LOOKUP_TABLES})


def eligible_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.eligible_holdings(Sources(spark, source_dir).table("holding_profiles"))


def registry_finalization_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.registry_finalization_months(Sources(spark, source_dir).table("registry_batches"))


def address_region_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return L.address_region_codes(src.table("patient_cards"), src.table("employer_companies"))


def clinic_region_profile(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, source_dir)
    ok = src.bounded("clinic_sites", "geo_cities", "geo_regions", limit=rules.max_broadcast_bytes)
    return L.clinic_region_profile(src.table("clinic_sites"), src.table("geo_cities"), src.table("geo_regions"), ok)


def pricelist_price_tiers(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, source_dir)
    ok = src.bounded("pricelist_groups", "group_clusters", limit=rules.max_broadcast_bytes)
    return L.pricelist_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"), rules, ok)


def clinic_price_tiers(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, source_dir)
    ok = src.bounded("pricelist_groups", "group_clusters", limit=rules.max_broadcast_bytes)
    return L.clinic_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"), rules, ok)


def lab_claim_links(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, source_dir)
    return L.lab_claim_links(src.table("service_links"), src.table("service_nodes"), rules,
                             src.bounded("service_nodes", limit=rules.max_broadcast_bytes))


def patient_age_bands(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    return L.patient_age_bands(Sources(spark, source_dir).table("patient_cards"), to_date(as_of), rules)


def age_band_shift(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, rules: Rules = DEFAULT_RULES) -> DataFrame:
    before = to_date(as_of)
    leap_day = (before.month, before.day) == (2, 29)
    after = before.replace(year=before.year + 1, day=28 if leap_day else before.day)
    return Q.age_band_changes(Sources(spark, source_dir).table("patient_cards"), before, after, rules)


# -- average bill reports -------------------------------------------------------

def stored_cube(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The stored cube, built only if there is none for these inputs."""
    return _pipeline(spark, source_dir, as_of, store_dir, rules).cube()


def avg_bill_rolling(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_rolling(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules)


def avg_bill_monthly(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_monthly(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules)


def avg_bill_by_dimension(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                          store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_by_dimension(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def avg_bill_monthly_by_dimension(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                  store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_monthly_by_dimension(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def avg_bill_methods(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_methods(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def clinic_avg_bill_rolling(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                            store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_by(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, "clinic_legal_id", rules)


def holding_avg_bill(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_by(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, "holding_id", rules)


def clinic_top_loss(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                    rules: Rules = DEFAULT_RULES, n: int = 10) -> DataFrame:
    cube = stored_cube(spark, source_dir, as_of, store_dir, rules)
    clinics = M.rolling_measures(cube, as_of, ("clinic_legal_id",), ("timely",), rules)
    return M.top_clinics(clinics, n, "timely")


def avg_bill_change_drivers(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much of the yearly change of the average bill comes from other use, and how much from dearer bills."""
    return M.change_drivers(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def avg_bill_change_significance(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which yearly changes of the average bill are more than chance."""
    return M.change_significance(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def report_restatements(spark: SparkSession, source_dir: str, day="2023-06-01", as_of=SNAPSHOT_DATE,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Why average bills reported by ``day`` have changed since."""
    src = Sources(spark, source_dir)
    return M.restatements(enriched_claims(src, as_of, rules), src.table("registry_batches"), day, rules)


def clinic_price_inflation(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much dearer each clinic made the same services within a year."""
    src = Sources(spark, source_dir)
    return clinic_inflation(scoped_claims(src, rules), src.table("service_links"))


def avg_bill_yoy(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.avg_bill_yoy(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def pair_overlap_by_service_type(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                 store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.pair_overlap(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def avg_bill_forecast_jan(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                          store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    plans = plan_jan_2022(spark, source_dir, as_of, store_dir, rules)
    return M.forecast_avg_bill(plans).select("report_month", "forecast_loss", "forecast_pairs", "avg_bill")


def avg_bill_forecast_jul(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                          store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    plans = plan_jul_2022(spark, source_dir, as_of, store_dir, rules)
    return M.forecast_avg_bill(plans).select("report_month", "forecast_loss", "forecast_pairs", "avg_bill")


def _both_plans(spark, source_dir, as_of, store_dir, rules) -> DataFrame:
    p = _pipeline(spark, source_dir, as_of, store_dir, rules)
    return (p.plan(CALENDAR_PLAN_START).withColumn("plan", F.lit(plan_name(CALENDAR_PLAN_START)))
            .unionByName(p.plan(MIDYEAR_PLAN_START).withColumn("plan", F.lit(plan_name(MIDYEAR_PLAN_START)))))


def avg_bill_forecast_by_dimension(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                   store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return M.forecast_by_dimension(_both_plans(spark, source_dir, as_of, store_dir, rules))


def plan_vs_actual_2022(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                        store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    forecast = avg_bill_forecast_jan(spark, source_dir, as_of, store_dir, rules).select(
        "report_month", F.col("avg_bill").alias("forecast_avg_bill"))
    actual = (avg_bill_rolling(spark, source_dir, as_of, store_dir, rules)
              .where(F.col("method") == "timely").select("report_month", F.col("avg_bill").alias("actual_avg_bill")))
    return forecast.join(actual, "report_month", "left").select(
        "report_month", "forecast_avg_bill", "actual_avg_bill",
        (F.col("forecast_avg_bill") / F.when(F.col("actual_avg_bill") != 0, F.col("actual_avg_bill")) - 1)
        .alias("error"))


def avg_bill_by_region_and_type(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rolling average bill per region and service type together, both methods, pairs recounted there."""
    cube = stored_cube(spark, source_dir, as_of, store_dir, rules)
    return M.rolling_measures(cube, as_of, ("region", "service_type_id"), M.METHODS, rules).select(
        "method", "report_month", "region", "service_type_id", "loss", "pairs", "avg_bill")


def plan_accuracy_by_service_type(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                  store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calendar-year plan against the timely rolling average bill, per service type and 2022 month."""
    p = _pipeline(spark, source_dir, as_of, store_dir, rules)
    forecast = M.forecast_avg_bill(p.plan(CALENDAR_PLAN_START), ("service_type_id",)).select(
        "report_month", "service_type_id", F.col("avg_bill").alias("forecast_avg_bill"))
    actual = M.rolling_measures(p.cube(), as_of, ("service_type_id",), ("timely",), rules).select(
        "report_month", "service_type_id", F.col("avg_bill").alias("actual_avg_bill"))
    cond = ((forecast["report_month"] == actual["report_month"])
            & forecast["service_type_id"].eqNullSafe(actual["service_type_id"]))
    return forecast.join(actual, cond, "left").select(
        forecast["report_month"], forecast["service_type_id"], "forecast_avg_bill", "actual_avg_bill",
        (F.col("forecast_avg_bill") / F.when(F.col("actual_avg_bill") != 0, F.col("actual_avg_bill")) - 1)
        .alias("error"))


# -- development ------------------------------------------------------------------

def runoff_triangle(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.runoff_triangle(stored_cube(spark, source_dir, as_of, store_dir, rules))


def late_loss_share(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.late_loss_share(stored_cube(spark, source_dir, as_of, store_dir, rules), rules)


def monthly_loss_totals(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.monthly_totals(stored_cube(spark, source_dir, as_of, store_dir, rules))


def expertise_savings(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.expertise_savings(stored_cube(spark, source_dir, as_of, store_dir, rules))


def avg_bill_vintages(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.avg_bill_vintages(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def plan_backtest(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return D.plan_backtest(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def ultimate_loss_by_month(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Projected final cost of every service month, so that recent months compare with old ones."""
    return S.ultimate_loss(S.registry_month_sums(Sources(spark, source_dir), rules), as_of, rules)


def late_cost_to_come(spark: SparkSession, source_dir: str, cutoff="2023-01-15", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cost waiting in open registries at ``cutoff``, the late part expected of it, and what became of it."""
    return S.late_cost_to_come(S.registry_month_sums(Sources(spark, source_dir), rules), cutoff, rules)


# -- data quality -----------------------------------------------------------------

def lookup_coverage_report(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return Q.lookup_coverage(Sources(spark, source_dir), rules)


def lookup_fanout_audit(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, source_dir)
    return Q.fanout_audit(scoped_claims(src, rules), enriched_claims(src, as_of, rules))


def cube_reconciliation(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    p = _pipeline(spark, source_dir, as_of, store_dir, rules)
    return Q.cube_reconciliation(scoped_claims(p.src, rules), p.cube())


def region_resolution_sources(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    return Q.region_sources(enriched_claims(Sources(spark, source_dir), as_of, rules))


def lab_reclassification_summary(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    return Q.lab_reclassification(enriched_claims(Sources(spark, source_dir), as_of, rules), rules)


def plan_null_segment_audit(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                            store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return Q.plan_null_segments(_both_plans(spark, source_dir, as_of, store_dir, rules))


def clinic_finalization_lag(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return Q.finalization_lag(scoped_claims(Sources(spark, source_dir), rules), rules)


def registry_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return Q.registry_backlog(src.table("registry_batches"), src.table("claim_records"))


def duplicate_claim_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_claims(Sources(spark, source_dir).table("claim_records"))


def excluded_claims(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every claim row that the reports leave out, with all reasons."""
    return Q.excluded_claims(Sources(spark, source_dir), rules)


def unmapped_clinic_tiers(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Price level of the clinics that count as economy only because their tier is unknown."""
    src = Sources(spark, source_dir)
    return Q.unmapped_clinic_tiers(scoped_claims(src, rules), src.table("pricelist_groups"), src.table("group_clusters"), rules,
                                   src.bounded("pricelist_groups", "group_clusters", limit=rules.max_broadcast_bytes))


# -- learned models ---------------------------------------------------------------

def learned_avg_bill_forecast(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                              store_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trend forecast of the timely rolling average bill per service type, next twelve months."""
    from claimcost.operators.models import learned_avg_bill_forecast as forecast
    return forecast(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules=rules)


def late_finalization_model(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per in-scope claim row: probability of late finalization and the expected late cost."""
    from claimcost.operators.models import late_finalization_model as model
    src = Sources(spark, source_dir)
    return model(scoped_claims(src, rules), src.table("registry_batches"), as_of, rules=rules)


def plans_in_report_order(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both plans' rows by plan, month and size class; rows equal in these share an ``order_group``."""
    pipeline = _pipeline(spark, source_dir, as_of, store_dir, rules)
    return plan_order({plan_name(start): pipeline.plan(start) for start in (CALENDAR_PLAN_START, MIDYEAR_PLAN_START)})


# -- approximate ------------------------------------------------------------------

def approx_rolling_pairs(spark: SparkSession, source_dir: str, as_of=SNAPSHOT_DATE, store_dir: str | None = None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.approx_rolling_pairs(stored_cube(spark, source_dir, as_of, store_dir, rules), as_of, rules)


def approx_price_quantiles(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.approx_price_quantiles(scoped_claims(Sources(spark, source_dir), rules))


def approx_clinic_patients(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.approx_clinic_patients(scoped_claims(Sources(spark, source_dir), rules))


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]
