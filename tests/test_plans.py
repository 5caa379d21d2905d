"""Physical plans: no Python evaluation, no Cartesian product, filters reach the claim scan."""

import contextlib
import io

import pytest

from claimcost.operators.claims import enriched_claims
from claimcost.operators.cube import loss_cube
from claimcost.operators.dataset import monitor_dataset
from claimcost.operators.forecast import plan
from claimcost.operators.rolling import rolling_all, rolling_timely
from claimcost.plans import jobs
from claimcost.sources.tables import Sources

from conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = [
    jobs.avg_bill_rolling, jobs.avg_bill_monthly, jobs.avg_bill_by_dimension, jobs.avg_bill_monthly_by_dimension,
    jobs.avg_bill_methods, jobs.clinic_avg_bill_rolling, jobs.holding_avg_bill, jobs.clinic_top_loss,
    jobs.avg_bill_yoy, jobs.pair_overlap_by_service_type, jobs.avg_bill_forecast_by_dimension,
    jobs.plan_vs_actual_2022, jobs.runoff_triangle, jobs.late_loss_share, jobs.avg_bill_vintages,
    jobs.plan_backtest, jobs.lookup_coverage_report, jobs.lookup_fanout_audit, jobs.cube_reconciliation,
    jobs.region_resolution_sources, jobs.lab_reclassification_summary, jobs.clinic_finalization_lag,
    jobs.registry_backlog, jobs.duplicate_claim_rows, jobs.approx_rolling_pairs, jobs.approx_price_quantiles,
    jobs.approx_clinic_patients, jobs.plan_base_year_totals, jobs.plan_remaining_actuals,
    jobs.ingest_lookup_tables, jobs.learned_avg_bill_forecast,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_pipeline_plans_stay_in_the_jvm(spark):
    src = Sources(spark, data_dir("sf0.001"))
    cube = loss_cube(enriched_claims(src, "2023-07-15"))
    frames = [cube, rolling_all(cube, "2023-07-15"), plan(cube, "2022-07-01")]
    frames.append(monitor_dataset(rolling_timely(cube, "2023-07-15"), frames[1],
                                  {"plan_2022_07": frames[2]}))
    for df in frames:
        text = plan_text(df)
        assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_report_plans_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_claim_filters_reach_the_scan(spark):
    src = Sources(spark, data_dir("sf0.001"))
    text = plan_text(enriched_claims(src, "2023-07-15"))
    scan = text[text.index("claim_records"):]
    assert "EqualTo(accounting_type,fronting_risk)" in scan
    assert "GreaterThanOrEqual(registry_record_date,2020-01-01)" in scan
