"""A six-row cube worked by hand: both rolling methods, monthly figures and both plans."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimcost.operators.forecast import plan
from claimcost.operators.metrics import monthly_measures, rolling_measures
from claimcost.operators.rolling import rolling_all, rolling_timely
from claimcost.plans.pipeline import cube_schema


def month(y, m):
    return dt.date(y, m, 1)


# Cube rows made up for the test: patient, service month, finalized month, loss.
ROWS = [
    (1, month(2021, 3), month(2021, 4), "100"),
    (1, month(2021, 9), month(2021, 9), "200"),
    (2, month(2021, 9), month(2021, 11), "400"),
    (3, month(2021, 12), None, "800"),
    (None, month(2021, 12), month(2022, 1), "60"),
    (2, month(2022, 2), month(2022, 2), "120"),
]


@pytest.fixture(scope="module")
def cube(spark):
    data = [(7, "h", "S", 1, "econom", 1, "outpatient", p, 10, "clinic", m, f, 0, 1, 1,
             Decimal(x), Decimal(x), Decimal(x), Decimal(x)) for p, m, f, x in ROWS]
    return spark.createDataFrame(data, cube_schema())


def as_map(df, value_cols):
    return {r["report_month"]: tuple(r[c] for c in value_cols) for r in df.collect()}


def test_rolling_both_methods(cube):
    m = rolling_measures(cube, "2023-07-15")
    got = {(r["method"], r["report_month"]): (float(r["loss"]), r["pairs"]) for r in m.collect()}
    assert got[("all", month(2021, 9))] == (700.0, 2)
    assert got[("timely", month(2021, 9))] == (300.0, 1)
    assert got[("all", month(2021, 12))] == (1560.0, 4)
    assert got[("timely", month(2021, 12))] == (360.0, 2)
    assert got[("all", month(2022, 3))] == (1580.0, 4)
    assert got[("timely", month(2022, 3))] == (380.0, 3)


def test_monthly_both_methods(cube):
    m = monthly_measures(cube, "2023-07-15")
    got = {(r["method"], r["report_month"]): (float(r["loss"]), r["pairs"]) for r in m.collect()}
    assert got[("all", month(2021, 9))] == (600.0, 2)
    assert got[("timely", month(2021, 9))] == (200.0, 1)
    assert got[("all", month(2021, 12))] == (860.0, 2)
    assert got[("timely", month(2021, 12))] == (60.0, 1)
    assert ("all", month(2022, 3)) not in got


@pytest.mark.parametrize("as_of", ["2023-07-15", "2030-02-03"])
def test_rolling_measures_equal_brute_force_series(cube, as_of):
    """Counting pairs from month bits equals counting them over the repeated rows."""
    # Ten years of reports take more months than one number holds.
    late = cube.unionByName(cube.withColumn("registry_month", F.add_months("registry_month", 46))
                              .withColumn("registry_finalized_date", F.add_months("registry_finalized_date", 46)))
    fast = {(r["method"], r["report_month"]): (r["loss"], r["pairs"]) for r in rolling_measures(late, as_of).collect()}
    for method, series in (("all", rolling_all(late, as_of)), ("timely", rolling_timely(late, as_of))):
        slow = series.groupBy("report_month").agg(
            F.sum("loss").alias("loss"),
            F.count_distinct(F.struct("patient_id", "clinic_legal_id")).alias("pairs")).collect()
        for r in slow:
            assert fast[(method, r["report_month"])] == (r["loss"], r["pairs"])


def _plan_totals(df):
    rows = df.groupBy("report_month").agg(F.sum("loss_plan").alias("l"),
                                          F.sum("unique_patient_clinic_plan").alias("p")).collect()
    return {r["report_month"]: (round(r["l"], 4), round(r["p"], 4)) for r in rows}


def test_calendar_plan(cube):
    got = _plan_totals(plan(cube, month(2022, 1)))
    assert got[month(2022, 1)] == (391.2, 2.1667)
    assert got[month(2022, 3)] == (353.6, 2.5)
    assert got[month(2022, 9)] == (340.8, 2.5)
    assert got[month(2022, 12)] == (374.4, 2.0)


def test_calendar_plan_modes_agree(cube):
    assert _plan_totals(plan(cube, month(2022, 1))) == _plan_totals(plan(cube, month(2022, 1), "chronological"))


def test_midyear_plan_both_modes(cube):
    moy = _plan_totals(plan(cube, month(2022, 7)))
    chrono = _plan_totals(plan(cube, month(2022, 7), "chronological"))
    assert moy[month(2022, 7)] == (292.9333, 2.25)
    assert moy[month(2023, 1)] == (610.5333, 4.75)
    assert moy[month(2023, 6)] == (655.2, 5.0)
    assert chrono[month(2022, 7)] == (412.9333, 3.25)
    assert chrono[month(2023, 1)] == (350.5333, 2.75)
    assert chrono[month(2023, 6)] == (395.2, 3.0)


def test_backtest_agrees_with_single_plans(spark):
    """Plans built together for many starts equal the plans built one start at a time."""
    from claimcost.plans import jobs
    from conftest import data_dir
    folder = data_dir("sf0.01")
    back = {(r["plan_start"], r["report_month"]): r["forecast_avg_bill"]
            for r in jobs.plan_backtest(spark, folder).collect()}
    jan = jobs.avg_bill_forecast_jan(spark, folder).collect()
    for r in jan:
        assert back[(month(2022, 1), r["report_month"])] == pytest.approx(r["avg_bill"], rel=1e-9)
    from claimcost.operators.metrics import forecast_avg_bill
    chrono = forecast_avg_bill(jobs.plan_jul_2022_chronological(spark, folder)).collect()
    for r in chrono:
        if r["report_month"] < month(2023, 7):
            assert back[(month(2022, 7), r["report_month"])] == pytest.approx(r["avg_bill"], rel=1e-9)
