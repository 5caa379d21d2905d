"""Cost still to come: what is learned may only depend on what was known at the cut-off."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from claimcost.operators import settlement as S
from claimcost.operators.claims import scoped_claims
from claimcost.plans import jobs
from claimcost.sources.tables import Sources

CUTOFF = "2023-01-15"


def by_month(df):
    return {row["registry_month"]: row for row in df.collect()}


def test_later_finish_times_change_no_expectation(spark):
    src = Sources(spark, data_dir("sf0.01"))
    known = by_month(S.late_cost_to_come(S.registry_month_sums(src), CUTOFF))
    registries = src.table("registry_batches")
    later = F.col("is_finished_at") >= F.lit(CUTOFF).cast("timestamp_ntz")
    for other in (F.lit(None).cast("timestamp_ntz"), F.col("is_finished_at") + F.expr("interval 200 days")):
        changed = src.with_frame("registry_batches", registries.withColumn(
            "is_finished_at", F.when(later, other).otherwise(F.col("is_finished_at"))))
        found = by_month(S.late_cost_to_come(S.registry_month_sums(changed), CUTOFF))
        assert set(found) == set(known)
        for month, row in found.items():
            assert row["expected_late_loss"] == pytest.approx(known[month]["expected_late_loss"])
            assert row["open_loss"] == known[month]["open_loss"] == row["timely_loss"] + row["late_loss"] + row["unfinished_loss"]
    late, waiting, expected = (sum(float(row[c]) for row in known.values()) for c in ("late_loss", "open_loss", "expected_late_loss"))
    assert abs(expected - late) < abs(waiting - late) / 3


def test_finishing_curve_by_hand(spark):
    """Made-up registries: of ten rows one finishes after 10 days, one leaves sight after 20, four of the other eight finish after 30."""
    day = lambda n: dt.datetime(2022, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(0), day(10)), (1, day(80), None), (4, day(0), day(30)), (4, day(0), day(500))]
    sums = spark.createDataFrame(rows, "claim_rows long, created_at timestamp_ntz, is_finished_at timestamp_ntz")
    curve = {row["day"]: row["open_share"] for row in S.finishing_curve(sums, dt.date(2022, 4, 11)).collect()}
    assert curve == {10: pytest.approx(0.9), 20: pytest.approx(0.9), 30: pytest.approx(0.45), 100: pytest.approx(0.45)}


def test_ultimate_loss_by_hand(spark):
    """Made-up sums: the older months double, then stay; the youngest is expected to do the same."""
    month = lambda m: dt.date(2022, m, 1)
    rows = [(month(1), month(1), 100), (month(1), month(2), 100), (month(2), month(2), 50), (month(2), month(3), 50), (month(3), month(4), 10)]
    sums = spark.createDataFrame([(a, b, Decimal(x), dt.datetime(2022, 5, 1)) for a, b, x in rows],
                                 "registry_month date, registry_finalized_date date, loss decimal(38,2), is_finished_at timestamp_ntz")
    found = {row["registry_month"].month: tuple(row)[1:] for row in S.ultimate_loss(sums, "2022-04-20").collect()}
    assert found[1] == (2, Decimal(200), 1.0, 200.0) and found[2] == (1, Decimal(100), 1.0, 100.0)
    assert found[3] == (0, Decimal(0), None, None)


def test_excluded_and_scoped_rows_are_the_whole_table(spark):
    src = Sources(spark, data_dir("odd"))
    assert (jobs.excluded_claims(spark, data_dir("odd")).count() + scoped_claims(src).count()
            == src.table("claim_records").count())
