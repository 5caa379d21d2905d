"""Restated average bills against two cubes, one for each state of the registries."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from claimcost.operators.claims import enriched_claims
from claimcost.operators.cube import loss_cube
from claimcost.operators.metrics import rolling_measures
from claimcost.plans import jobs
from claimcost.sources.tables import Sources

DAY = "2022-12-10"


def test_both_states_equal_their_own_cubes(spark):
    folder = data_dir("sf0.01")
    src, end = Sources(spark, folder), F.lit(DAY).cast("timestamp_ntz")
    earlier = src.with_frame("registry_batches", src.table("registry_batches").where(F.col("created_at") < end).withColumn(
        "is_finished_at", F.when(F.col("is_finished_at") < end, F.col("is_finished_at"))))
    states = []
    for tables in (earlier, src):
        cube = loss_cube(enriched_claims(tables, "2023-07-15"))
        states.append({r["report_month"]: (r["loss"], r["pairs"], r["avg_bill"])
                       for r in rolling_measures(cube, DAY, (), ("timely",)).collect()})
    found = jobs.report_restatements(spark, folder, DAY).collect()
    assert max(r["report_month"] for r in found) == dt.date(2022, 11, 1)
    assert {r["report_month"]: (r["loss_before"], r["pairs_before"], r["avg_bill_before"]) for r in found} == states[0]
    assert {r["report_month"]: (r["loss_now"], r["pairs_now"], r["avg_bill_now"]) for r in found} == states[1]
    assert all(r["loss_now"] == r["loss_before"] + r["arrived_loss"] - r["dropped_loss"] for r in found)
    assert any(r["arrived_loss"] for r in found) and any(r["dropped_loss"] for r in found)
