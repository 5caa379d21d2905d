"""The stored pipeline: stages written once, reused on rerun, resumed after a stop."""

import os

from pyspark.sql import functions as F

from claimcost.plans.pipeline import Pipeline
from claimcost.sources import store
from claimcost.sources.tables import Sources

from compare import same_rows
from conftest import data_dir


def test_refresh_resumes_and_repeats(spark, tmp_path):
    folder = data_dir("sf0.001")
    where = str(tmp_path / "store")
    first = Pipeline(spark, folder, "2023-07-15", where)
    first.cube()
    first.rolling_timely()
    assert first.completed == ["loss_cube", "rolling_timely"]
    # A stage stopped mid-write has no completion marker and is rebuilt.
    partial = first.path("rolling_all")
    os.makedirs(partial)
    assert not store.is_complete(spark, partial)

    resumed = Pipeline(spark, folder, "2023-07-15", where)
    dataset = resumed.refresh()
    assert resumed.completed == ["rolling_all", "plan_2022_01", "plan_2022_07", "report_dataset"]
    again = Pipeline(spark, folder, "2023-07-15", where)
    again_rows = again.refresh()
    assert again.completed == []
    assert same_rows(dataset.collect(), again_rows.collect())[0]


def test_timely_series_is_sub_multiset_of_all(spark, tmp_path):
    p = Pipeline(spark, data_dir("sf0.001"), "2023-07-15", str(tmp_path / "s"))
    assert p.rolling_timely().exceptAll(p.rolling_all()).count() == 0


def test_other_as_of_moves_last_report_month(spark, tmp_path):
    folder = data_dir("sf0.001")
    p = Pipeline(spark, folder, "2022-03-20", str(tmp_path / "s"))
    last = p.rolling_all().agg(F.max("report_month")).first()[0]
    assert str(last) == "2022-02-01"


def test_rebuilding_the_cube_replaces_it(spark, tmp_path):
    folder = data_dir("sf0.001")
    where = str(tmp_path / "store")
    first = Pipeline(spark, folder, "2023-07-15", where).cube().count()
    again = Pipeline(spark, folder, "2023-07-15", where, rebuild=("loss_cube",))
    assert again.cube().count() == first
    assert again.completed == ["loss_cube"]


def test_frames_read_before_a_rebuild_stay_readable(spark, tmp_path):
    folder, where = data_dir("sf0.001"), str(tmp_path / "store")
    before = Pipeline(spark, folder, "2023-07-15", where).cube()
    Pipeline(spark, folder, "2023-07-15", where, rebuild=("loss_cube",)).cube()
    assert before.count() > 0


def test_given_frames_never_share_stored_stages(spark, tmp_path):
    folder, where = data_dir("sf0.001"), str(tmp_path / "store")
    whole = Pipeline(spark, folder, "2023-07-15", where).cube().count()
    source = Sources(spark, folder)
    part = source.with_frame("claim_records", source.table("claim_records").where("clinic_legal_id = 409"))
    one = Pipeline(spark, None, "2023-07-15", where, sources=part).cube()
    assert {r[0] for r in one.select("clinic_legal_id").distinct().collect()} == {409}
    assert Pipeline(spark, folder, "2023-07-15", where).cube().count() == whole
