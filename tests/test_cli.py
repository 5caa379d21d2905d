"""The command line runs any job and stores its result."""

from claimcost.__main__ import job_names, main

from conftest import data_dir


def test_job_names_cover_the_pipeline():
    names = set(job_names())
    assert {"loss_cube", "nightly_refresh", "avg_bill_rolling", "plan_backtest"} <= names


def test_cli_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "holdings")
    main(["eligible_holdings", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        data_dir("sf0.001") + "/holding_profiles.parquet").where("NOT exclude_from_all AND NOT partnership").count()
