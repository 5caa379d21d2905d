"""What must not grow faster than the claims: sorted rows, and copies of rows that are moved."""

import contextlib
import io
import os
import re
from pathlib import Path
from unittest.mock import MagicMock, patch

from pyspark.sql import functions as F

from claimcost.operators import metrics
from claimcost.operators.claims import cube_by_month, enriched_claims
from claimcost.operators.cube import loss_cube
from claimcost.operators.forecast import plan
from claimcost.plans.pipeline import Pipeline, cube_schema
from claimcost.plans.upsert import CubeStore
from claimcost.sources import store
from claimcost.sources.tables import Sources

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


def test_rows_that_arrive_by_partition_are_written_unsorted(spark):
    before = spark.conf.get(WRITERS, None)
    seen, df = [], MagicMock(sparkSession=spark)
    writer = df.write.mode.return_value
    writer.partitionBy.return_value = writer.option.return_value = writer
    writer.parquet.side_effect = lambda path: seen.append(int(spark.conf.get(WRITERS)))
    store.write_table(df, "nowhere", ("month",), rebalance=False)
    assert seen[0] >= 40  # a task's rows go to the report months of several years
    assert spark.conf.get(WRITERS, None) == before


def test_significance_does_not_repeat_rows_per_report_month(spark):
    cube = spark.createDataFrame([], cube_schema())
    assert "sequence(" not in plan_of(metrics.change_significance(cube, "2023-12-01"))


def test_sliced_months_are_counted_where_their_pairs_are(spark):
    cube = spark.range(3).selectExpr(*[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in cube_schema()
                                       if f.name not in ("clinic_legal_id", "registry_month")],
                                     "id as clinic_legal_id", "date'2022-05-01' as registry_month")
    moved = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan_of(metrics.avg_bill_monthly_by_dimension(cube, "2023-12-01")))
    assert moved and not [keys for keys in moved if "_key" in keys and "dimension" in keys]


def test_parts_to_slice_grow_with_the_rows(spark):
    rows = spark.range(10 * metrics.ROWS_PER_TASK)
    assert metrics.dealt_out(rows, "id").rdd.getNumPartitions() == 10


def test_series_store_repeated_rows_once(spark, tmp_path):
    run = Pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "2023-07-15", str(tmp_path))
    assert run.rolling_all().count() > 8 * run.cube().count()
    run.dataset()

    def stored(stage):
        return sum(file.stat().st_size for file in Path(run.path(stage)).rglob("*.parquet"))

    assert stored("rolling_all") < 3 * stored("loss_cube")
    assert stored("report_dataset") < 6 * stored("loss_cube")


def test_claims_are_not_moved_again_to_be_grouped(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(loss_cube(enriched_claims(src, "2023-07-15")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan)
    assert moved and not [keys for keys in moved if "holding_name" in keys]


def test_region_group_without_a_code_is_not_replaced_by_an_address(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    regions = src.table("geo_regions").withColumn("group_title", F.lit("made up for this test"))
    rows = enriched_claims(src.with_frame("geo_regions", regions), "2023-07-15").where("region_source <> 'address'")
    assert {row["region"] for row in rows.select("region").distinct().collect()} == {None}


def test_cube_rows_move_without_their_names(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    # Made-up names: other ones than usual, none, and an empty one.
    title = F.expr("case registry_record_id % 5 when 0 then 'Other' when 1 then null when 2 then '' else clinic_legal_title end")
    claims = src.table("claim_records").withColumn("clinic_legal_title", title)
    cube = cube_by_month(src, "2023-07-15", claims=claims)
    whole = loss_cube(enriched_claims(src, "2023-07-15", claims=claims))
    assert cube.count() == whole.count() and cube.exceptAll(whole).isEmpty()
    assert {"Other", None, ""} < {row[0] for row in cube.select("clinic_legal_title").distinct().collect()}
    # The names are joined after the last move of the cube's rows.
    assert plan_of(cube).split("== Optimized Logical Plan ==")[1].index("substring(clinic_legal_title") < plan_of(cube).split(
        "== Optimized Logical Plan ==")[1].index("RebalancePartitions")


def test_claims_are_stored_without_being_moved(spark, tmp_path):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    written = []
    with patch.object(store, "write_table", lambda df, path, *args, **options: written.append(options)):
        CubeStore(spark, src, str(tmp_path), "2023-07-15")._write_batch(src.table("claim_records"), "1", replace_all=True)
    assert written[0]["rebalance"] is False


def test_plans_move_pairs_without_their_losses(spark):
    known = {"clinic_legal_id": "id", "patient_id": "id", "registry_month": "date'2021-05-01'", "registry_finalized_date": "date'2021-06-01'"}
    cube = spark.range(3).selectExpr(*[f"cast({known.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in cube_schema()])
    moved = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan_of(plan(cube, "2022-01-01")))
    pairs = [re.sub(r"#\d+L?", "", keys) for keys in moved if "patient_id" in keys]
    assert pairs and {keys.rsplit(", ", 1)[0] for keys in pairs} == {"patient_id, clinic_legal_id"}
