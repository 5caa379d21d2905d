"""A merge with another snapshot date brings the whole cube to that date."""

import tempfile

from compare import same_rows
from conftest import data_dir

from claimcost.plans.upsert import CubeStore
from claimcost.sources.tables import Sources


def test_merge_with_later_date_equals_rebuild(spark):
    src = Sources(spark, data_dir("sf0.001"))
    claims = src.table("claim_records")
    folder = tempfile.mkdtemp(prefix="claimcost-merge-", dir="/tmp")
    CubeStore(spark, src, f"{folder}/merged", "2022-07-15").initialize(claims.where("registry_record_id % 5 > 0"))
    merged = CubeStore(spark, src, f"{folder}/merged", "2023-07-15").merge(
        claims.where("not coalesce(registry_record_id % 5 > 0, false)"), "later")
    rebuilt = CubeStore(spark, src, f"{folder}/rebuilt", "2023-07-15").initialize(claims)
    ok, why = same_rows(merged.collect(), rebuilt.collect())
    assert ok, why
