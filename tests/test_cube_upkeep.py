"""Upkeep of a stored cube after registries were finalized, and the audit of its partitions, on made-up claims."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from claimcost.plans.upsert import CubeStore
from claimcost.sources import store
from claimcost.sources.tables import TABLE_SCHEMAS, Sources, schema_of

DATE, LATER = "2023-07-15", dt.datetime(2023, 5, 20)


def claim(record, registry, day, price):
    values = {"registry_record_id": record, "registry_id": registry, "registry_record_date": day, "holding_id": 1, "patient_id": 5,
              "clinic_legal_id": 10, "service_type_id": 2, "accounting_type": "fronting_risk", "contract_type": "fronting_risk",
              "registry_record_total_price": Decimal(price)}
    return tuple(values.get(name) for name in schema_of("claim_records").fieldNames())


CLAIMS = [(1, 1, dt.date(2023, 1, 5), 100), (2, 2, dt.date(2023, 1, 9), 40), (3, 2, dt.date(2023, 2, 1), 7),
          (4, 3, dt.date(2023, 3, 3), 9)]
CREATED = {1: dt.datetime(2023, 1, 31), 2: dt.datetime(2023, 2, 3), 3: dt.datetime(2023, 3, 30)}


def sources(spark, finished):
    frames = {name: spark.createDataFrame([], schema_of(name)) for name in TABLE_SCHEMAS}
    frames["claim_records"] = spark.createDataFrame([claim(*row) for row in CLAIMS], schema_of("claim_records"))
    frames["registry_batches"] = spark.createDataFrame(
        [(i, created.date(), created, finished.get(i)) for i, created in CREATED.items()], schema_of("registry_batches"))
    frames["holding_profiles"] = spark.createDataFrame([(1, "h", False, False, "S")], schema_of("holding_profiles"))
    return Sources(spark, frames=frames)


@pytest.fixture
def location():
    return tempfile.mkdtemp(prefix="claimcost-upkeep-", dir="/tmp")


def test_only_changed_months_are_rebuilt(spark, location):
    before, now = sources(spark, {}), sources(spark, {2: LATER})
    CubeStore(spark, before, location, DATE).initialize(before.table("claim_records"))
    cubes = CubeStore(spark, now, location, DATE)
    updated = cubes.refresh_finalizations()
    assert {row[0].month for row in cubes.updated.collect()} == {1, 2}
    found = {(r["registry_month"].month, r["registry_finalized_date"].month): r["loss"] for r in updated.collect()}
    assert found == {(1, 1): 100, (1, 5): 40, (2, 5): 7, (3, 3): 9}
    files = set(cubes.cube().inputFiles())
    again = cubes.refresh_finalizations()
    assert cubes.updated.isEmpty() and set(again.inputFiles()) == files


def test_failed_update_is_made_good(spark, location, monkeypatch):
    before, now = sources(spark, {}), sources(spark, {2: LATER})
    CubeStore(spark, before, location, DATE).initialize(before.table("claim_records"))
    cubes = CubeStore(spark, now, location, DATE)

    def broken(*args, **kwargs):
        raise OSError("stopped on purpose")
    monkeypatch.setattr(cubes, "_accept_registry_state", broken)
    with pytest.raises(OSError):
        cubes.refresh_finalizations()
    rebuilt = CubeStore(spark, now, f"{location}/other", DATE).initialize(now.table("claim_records")).collect()
    ok, why = same_rows(CubeStore(spark, now, location, DATE).refresh_finalizations().collect(), rebuilt)
    assert ok, why


def test_merge_takes_new_finalizations_along(spark, location):
    before, now = sources(spark, {}), sources(spark, {2: LATER})
    rows = before.table("claim_records")
    CubeStore(spark, before, location, DATE).initialize(rows.where("registry_record_id < 4"))
    merged = CubeStore(spark, now, location, DATE).merge(rows.where("registry_record_id = 4"), "late")
    ok, why = same_rows(merged.collect(), CubeStore(spark, now, f"{location}/other", DATE).initialize(rows).collect())
    assert ok, why


def test_audit_finds_drift_behind_equal_sums(spark, location):
    now = sources(spark, {})
    cubes = CubeStore(spark, now, location, DATE)
    cube = cubes.initialize(now.table("claim_records"))
    assert not any(row["drifted"] for row in cubes.audit().collect())
    # The same count and cost, under another finalization month.
    changed = cube.where("registry_month = '2023-02-01'").withColumn("registry_finalized_date", F.lit(dt.date(2023, 6, 1)))
    store.write_table(changed, cubes.cube_path, ("registry_month",), dynamic_partitions=True)
    found = {row["registry_month"].month: tuple(row)[1:] for row in cubes.audit().collect()}
    assert found == {1: (2, 2, 140, 140, 0, 0, False), 2: (1, 1, 7, 7, 1, 1, True), 3: (1, 1, 9, 9, 0, 0, False)}
