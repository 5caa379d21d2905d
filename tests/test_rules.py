"""Business rules on small hand-made rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimcost.functions.dates import age_band
from claimcost.functions.measures import current_month_key, pair_key
from claimcost.functions.regions import address_region_group, region_code
from claimcost.operators import lookups as L
from claimcost.sources.tables import MissingColumnError, read_table

AS_OF = dt.date(2023, 7, 15)


# Addresses made up for the test.
ADDRESSES = [
    ("г. МОСКВА", 1), ("МО, Химки", 1), ("Санкт-Петербург", 2), ("г. СПб", 2), ("СПб, Невский", 4),
    ("Нижний Новгород", 3), ("Томск", 3), ("Казань", 4), ("Самара, гостиница Москва", 1), ("", 4),
    ("   ", 4), ("г. Мoсква", 4),  # the second 'o' is Latin
]


def test_address_rules(spark):
    df = spark.createDataFrame(ADDRESSES + [(None, 4)], "address string, expected int")
    got = df.select(region_code(address_region_group(F.col("address"))).alias("code"), "expected").collect()
    assert [r["code"] for r in got] == [r["expected"] for r in got]


def test_region_code_outside_groups(spark):
    df = spark.createDataFrame([("Прочее",), (None,), ("Регионы",)], "g string")
    assert [r[0] for r in df.select(region_code(F.col("g"))).collect()] == [None, None, 4]


def test_age_band_boundaries(spark):
    days = [6569, 6570, 17884, 17885]
    rows = [(AS_OF - dt.timedelta(days=d),) for d in days] + [(None,)]
    df = spark.createDataFrame(rows, "birth date")
    assert [r[0] for r in df.select(age_band(F.col("birth"), AS_OF)).collect()] == [0, 1, 1, 2, None]


def test_pair_count_keeps_null_members(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (1, None), (None, None)], "patient_id long, clinic_legal_id long")
    assert df.select(F.count_distinct(pair_key())).first()[0] == 4


def test_current_month_key(spark):
    df = spark.createDataFrame([(None, 10), (0, 10), (5, None)], "p long, c long")
    assert [r[0] for r in df.select(current_month_key(F.col("p"), F.col("c"))).collect()] == ["0-10", "0-10", None]


def test_registry_month_is_latest_of_three(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2021, 3, 30), dt.datetime(2021, 4, 1, 0, 30), None),
         (2, None, None, None),
         (3, dt.date(2021, 5, 2), None, dt.datetime(2021, 4, 30, 23, 59))],
        "id long, recieved_date date, created_at timestamp_ntz, is_finished_at timestamp_ntz")
    got = {r[0]: r[1] for r in L.registry_finalization_months(df).collect()}
    assert got == {1: dt.date(2021, 4, 1), 2: None, 3: dt.date(2021, 5, 1)}


def test_eligible_holdings_null_flag_excludes(spark):
    df = spark.createDataFrame([(1, "a", False, False, "S"), (2, "b", None, False, "M"), (3, "c", False, True, None)],
                               "id long, name string, exclude_from_all boolean, partnership boolean, "
                               "gwp_holding_size_cluster string")
    assert [r["id"] for r in L.eligible_holdings(df).collect()] == [1]


def test_price_tiers(spark):
    groups = spark.createDataFrame([(409, 1, "a"), (443, 1, "b"), (7, 1, "a"), (7, 2, "c"), (8, 1, None)],
                                   "clinic_legal_id long, pricelist_id long, calculator_group_uuid string")
    clusters = spark.createDataFrame([("a", "Другое"), ("c", "VIP+"), ("c", "Стандарт")],
                                     "calculator_group_uuid string, clinic_cluster_crm_title string")
    per_list = {(r[0], r[1], r[2]) for r in L.pricelist_price_tiers(groups, clusters).collect()}
    assert per_list == {(409, 1, "standart"), (443, 1, None)}
    per_clinic = {(r[0], r[1]) for r in L.clinic_price_tiers(groups, clusters).collect()}
    assert per_clinic == {(7, "econom"), (7, "vip"), (7, "standart"), (8, "econom")}


def test_missing_column_fails(spark, tmp_path):
    path = str(tmp_path / "holding_profiles.parquet")
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "holding_profiles")
