"""The cube and its audits on a few made-up rows of every source table, with numbers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from claimcost.operators import quality as Q
from claimcost.operators.claims import enriched_claims, scoped_claims
from claimcost.operators.cube import loss_cube
from claimcost.sources.tables import TABLE_SCHEMAS, Sources, schema_of

AS_OF, MARCH, APRIL = "2023-07-15", dt.date(2022, 3, 1), dt.date(2022, 4, 1)
CLAIM = {"registry_id": 1, "registry_record_date": dt.date(2022, 3, 5), "holding_id": 1, "patient_id": 5, "company_id": 7,
         "clinic_legal_id": 10, "service_type_id": 1, "accounting_type": "fronting_risk", "contract_type": "fronting_mixed"}


def claim(record, price, **other):
    return CLAIM | {"registry_record_id": record, "registry_record_total_price": Decimal(price)} | other


ROWS = {
    "claim_records": [
        claim(1, 100), claim(1, 7),  # billed again with another amount
        claim(2, 30),  # two laboratory links
        claim(3, 10, service_type_id=2, program_region="Казань"),  # two regions have this title
        claim(4, 5, clinic_legal_id=11, patient_id=None),  # only the company has an address
        claim(5, 8, clinic_legal_id=11, patient_id=6),  # the patient's address comes before the company's
        claim(6, 9, clinic_legal_id=12),  # two price tiers
        claim(7, 1, accounting_type="Fronting_risk"), claim(8, 1, contract_type=None), claim(9, 1, holding_id=2),
        claim(10, 1, registry_id=99), claim(11, 1, registry_record_date=dt.date(2019, 12, 31)),
    ],
    "registry_batches": [{"id": 1, "created_at": dt.datetime(2022, 3, 20), "is_finished_at": dt.datetime(2022, 4, 2)}],
    "holding_profiles": [{"id": 1, "exclude_from_all": False, "partnership": False, "gwp_holding_size_cluster": "S"},
                         {"id": 2, "exclude_from_all": None, "partnership": False}],
    "patient_cards": [{"id": 5, "birth_date": dt.date(2000, 1, 1), "priority": 2}, {"id": 6, "address": "г. СПб"}],
    "employer_companies": [{"id": 7, "real_address": "Москва, ул. Лесная"}],
    "service_links": [{"registry_record_id": 2, "medical_service_id": 400}, {"registry_record_id": 2, "medical_service_id": 353},
                      {"registry_record_id": 1, "medical_service_id": 2}],
    "service_nodes": [{"id": 400, "path": [1, 353, 400]}, {"id": 353, "path": [1, 353]}, {"id": 2, "path": [1, 2]}],
    "geo_regions": [{"id": 1, "title": "Томск", "group_title": "Регионы-миллионники"}, {"id": 2, "title": "Казань", "group_title": "Регионы"},
                    {"id": 3, "title": "Казань", "group_title": "Регионы"}],
    "geo_cities": [{"id": 1, "region_id": 1}, {"id": 2, "region_id": 2}],
    "clinic_sites": [{"id": 1, "legal_id": 10, "city_id": 1}, {"id": 2, "legal_id": 11, "city_id": 1}, {"id": 3, "legal_id": 11, "city_id": 2},
                     {"id": 4, "legal_id": 12, "city_id": 1}],
    "pricelist_groups": [{"clinic_legal_id": 12, "pricelist_id": 1, "calculator_group_uuid": "a"},
                         {"clinic_legal_id": 12, "pricelist_id": 2, "calculator_group_uuid": "b"}],
    "group_clusters": [{"calculator_group_uuid": "a", "clinic_cluster_crm_title": "VIP+"},
                       {"calculator_group_uuid": "b", "clinic_cluster_crm_title": "Другое"}],
}


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, frames={name: spark.createDataFrame(
        [tuple(row.get(column) for column in schema_of(name).fieldNames()) for row in ROWS.get(name, [])], schema_of(name))
        for name in TABLE_SCHEMAS})


def test_cube(src):
    def cells(cube):
        return {(r["region"], r["price_category"], r["service_type_id"], r["patient_id"], r["clinic_legal_id"]): (r["services"], r["loss"])
                for r in cube}
    cube = loss_cube(enriched_claims(src, AS_OF)).collect()
    expected = {(3, "econom", 1, 5, 10): (1, 107), (3, "econom", 0, 5, 10): (1, 60), (4, "econom", 2, 5, 10): (1, 20),
                (1, "econom", 1, None, 11): (1, 5), (2, "econom", 1, 6, 11): (1, 8), (3, "econom", 1, 5, 12): (1, 9), (3, "vip", 1, 5, 12): (1, 9)}
    assert len(cube) == len(expected) and cells(cube) == expected
    assert {(r["registry_month"], r["registry_finalized_date"], r["gwp_holding_size_cluster"]) for r in cube} == {(MARCH, APRIL, "S")}
    assert {(r["patient_id"], r["patient_age"], r["priority"]) for r in cube} == {(5, 1, 2), (6, None, None), (None, None, None)}
    assert {r["service_type"] for r in cube if r["service_type_id"] == 0} == {"Лаборатория"}
    once = cells(loss_cube(enriched_claims(src, AS_OF, dedupe_lab=True)).collect())
    assert once == expected | {(3, "econom", 0, 5, 10): (1, 30)}


def test_audits(src):
    scoped, enriched = scoped_claims(src), enriched_claims(src, AS_OF)
    rows = lambda df: {tuple(row) for row in df.collect()}
    assert rows(Q.region_sources(enriched)) == {("program", 4, 2, 20), ("clinic", 3, 6, 185), ("address", 1, 1, 5), ("address", 2, 1, 8)}
    assert rows(Q.fanout_audit(scoped, enriched)) == {(2, 1, 2, 30, 60, 30), (3, 1, 2, 10, 20, 10), (6, 1, 2, 9, 18, 9)}
    assert rows(Q.lab_reclassification(enriched)) == {(MARCH, 1, 1, 60, 138)}
    assert rows(Q.finalization_lag(scoped)) == {(10, 3, 0, 0, 1.0), (11, 2, 0, 0, 1.0), (12, 1, 0, 0, 1.0)}
    assert rows(Q.cube_reconciliation(scoped, loss_cube(enriched))) == {(MARCH, 6, 169, 7, 218, 49)}
    assert rows(Q.excluded_claims(src).select("registry_record_id", "reasons", "spelling_only")) == {
        (7, "accounting", True), (8, "contract", False), (9, "holding", False), (10, "registry", False), (11, "date", False)}
