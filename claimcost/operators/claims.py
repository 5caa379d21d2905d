"""From raw claim lines to scoped and enriched claims.

``scoped_claims``: claim lines in the reporting scope (date, accounting and
contract type), of eligible holdings, with a known registry; each gets its
service month and finalization month.

``enriched_claims``: scoped claims with every attribute the cube is keyed
by: region, price tier, laboratory reclassification, patient status and age
band.  Lookups are matched with plain joins, so a lookup that matches
several times counts the claim several times.  Where those matches would
produce identical rows (repeated region titles, several laboratory links)
they are kept as one row with the number of copies in ``copies``, which
every sum multiplies by; matches that differ (two price tiers) stay
separate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, to_date
from claimcost.functions.dates import age_band, first_of_month, lit_date
from claimcost.functions.regions import OTHER_REGION_GROUP, address_region_group, region_code
from claimcost.functions.tiers import ECONOMY, STANDARD
from claimcost.functions.measures import PRICES
from claimcost.operators import lookups as L
from claimcost.operators.cube import CUBE_COLUMNS, CUBE_PART, loss_cube
from claimcost.operators.joins import left_join_spread_nulls, lookup
from claimcost.sources.tables import Sources

CLAIM_COLUMNS = (
    "registry_record_id", "registry_id", "registry_record_date", "holding_id", "holding_name",
    "company_id", "patient_id", "clinic_legal_id", "clinic_legal_title", "pricelist_id",
    "service_type_id", "service_type", "program_region",
) + PRICES

# Claims, out of scope ones included, whose cube rows one task groups in memory.
CLAIMS_PER_TASK = 200_000

# Long texts that no step before the finished cube looks at, and what each is the name of.
NAMES = {"holding_name": "holding_id", "clinic_legal_title": "clinic_legal_id"}
# Names that are broadcast at most.
MOST_NAMES = 200_000


def in_scope(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims from the scope start on, of the risk accounting and contract types (exact text)."""
    return claims.where(
        (F.col("registry_record_date") >= lit_date(rules.scope_start))
        & F.col("accounting_type").isin(*rules.accounting_types)
        & F.col("contract_type").isin(*rules.contract_types))


def scoped_claims(src: Sources, rules: Rules = DEFAULT_RULES, claims: DataFrame | None = None) -> DataFrame:
    """In-scope claim lines of eligible holdings with a known registry.

    A missing holding or a NULL holding flag drops the claim, as does an
    unknown registry.  Adds ``gwp_holding_size_cluster``, ``registry_month``
    and ``registry_finalized_date``.
    """
    claims = src.table("claim_records") if claims is None else claims
    holdings = L.eligible_holdings(src.table("holding_profiles")).select(
        F.col("id").alias("holding_id"), "gwp_holding_size_cluster")
    registries = L.registry_finalization_months(src.table("registry_batches"))
    scoped = (in_scope(claims, rules).select(*CLAIM_COLUMNS)
              .join(lookup(holdings, src.bounded("holding_profiles", limit=rules.max_broadcast_bytes)),
                    "holding_id", "inner")
              .join(registries, "registry_id", "inner"))
    return scoped.withColumn("registry_month", first_of_month(F.col("registry_record_date")))


def enriched_claims(src: Sources, as_of, rules: Rules = DEFAULT_RULES, dedupe_lab: bool = False,
                    claims: DataFrame | None = None) -> DataFrame:
    """Scoped claims with the cube's keys, one row per distinct lookup match.

    ``copies`` is how many identical matches the row stands for.  With
    ``dedupe_lab`` a claim's laboratory links count once, however many
    there are.
    """
    as_of = to_date(as_of)
    limit = rules.max_broadcast_bytes

    def small(*names):
        return src.bounded(*names, limit=limit)

    scoped = scoped_claims(src, rules, claims)
    # Addresses are matched once per patient and company; the claims only carry the code.
    patients = src.table("patient_cards").select(
        F.col("id").alias("_patient_key"), address_code("address").alias("_patient_region"), "birth_date", "priority")
    companies = src.table("employer_companies").select(
        F.col("id").alias("company_id"), address_code("real_address").alias("_company_region"))
    geography = L.clinic_region_profile(src.table("clinic_sites"), src.table("geo_cities"),
                                        src.table("geo_regions"),
                                        small("clinic_sites", "geo_cities", "geo_regions")) \
        .select("clinic_legal_id", "region_groups_count", "region_groups")
    programs = L.program_region_groups(src.table("geo_regions"))
    tiers_ok = small("pricelist_groups", "group_clusters")
    pl_tiers = L.pricelist_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"),
                                       rules, tiers_ok).withColumnRenamed("price_category", "_pricelist_tier")
    cl_tiers = L.clinic_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"),
                                    rules, tiers_ok).withColumnRenamed("price_category", "_clinic_tier")
    labs = L.lab_link_counts(src.table("service_links"), src.table("service_nodes"), rules,
                             small("service_nodes"), once=dedupe_lab)

    df = (scoped.join(lookup(companies, small("employer_companies")), "company_id", "left")
          .join(lookup(geography, small("clinic_sites", "geo_cities", "geo_regions")),
                "clinic_legal_id", "left")
          .join(lookup(programs, small("geo_regions")), "program_region", "left")
          .join(lookup(pl_tiers, tiers_ok), ["clinic_legal_id", "pricelist_id"], "left")
          .join(lookup(cl_tiers, tiers_ok), "clinic_legal_id", "left"))
    # Lookup keys and texts are resolved before the claims are shuffled for their laboratory links and patients.
    df = df.select(*resolved_columns(rules)).join(labs, "registry_record_id", "left")
    # Patients come last, and claims without one are dealt out by keys of the cube: it is then grouped without a shuffle,
    # in parts that grow in number with the claims, not in size.
    parts = max(8, -(-(src.table("claim_records") if claims is None else claims).count() // CLAIMS_PER_TASK))
    df = left_join_spread_nulls(df, patients, "patient_id", "_patient_key", key_as=CUBE_PART, parts=parts,
                                spread_by=["holding_id", "clinic_legal_id", "registry_month", "registry_finalized_date"])
    return df.select(*enriched_columns(as_of, rules))


def cube_by_month(src: Sources, as_of, rules: Rules = DEFAULT_RULES, claims: DataFrame | None = None) -> DataFrame:
    """The cube of stored claims, its rows dealt out by service month, as they are written.

    Claims move once for each large table they are matched with, and cube rows
    once more.  Names weigh much of a row, so they stay behind until all moves
    are done; only a name that differs from the usual one of its id is carried along.
    """
    # Names are looked up in several passes: cheap for a stored table only.
    stored = claims is not None or src.stored_bytes("claim_records") is not None
    claims = src.table("claim_records") if claims is None else claims
    left_behind = {}
    if stored and sum(claims.agg(*[F.approx_count_distinct(owner) for owner in NAMES.values()]).first()) <= MOST_NAMES:
        left_behind = NAMES
    usual = {name: claims.where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias("_owner")).agg(F.max(name).alias("_usual"))
             for name, owner in left_behind.items()}
    rows = claims
    for name, owner in left_behind.items():
        # NULL stands for the usual name, "" for none, and any other name follows a sign.
        other = F.when(F.col(name).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), name))
        rows = rows.join(F.broadcast(usual[name]), F.col(owner) == F.col("_owner"), "left") \
            .withColumn(name, F.when(~F.col(name).eqNullSafe(F.col("_usual")), other)).drop("_owner", "_usual")
    cube = loss_cube(enriched_claims(src, as_of, rules, claims=rows)).hint("rebalance", "registry_month")
    for name, owner in left_behind.items():
        cube = cube.join(F.broadcast(usual[name]), F.col(owner) == F.col("_owner"), "left") \
            .withColumn(name, F.when(F.col(name).isNull(), F.col("_usual")).when(F.col(name) != "", F.expr(f"substring({name}, 2)"))) \
            .drop("_owner", "_usual")
    return cube.select(*CUBE_COLUMNS)


def address_code(column: str) -> Column:
    """Region code of an address; NULL where there is none."""
    return F.when(F.col(column).isNotNull(), region_code(address_region_group(F.col(column))))


def resolved_columns(rules: Rules) -> list:
    """Claims with region and price tier in place of what these are looked up by; addresses of patients come later."""
    clinic_group = F.when(F.col("region_groups_count") == 1, F.col("region_groups"))
    group = F.coalesce(F.col("program_group"), clinic_group)
    source = (F.when(F.col("program_group").isNotNull(), F.lit("program"))
              .when(F.col("region_groups_count") == 1, F.lit("clinic"))
              .otherwise(F.lit("address")))
    tier = F.coalesce(F.col("_pricelist_tier"), F.col("_clinic_tier"))
    price_category = (F.when(tier.isNull() & (F.col("clinic_legal_id") == rules.standard_default_clinic),
                             F.lit(STANDARD))
                      .otherwise(F.coalesce(tier, F.lit(ECONOMY))))
    return [
        "registry_record_id", "registry_id", "holding_id", "holding_name", "gwp_holding_size_cluster",
        F.when(group.isNotNull(), region_code(group)).alias("_region"), "_company_region",
        price_category.alias("price_category"), "service_type_id", "service_type",
        "patient_id", "clinic_legal_id", "clinic_legal_title", "pricelist_id", "registry_month",
        "registry_finalized_date", *PRICES, source.alias("region_source"),
        F.coalesce(F.col("region_matches"), F.lit(1)).alias("region_matches"),
    ]


def enriched_columns(as_of: dt.date, rules: Rules) -> list:
    is_lab = (F.col("service_type_id") == rules.outpatient_type) & F.col("lab_links").isNotNull()
    # A known group without a code keeps its NULL; addresses stand in for an unknown group only.
    region = F.when(F.col("region_source") != "address", F.col("_region")).otherwise(
        F.coalesce("_patient_region", "_company_region", F.lit(OTHER_REGION_GROUP[1])))
    copies = F.col("region_matches") * F.coalesce(F.col("lab_links"), F.lit(1))
    return [
        "registry_record_id", "registry_id", "holding_id", "holding_name",
        "gwp_holding_size_cluster", region.cast("int").alias("region"), "price_category",
        F.when(is_lab, F.lit(rules.lab_type)).otherwise(F.col("service_type_id")).cast("int")
        .alias("service_type_id"),
        F.when(is_lab, F.lit(rules.lab_type_title)).otherwise(F.col("service_type")).alias("service_type"),
        "patient_id", "clinic_legal_id", "clinic_legal_title", "pricelist_id",
        "registry_month", "registry_finalized_date", "priority",
        age_band(F.col("birth_date"), as_of, rules.age_bounds).alias("patient_age"),
        *PRICES,
        F.col("service_type_id").alias("claim_service_type_id"),
        "region_source",
        F.coalesce(F.col("lab_links"), F.lit(0)).cast("long").alias("lab_links"),
        copies.cast("long").alias("copies"),
        CUBE_PART,
    ]

