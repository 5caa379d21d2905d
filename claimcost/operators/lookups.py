"""Lookups the claims are enriched with, each a small Spark job of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules
from claimcost.functions.dates import age_band, age_years, first_of_month
from claimcost.functions.regions import address_region_group, region_code
from claimcost.functions.tiers import ECONOMY, STANDARD, cluster_tier
from claimcost.operators.joins import lookup


def eligible_holdings(holdings: DataFrame) -> DataFrame:
    """Client groups that count: neither test/demo nor partner; a NULL flag excludes."""
    return (holdings
            .where(~F.col("exclude_from_all") & ~F.col("partnership"))
            .select("id", "name", "gwp_holding_size_cluster"))


def registry_finalization_months(registries: DataFrame) -> DataFrame:
    """Month each registry counts as finalized: the latest of its three dates.

    ``greatest`` skips NULLs; the month of the latest timestamp equals the
    latest of the three dates' months, so timestamps are cast straight to
    dates and no session time zone is involved.
    """
    latest = F.greatest(F.col("recieved_date"), F.col("created_at").cast("date"),
                        F.col("is_finished_at").cast("date"))
    return registries.select(F.col("id").alias("registry_id"),
                             first_of_month(latest).alias("registry_finalized_date"))


def _sorted_join(values) -> F.Column:
    """Distinct non-NULL values sorted by code point and joined with ', '; NULL if none."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ", "))


def clinic_region_profile(sites: DataFrame, cities: DataFrame, regions: DataFrame,
                          bounded: bool = False) -> DataFrame:
    """Per clinic legal entity, the distinct region groups and regions of its sites."""
    geo = (lookup(cities.select(F.col("id").alias("city_id"), "region_id"), bounded)
           .join(lookup(regions.select(F.col("id").alias("region_id"), "title", "group_title"),
                        bounded), "region_id", "inner"))
    per_clinic = (sites.select(F.col("legal_id").alias("clinic_legal_id"), "city_id")
                  .join(lookup(geo, bounded), "city_id", "left")
                  .groupBy("clinic_legal_id")
                  .agg(F.collect_set("group_title").alias("_groups"),
                       F.collect_set("title").alias("_regions")))
    return per_clinic.select(
        "clinic_legal_id",
        F.size("_groups").cast("long").alias("region_groups_count"),
        _sorted_join(F.col("_groups")).alias("region_groups"),
        F.size("_regions").cast("long").alias("regions_count"),
        _sorted_join(F.col("_regions")).alias("regions"),
    )


def _group_tiers(groups: DataFrame, clusters: DataFrame, bounded: bool) -> DataFrame:
    return (groups.join(lookup(clusters, bounded),
                        groups["calculator_group_uuid"] == clusters["calculator_group_uuid"], "left")
            .select(groups["clinic_legal_id"], groups["pricelist_id"],
                    cluster_tier(clusters["clinic_cluster_crm_title"]).alias("tier")))


def known_tiers(groups: DataFrame, clusters: DataFrame, bounded: bool = False) -> DataFrame:
    """The tiers that clusters give each clinic, without any default."""
    return (_group_tiers(groups, clusters, bounded).where(F.col("tier").isNotNull())
            .select("clinic_legal_id", "tier").distinct())


def pricelist_price_tiers(groups: DataFrame, clusters: DataFrame, rules: Rules = DEFAULT_RULES,
                          bounded: bool = False) -> DataFrame:
    """Tier per (clinic, pricelist) for the chains priced per pricelist."""
    chains = groups.where(F.col("clinic_legal_id").isin(*rules.pricelist_priced_clinics))
    fallback = F.when(F.col("clinic_legal_id") == rules.standard_default_clinic, F.lit(STANDARD))
    return (_group_tiers(chains, clusters, bounded)
            .select("clinic_legal_id", "pricelist_id",
                    F.coalesce(F.col("tier"), fallback).alias("price_category"))
            .distinct())


def clinic_price_tiers(groups: DataFrame, clusters: DataFrame, rules: Rules = DEFAULT_RULES,
                       bounded: bool = False) -> DataFrame:
    """Tier per clinic for all other clinics; unmapped clusters are economy."""
    others = groups.where(~F.col("clinic_legal_id").isin(*rules.pricelist_priced_clinics))
    return (_group_tiers(others, clusters, bounded)
            .select("clinic_legal_id", F.coalesce(F.col("tier"), F.lit(ECONOMY)).alias("price_category"))
            .distinct())


def lab_claim_links(links: DataFrame, nodes: DataFrame, rules: Rules = DEFAULT_RULES,
                    bounded: bool = False) -> DataFrame:
    """Service links to any node at or below the laboratory node; repeats kept."""
    lab_nodes = nodes.where(F.array_contains("path", rules.lab_node)).select(
        F.col("id").alias("medical_service_id"))
    return links.join(lookup(lab_nodes, bounded), "medical_service_id", "left_semi") \
        .select("registry_record_id", "medical_service_id")


def lab_link_counts(links: DataFrame, nodes: DataFrame, rules: Rules = DEFAULT_RULES,
                    bounded: bool = False, once: bool = False) -> DataFrame:
    """Per claim record, how many laboratory link rows it has (1 with ``once``).

    One row per record, so joining it to the claims never multiplies rows;
    the count is carried as a weight instead.
    """
    counts = lab_claim_links(links, nodes, rules, bounded).groupBy("registry_record_id") \
        .agg(F.count(F.lit(1)).alias("lab_links"))
    if once:
        counts = counts.select("registry_record_id", F.lit(1).cast("long").alias("lab_links"))
    return counts


def patient_age_bands(patients: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return patients.select(F.col("id").alias("patient_id"),
                           age_years(F.col("birth_date"), as_of).alias("age_years"),
                           age_band(F.col("birth_date"), as_of, rules.age_bounds).alias("patient_age"))


def address_region_codes(patients: DataFrame, companies: DataFrame) -> DataFrame:
    """Region group and code of every patient and company address."""
    addresses = (patients.select(F.lit("patient").alias("source"), "id", F.col("address").alias("text"))
                 .unionByName(companies.select(F.lit("company").alias("source"), "id",
                                               F.col("real_address").alias("text"))))
    group = address_region_group(F.col("text"))
    return addresses.select("source", "id", group.alias("region_group"),
                            region_code(group).alias("region_code"))


def program_region_groups(regions: DataFrame) -> DataFrame:
    """Region group per program region title, with how many regions carry that pair.

    Titles are not unique, and every matching region counts, so a claim
    would be counted once per match; the count is kept as a weight rather
    than as repeated rows.
    """
    return (regions.where(F.col("title").isNotNull())
            .groupBy(F.col("title").alias("program_region"), F.col("group_title").alias("program_group"))
            .agg(F.count(F.lit(1)).alias("region_matches")))
