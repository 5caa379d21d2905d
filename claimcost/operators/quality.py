"""Data-quality and audit reports over the claims, the lookups and the cube."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules
from claimcost.functions.dates import age_band, first_of_month, lit_date, months_between_starts
from claimcost.functions.tiers import PRICE_TIERS
from claimcost.operators import lookups as L
from claimcost.operators.joins import left_join_spread_nulls, lookup
from claimcost.sources.tables import LOOKUP_KEYS, Sources

PRICE = "registry_record_total_price"


def lookup_key_report(tables: dict) -> DataFrame:
    """Per lookup table: row count, rows with a NULL key part, key values on several rows."""
    parts = []
    for name, df in tables.items():
        keys = LOOKUP_KEYS[name]
        key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", key_null)
        parts.append(per_key.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("_null"), F.col("n"))).alias("null_keys"),
            F.count(F.when(~F.col("_null") & (F.col("n") > 1), 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                 F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
                 F.col("repeated_keys").cast("long").alias("repeated_keys")))
    return reduce(DataFrame.unionByName, parts)


def lookup_coverage(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many claim rows, and how much cost, miss each lookup the cube relies on.

    One pass over the claims: each lookup contributes a presence marker
    through a left join on keys that are unique on the lookup side, then one
    aggregation counts every check at once.
    """
    limit = rules.max_broadcast_bytes
    claims = src.table("claim_records")
    holdings = src.table("holding_profiles").select(
        F.col("id").alias("holding_id"), F.lit(True).alias("_has_holding"),
        (~F.col("exclude_from_all") & ~F.col("partnership")).alias("_eligible"),
        "gwp_holding_size_cluster")
    registries = L.registry_finalization_months(src.table("registry_batches")).withColumn(
        "_has_registry", F.lit(True))
    patients = src.table("patient_cards").select(F.col("id").alias("_patient_key"),
                                                 F.lit(True).alias("_has_patient"))
    companies = src.table("employer_companies").select(F.col("id").alias("company_id"),
                                                       F.lit(True).alias("_has_company"))
    titles = src.table("geo_regions").where(F.col("title").isNotNull()).select(
        F.col("title").alias("program_region")).distinct().withColumn("_has_title", F.lit(True))
    tiers_ok = src.bounded("pricelist_groups", "group_clusters", limit=limit)
    pl = (L.pricelist_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"), rules, tiers_ok)
          .select("clinic_legal_id", "pricelist_id").distinct().withColumn("_has_pl_tier", F.lit(True)))
    cl = (L.clinic_price_tiers(src.table("pricelist_groups"), src.table("group_clusters"), rules, tiers_ok)
          .select("clinic_legal_id").distinct().withColumn("_has_cl_tier", F.lit(True)))

    df = (claims.join(lookup(holdings, src.bounded("holding_profiles", limit=limit)), "holding_id", "left")
          .join(registries, "registry_id", "left"))
    df = left_join_spread_nulls(df, patients, "patient_id", "_patient_key",
                                spread_by=["registry_record_id", "registry_id"])
    df = (df.join(lookup(companies, src.bounded("employer_companies", limit=limit)), "company_id", "left")
          .join(lookup(titles, src.bounded("geo_regions", limit=limit)), "program_region", "left")
          .join(lookup(pl, tiers_ok), ["clinic_legal_id", "pricelist_id"], "left")
          .join(lookup(cl, tiers_ok), "clinic_legal_id", "left"))
    scope_cond = (in_scope_flag(rules) & F.col("_eligible").eqNullSafe(True)
                  & F.col("_has_registry").eqNullSafe(True))
    checks_all = {
        "no_registry": F.col("_has_registry").isNull(),
        "no_holding": F.col("holding_id").isNull() | F.col("_has_holding").isNull(),
    }
    checks_scoped = {
        "no_patient": F.col("patient_id").isNull() | F.col("_has_patient").isNull(),
        "no_company": F.col("company_id").isNull() | F.col("_has_company").isNull(),
        "program_region_unmatched": F.col("program_region").isNotNull() & F.col("_has_title").isNull(),
        "no_price_tier": F.col("_has_pl_tier").isNull() & F.col("_has_cl_tier").isNull(),
        "no_size_class": F.col("gwp_holding_size_cluster").isNull(),
        "not_finalized": F.col("registry_finalized_date").isNull(),
    }
    aggs = [F.count(F.lit(1)).alias("pop_all"), F.count(F.when(scope_cond, 1)).alias("pop_scoped")]
    for name, cond in checks_all.items():
        aggs += [F.count(F.when(cond, 1)).alias(f"{name}__rows"), F.sum(F.when(cond, F.col(PRICE))).alias(f"{name}__loss")]
    for name, cond in checks_scoped.items():
        c = scope_cond & cond
        aggs += [F.count(F.when(c, 1)).alias(f"{name}__rows"), F.sum(F.when(c, F.col(PRICE))).alias(f"{name}__loss")]
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(f"{n}__rows").cast("long").alias("rows"),
                     F.coalesce(F.col(f"{n}__loss"), F.lit(0)).cast("decimal(38,2)").alias("loss"),
                     F.col("pop_all" if n in checks_all else "pop_scoped").cast("long").alias("population"))
            for n in list(checks_all) + list(checks_scoped)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def in_scope_flag(rules: Rules) -> F.Column:
    return ((F.col("registry_record_date") >= lit_date(rules.scope_start))
            & F.col("accounting_type").isin(*rules.accounting_types)
            & F.col("contract_type").isin(*rules.contract_types))


def fanout_audit(scoped: DataFrame, enriched: DataFrame) -> DataFrame:
    """Claims whose cost the lookups multiply: more enriched rows than claim rows."""
    claim = scoped.groupBy("registry_record_id").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.coalesce(F.sum(PRICE), F.lit(0)).cast("decimal(38,2)").alias("claim_loss"))
    enr = enriched.groupBy("registry_record_id").agg(
        F.sum("copies").alias("enriched_rows"),
        F.coalesce(F.sum(F.col(PRICE) * F.col("copies")), F.lit(0)).cast("decimal(38,2)").alias("enriched_loss"))
    return (claim.join(enr, "registry_record_id", "inner")
            .where(F.col("enriched_rows") > F.col("claim_rows"))
            .select("registry_record_id", F.col("claim_rows").cast("long"), F.col("enriched_rows").cast("long"),
                    "claim_loss", "enriched_loss",
                    (F.col("enriched_loss") - F.col("claim_loss")).cast("decimal(38,2)").alias("extra_loss")))


def cube_reconciliation(scoped: DataFrame, cube: DataFrame) -> DataFrame:
    """Per service month: distinct scoped records and cost against the cube's services and loss."""
    s = scoped.groupBy("registry_month").agg(
        F.count_distinct("registry_record_id").alias("scoped_records"),
        F.coalesce(F.sum(PRICE), F.lit(0)).cast("decimal(38,2)").alias("scoped_loss"))
    c = cube.groupBy("registry_month").agg(F.sum("services").alias("cube_services"),
                                           F.sum("loss").alias("cube_loss"))
    return s.join(c, "registry_month", "left").select(
        "registry_month", "scoped_records", "scoped_loss",
        F.coalesce(F.col("cube_services"), F.lit(0)).cast("long").alias("cube_services"),
        F.coalesce(F.col("cube_loss"), F.lit(0)).cast("decimal(38,2)").alias("cube_loss"),
        (F.coalesce(F.col("cube_loss"), F.lit(0)) - F.col("scoped_loss")).cast("decimal(38,2)").alias("loss_gap"))


def region_sources(enriched: DataFrame) -> DataFrame:
    """How claims got their region: program, clinic or address, per region code."""
    return enriched.groupBy(F.col("region_source").alias("source"), "region").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col(PRICE) * F.col("copies")).cast("decimal(38,2)").alias("loss"))


def lab_reclassification(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lab = F.col("service_type_id") == rules.lab_type
    outpatient = F.col("service_type_id") == rules.outpatient_type
    cost = F.col(PRICE) * F.col("copies")
    return enriched.groupBy("registry_month").agg(
        F.count_distinct(F.when(lab, F.col("registry_record_id"))).alias("lab_records"),
        F.count_distinct(F.when(lab & (F.col("lab_links") >= 2), F.col("registry_record_id")))
        .alias("multi_link_records"),
        F.coalesce(F.sum(F.when(lab, cost)), F.lit(0)).cast("decimal(38,2)").alias("lab_loss"),
        F.coalesce(F.sum(F.when(outpatient, cost)), F.lit(0)).cast("decimal(38,2)").alias("outpatient_loss"))


def plan_null_segments(plans: DataFrame) -> DataFrame:
    """Per plan and month: rows, rows with no forecast, and those with a NULL segment key."""
    null_key = (F.col("region").isNull() | F.col("gwp_holding_size_cluster").isNull()
                | F.col("price_category").isNull() | F.col("service_type_id").isNull()
                | F.col("clinic_legal_id").isNull())
    blank = F.col("loss_plan").isNull()
    return plans.groupBy("plan", "report_month").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(F.when(blank, 1)).alias("null_rows"),
        F.count(F.when(blank & null_key, 1)).alias("null_key_rows"))


def finalization_lag(scoped: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per clinic: timely, late and open claim records, and the mean lag in months."""
    lag = months_between_starts(F.col("registry_finalized_date"), F.col("registry_month"))
    rid = F.col("registry_record_id")
    return scoped.withColumn("_lag", lag).groupBy("clinic_legal_id").agg(
        F.count_distinct(F.when(F.col("_lag") <= rules.grace_months, rid)).alias("timely_records"),
        F.count_distinct(F.when(F.col("_lag") > rules.grace_months, rid)).alias("late_records"),
        F.count_distinct(F.when(F.col("_lag").isNull(), rid)).alias("open_records"),
        F.avg(F.col("_lag").cast("double")).alias("mean_lag_months"))


def registry_backlog(registries: DataFrame, claims: DataFrame) -> DataFrame:
    """Unfinished registries by upload month, with the claim cost waiting in them.

    Claims are reduced to one row per registry before the join.
    """
    open_regs = registries.where(F.col("is_finished_at").isNull()).select(
        F.col("id").alias("registry_id"), first_of_month(F.col("created_at")).alias("upload_month"))
    per_registry = claims.groupBy("registry_id").agg(F.count(F.lit(1)).alias("claim_rows"),
                                                     F.sum(PRICE).alias("loss"))
    return (open_regs.join(per_registry, "registry_id", "left")
            .groupBy("upload_month").agg(
                F.count(F.lit(1)).alias("open_registries"),
                F.coalesce(F.sum("claim_rows"), F.lit(0)).cast("long").alias("claim_rows"),
                F.coalesce(F.sum("loss"), F.lit(0)).cast("decimal(38,2)").alias("loss")))


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Claim ids on several rows: copies, distinct variants (NULLs equal), summed price."""
    row = F.struct(*[F.col(c) for c in claims.columns])
    return (claims.groupBy("registry_record_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("variants"),
        F.sum(PRICE).cast("decimal(28,2)").alias("total_price_sum"))
        .where(F.col("copies") >= 2))


def age_band_changes(patients: DataFrame, before: dt.date, after: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    b0 = age_band(F.col("birth_date"), before, rules.age_bounds)
    b1 = age_band(F.col("birth_date"), after, rules.age_bounds)
    return patients.select(F.col("id").alias("patient_id"), b0.alias("band_before"), b1.alias("band_after")) \
        .where(F.col("band_before") != F.col("band_after"))


def excluded_claims(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claim rows outside the reports, each with every test it fails.

    ``spelling_only`` marks rows that would pass if upper case and outer
    blanks of the accounting and contract type were ignored.
    """
    registries = src.table("registry_batches").select(F.col("id").alias("registry_id"), F.lit(True).alias("_registry"))
    holdings = L.eligible_holdings(src.table("holding_profiles")).select(
        F.col("id").alias("holding_id"), F.lit(True).alias("_holding"))
    claims = src.table("claim_records").select("registry_record_id", "registry_record_date", "registry_id", "holding_id",
                                               "accounting_type", "contract_type", F.col(PRICE).alias("loss"))
    rows = (claims.join(lookup(holdings, src.bounded("holding_profiles", limit=rules.max_broadcast_bytes)), "holding_id", "left")
            .join(registries, "registry_id", "left"))

    def passed(condition: F.Column) -> F.Column:
        return F.coalesce(condition, F.lit(False))

    def plain(column: str) -> F.Column:
        return F.lower(F.trim(F.col(column)))

    elsewhere = {"date": passed(F.col("registry_record_date") >= lit_date(rules.scope_start)),
                 "registry": F.col("_registry").isNotNull(), "holding": F.col("_holding").isNotNull()}
    tests = {"date": elsewhere["date"], "accounting": passed(F.col("accounting_type").isin(*rules.accounting_types)),
             "contract": passed(F.col("contract_type").isin(*rules.contract_types)),
             "registry": elsewhere["registry"], "holding": elsewhere["holding"]}
    respelled = passed(plain("accounting_type").isin(*rules.accounting_types)) & passed(
        plain("contract_type").isin(*rules.contract_types))
    reasons = F.concat_ws(",", *[F.when(~test, F.lit(name)) for name, test in tests.items()])
    return (rows.select("registry_record_id", "registry_record_date", "holding_id", "loss", reasons.alias("reasons"),
                        reduce(lambda a, b: a & b, elsewhere.values(), respelled).alias("spelling_only"))
            .where(F.col("reasons") != ""))


def unmapped_clinic_tiers(scoped: DataFrame, groups: DataFrame, clusters: DataFrame, rules: Rules = DEFAULT_RULES,
                          bounded: bool = False) -> DataFrame:
    """Which tier's price level each clinic without a known price tier is nearest to.

    Clinics of exactly one known tier set its mean price per service type.  A
    clinic's cost is compared with what its rows would cost at each level.
    Everything after the first grouping works on a row per clinic and service
    type.
    """
    others = ~F.col("clinic_legal_id").isin(*rules.pricelist_priced_clinics)
    known = (L.known_tiers(groups.where(others), clusters, bounded).groupBy("clinic_legal_id")
             .agg(F.count(F.lit(1)).alias("tiers"), F.max("tier").alias("tier")))
    sums = (scoped.where(others & F.col(PRICE).isNotNull()).groupBy("clinic_legal_id", "service_type_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(PRICE).alias("loss")).join(known, "clinic_legal_id", "left"))
    names = [tier for tier, _ in PRICE_TIERS]

    def level(tier: str) -> F.Column:
        own = (F.col("tiers") == 1) & (F.col("tier") == tier)
        return F.try_divide(F.sum(F.when(own, F.col("loss"))).cast("double"), F.sum(F.when(own, F.col("n"))))

    levels = sums.groupBy(F.col("service_type_id").alias("_type")).agg(*[level(t).alias(f"level_{t}") for t in names]) \
        .dropna(subset=[f"level_{t}" for t in names])
    rows = sums.where(F.col("tiers").isNull()).join(levels, F.col("service_type_id").eqNullSafe(F.col("_type")))

    def ratio_to(tier: str) -> F.Column:
        at_level = F.sum(F.col(f"level_{tier}") * F.col("n"))
        return F.try_divide(F.sum("loss").cast("double"), at_level)

    out = rows.groupBy("clinic_legal_id").agg(
        F.sum("n").cast("long").alias("claim_rows"), F.sum("loss").cast("decimal(38,2)").alias("loss"),
        *[ratio_to(t).alias(f"ratio_{t}") for t in names])
    # Of equally near tiers the first in order wins.
    distances = F.array_compact(F.array(*[F.when(F.col(f"ratio_{t}") > 0, F.struct(
        F.abs(F.log(f"ratio_{t}")).alias("distance"), F.lit(i).alias("order"), F.lit(t).alias("tier")))
        for i, t in enumerate(names)]))
    return out.withColumn("nearest_tier", F.array_min(distances)["tier"])


def partition_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per service month, rows and cost of a stored cube against a rebuilt one, and the rows that only one of them has.

    Both are added up in one grouping over all columns, so a month whose
    counts and sums agree still shows rows that differ.
    """
    both = (stored.withColumn("_stored", F.lit(1)).withColumn("_rebuilt", F.lit(0))
            .unionByName(rebuilt.withColumn("_stored", F.lit(0)).withColumn("_rebuilt", F.lit(1))))
    rows = both.groupBy(*stored.columns).agg(F.sum("_stored").alias("s"), F.sum("_rebuilt").alias("r"))

    def total(column: F.Column) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    out = rows.groupBy("registry_month").agg(
        total(F.col("s")).alias("stored_rows"), total(F.col("r")).alias("rebuilt_rows"),
        total(F.col("loss") * F.col("s")).cast("decimal(38,2)").alias("stored_loss"),
        total(F.col("loss") * F.col("r")).cast("decimal(38,2)").alias("rebuilt_loss"),
        total(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("extra_rows"))
    return out.withColumn("drifted", (F.col("missing_rows") > 0) | (F.col("extra_rows") > 0))
