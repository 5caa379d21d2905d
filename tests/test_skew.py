"""Hot keys: claims with no patient spread over tasks; results unchanged by partitioning."""

from pyspark.sql import functions as F

from claimcost.operators.joins import left_join_spread_nulls


def test_null_keys_spread_over_partitions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # A third of the rows have no patient: the hot group the salt has to split.
        claims = spark.range(0, 3000).select(
            F.col("id").alias("registry_record_id"),
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("long").alias("patient_id"))
        patients = spark.range(0, 50).select(F.col("id").alias("_key"), (F.col("id") * 2).alias("value"))
        joined = left_join_spread_nulls(claims, patients, "patient_id", "_key", ["registry_record_id"])
        tasks = (joined.where(F.col("patient_id").isNull())
                 .select(F.spark_partition_id().alias("p")).distinct().count())
        assert tasks > 1
        got = {r["registry_record_id"]: r["value"] for r in joined.collect()}
        assert len(got) == 3000
        assert all((got[i] is None) if i % 3 == 0 else got[i] == (i % 50) * 2 for i in got)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cube_does_not_depend_on_input_partitioning(spark):
    import os
    from claimcost.operators.claims import enriched_claims
    from claimcost.operators.cube import loss_cube
    from claimcost.sources.tables import Sources
    from compare import same_rows
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    base = loss_cube(enriched_claims(src, "2023-07-15")).collect()
    shuffled = src.with_frame("claim_records", src.table("claim_records").repartition(7, "clinic_legal_id"))
    again = loss_cube(enriched_claims(shuffled, "2023-07-15")).collect()
    assert same_rows(base, again)[0]
