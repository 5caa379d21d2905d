"""Prices of the same services over the years, clinic by clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE = "registry_record_total_price"


def clinic_price_inflation(scoped: DataFrame, links: DataFrame) -> DataFrame:
    """Per clinic and year, how much dearer the services became that it also billed the year before.

    Only claims with exactly one medical service tell its price.  The index is
    the geometric mean of the price change weighted by last year's use and by
    this year's, so it stays 1 however use shifts at unchanged prices.
    """
    service = F.col("medical_service_id")
    single = (links.groupBy("registry_record_id").agg(F.min(service).alias("service"), F.max(service).alias("_other"))
              .where(F.col("service") == F.col("_other")).drop("_other"))
    rows = (scoped.where(F.col(PRICE) > 0).select("registry_record_id", "clinic_legal_id", PRICE, F.year("registry_record_date").alias("year"))
            .join(single, "registry_record_id"))
    # From here on a row per clinic, service and year.
    yearly = rows.groupBy("clinic_legal_id", "service", "year").agg(F.count(F.lit(1)).alias("n"), F.sum(PRICE).cast("double").alias("cost"))
    by_year = Window.partitionBy("clinic_legal_id", "service").orderBy("year")
    before = F.lag(F.struct("year", "n", "cost")).over(by_year)
    pairs = yearly.withColumn("before", F.when(before["year"] == F.col("year") - 1, before))
    matched = F.col("before").isNotNull()
    now, then = F.col("cost") / F.col("n"), F.col("before.cost") / F.col("before.n")

    def change(weight: Column) -> Column:
        return F.sum(now * weight) / F.sum(then * weight)

    weights = [F.when(matched, F.col(n)) for n in ("before.n", "n")]
    return (pairs.groupBy("clinic_legal_id", "year").agg(
        F.count(F.when(matched, 1)).alias("matched_services"),
        (F.sum(F.when(matched, F.col("cost"))) / F.sum("cost")).alias("matched_share"),
        F.sqrt(change(weights[0]) * change(weights[1])).alias("price_index")).where(F.col("matched_services") > 0))
