"""The claim-cost cube: enriched claims grouped by fourteen keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.functions.dates import add_months_col
from claimcost.functions.measures import PRICE_TO_LOSS

CUBE_KEYS = (
    "holding_id", "holding_name", "gwp_holding_size_cluster", "region", "price_category",
    "service_type_id", "service_type", "patient_id", "clinic_legal_id", "clinic_legal_title",
    "registry_month", "registry_finalized_date", "priority", "patient_age",
)
# The part that enriched claims are dealt to: the same for all rows of one cube cell.
CUBE_PART = "cube_part"
CUBE_COLUMNS = CUBE_KEYS + ("services", "loss", "loss_fr", "loss_exp", "loss_fr_exp")


def loss_cube(enriched: DataFrame) -> DataFrame:
    """Group enriched claims by the fourteen keys (NULL is a value of its own).

    ``services`` counts distinct claim records; the four losses add every
    row, each as many times as it has ``copies``, in exact decimals.  Claims
    that come dealt out by ``CUBE_PART`` are grouped where they are.
    """
    part = [CUBE_PART] if CUBE_PART in enriched.columns else []
    sums = [F.sum(F.col(price) * F.col("copies")).cast("decimal(28,2)").alias(loss)
            for price, loss in PRICE_TO_LOSS]
    return (enriched.groupBy(*part, *CUBE_KEYS)
            .agg(F.count_distinct("registry_record_id").alias("services"), *sums)
            .select(*CUBE_COLUMNS))


def is_timely(grace_months: int = 1) -> F.Column:
    """Finalized no later than ``grace_months`` after the service month (calendar months)."""
    return F.col("registry_finalized_date") <= add_months_col(F.col("registry_month"), grace_months)


def timely(cube: DataFrame, grace_months: int = 1) -> DataFrame:
    """Cube rows finalized in time; a NULL finalization is never timely."""
    return cube.where(F.col("registry_finalized_date").isNotNull() & is_timely(grace_months))
