"""The report dataset: both rolling series and both plans under one series tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcost.operators.forecast import PLAN_COLUMNS
from claimcost.operators.rolling import SERIES_COLUMNS

# Columns that hold a plan's fractional pair forecast or its double losses,
# and so are DOUBLE for every row of the dataset.
DOUBLE_COLUMNS = ("patient_id", "loss", "loss_fr", "loss_exp", "loss_fr_exp")
DATASET_COLUMNS = ("series_type",) + SERIES_COLUMNS


def tag_series(df: DataFrame, tag: str) -> DataFrame:
    """Tag a rolling series or a plan, matching plan columns to series columns by position."""
    if list(df.columns[:len(PLAN_COLUMNS)]) == list(PLAN_COLUMNS):
        df = df.select(*[F.col(p).alias(s) for p, s in zip(PLAN_COLUMNS, SERIES_COLUMNS)])
    cols = [F.col(c).cast("double").alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in SERIES_COLUMNS]
    return df.select(F.lit(tag).alias("series_type"), *cols)


def monitor_dataset(timely: DataFrame, all_claims: DataFrame, plans: dict) -> DataFrame:
    """Stack the series (duplicates kept): timely, current, then each plan under its tag."""
    parts = [tag_series(timely, "timely"), tag_series(all_claims, "current")]
    parts += [tag_series(df, tag) for tag, df in plans.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
