"""Measure helpers: loss columns, pair keys and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claim price columns and the loss each one sums to.
PRICE_TO_LOSS = (
    ("registry_record_total_price", "loss"),
    ("registry_record_total_price_without_franchise", "loss_fr"),
    ("registry_record_total_price_after_expertise", "loss_exp"),
    ("registry_record_total_price_without_franchise_after_expertise", "loss_fr_exp"),
)
LOSSES = tuple(loss for _, loss in PRICE_TO_LOSS)
PRICES = tuple(price for price, _ in PRICE_TO_LOSS)


def pair_key(patient: str = "patient_id", clinic: str = "clinic_legal_id") -> Column:
    """The (patient, clinic) pair as a struct: NULL members stay distinct values."""
    return F.struct(F.col(patient).alias("p"), F.col(clinic).alias("c"))


def current_month_key(patient: Column, clinic: Column) -> Column:
    """Text key ``<patient or 0>-<clinic>``; NULL when the clinic is NULL."""
    return F.concat(F.coalesce(patient, F.lit(0)).cast("string"), F.lit("-"), clinic.cast("string"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
