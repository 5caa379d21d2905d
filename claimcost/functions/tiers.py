"""Clinic price tiers from the clinic cluster titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinic cluster titles (exact text) and the price tier each one stands for.
# The tier spellings are fixed output values.
PRICE_TIERS = (
    ("econom", ("Эконом", "Эконом+")),
    ("standart", ("Стандарт", "Стандарт+")),
    ("vip", ("VIP", "VIP+", "Супер VIP")),
)
ECONOMY = "econom"
STANDARD = "standart"


def cluster_tier(title: Column) -> Column:
    """The tier of a cluster title; NULL for any other title or NULL."""
    expr = None
    for tier, titles in PRICE_TIERS:
        cond = title.isin(*titles)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr
