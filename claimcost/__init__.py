"""Claim-cost reporting on Spark: the average bill per patient-clinic pair.

Raw claim lines and their lookups go through one pipeline: scoped claims,
enriched claims, the loss cube, two rolling twelve-month series (late claims
included or cut off), two forecasts and one report dataset, plus reports,
data-quality checks and streaming upkeep built on the same operators.
"""

from claimcost.config import DEFAULT_RULES, SNAPSHOT_DATE, Rules

__all__ = ["DEFAULT_RULES", "SNAPSHOT_DATE", "Rules"]
