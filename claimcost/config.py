"""Business rules of the claim-cost reporting, gathered in one frozen object.

Every job takes a :class:`Rules` instance; the defaults are the rules the
reporting has always used.  ``as_of`` is never part of the rules: each job
takes it as an explicit argument so that no result depends on the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

SNAPSHOT_DATE = "2023-07-15"


def to_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(value) -> dt.date:
    d = to_date(value)
    return d.replace(day=1)


def add_months(value, months: int) -> dt.date:
    d = month_start(value)
    idx = d.year * 12 + d.month - 1 + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


@dataclass(frozen=True)
class Rules:
    # Claims dated before this day are out of scope.
    scope_start: dt.date = dt.date(2020, 1, 1)
    # Accounting and contract types of the risk portfolio (exact text).
    accounting_types: tuple = ("fronting_risk",)
    contract_types: tuple = ("fronting_mixed", "fronting_risk")
    # First report month of the rolling series: the first full trailing year.
    first_report_month: dt.date = dt.date(2020, 12, 1)
    # Length of the rolling window, in months.
    window_months: int = 12
    # A claim is timely when finalized no later than this many months after
    # its service month (both sides taken as first-of-month dates).
    grace_months: int = 1
    # Service-tree node of laboratory tests.
    lab_node: int = 353
    # Outpatient claims with a laboratory link become this service type.
    outpatient_type: int = 1
    lab_type: int = 0
    lab_type_title: str = "Лаборатория"
    # Clinic chains whose price tier depends on the pricelist, and the one of
    # them that defaults to the standard tier.
    pricelist_priced_clinics: tuple = (409, 443)
    standard_default_clinic: int = 409
    # Age bands: under the first bound, between the bounds inclusive, above.
    age_bounds: tuple = (18, 48)
    # Growth uplift of the forecast by service type, and for all others.
    uplift_by_service_type: dict = field(default_factory=lambda: {2: 0.20})
    default_uplift: float = 0.04
    # Fixed-size lookups stored in at most this many bytes are broadcast to
    # the join; larger ones are joined with a shuffle.
    max_broadcast_bytes: int = 64 * 1024 * 1024


DEFAULT_RULES = Rules()
