"""Random small cubes: the shortcut algorithms equal a plain computation in Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimcost.config import add_months
from claimcost.operators.development import avg_bill_vintages
from claimcost.operators.forecast import plan
from claimcost.operators.metrics import rolling_measures
from claimcost.plans.pipeline import cube_schema

AS_OF = "2022-09-15"
FIRST_REPORT = dt.date(2020, 12, 1)
LAST_REPORT = dt.date(2022, 8, 1)
MONTHS = [add_months(dt.date(2020, 1, 1), i) for i in range(33)]

row = st.tuples(
    st.sampled_from([None, 1, 2, 3]),          # patient
    st.sampled_from([10, 11, None]),           # clinic
    st.sampled_from(MONTHS),                   # service month
    st.sampled_from([None, 0, 1, 2, 5]),       # months to finalization
    st.sampled_from([1, 2]),                   # service type
    st.integers(min_value=-50, max_value=500),  # loss
)


def to_cube(spark, rows):
    data = []
    for p, c, m, lag, t, loss in rows:
        fin = None if lag is None else add_months(m, lag)
        data.append((1, "h", "S", 1, "econom", t, "type", p, c, "clinic", m, fin, 0, 1, 1,
                     Decimal(loss), Decimal(loss), Decimal(loss), Decimal(loss)))
    return spark.createDataFrame(data, cube_schema())


def timely(m, lag):
    return lag is not None and lag <= 1


def brute_rolling(rows):
    out = {}
    r = FIRST_REPORT
    while r <= LAST_REPORT:
        for method in ("all", "timely"):
            sel = [x for x in rows if add_months(r, -11) <= x[2] <= r and (method == "all" or timely(x[2], x[3]))]
            if sel:
                out[(method, r)] = (sum(x[5] for x in sel), len({(x[0], x[1]) for x in sel}))
        r = add_months(r, 1)
    return out


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_rolling_measures_match_brute_force(spark, rows):
    got = {(r["method"], r["report_month"]): (int(r["loss"]), r["pairs"])
           for r in rolling_measures(to_cube(spark, rows), AS_OF).collect()}
    assert got == brute_rolling(rows)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_vintages_match_brute_force(spark, rows):
    got = {(r["vintage"], r["report_month"]): (int(r["loss"]), r["pairs"])
           for r in avg_bill_vintages(to_cube(spark, rows), AS_OF).collect()}
    want = {}
    v = dt.date(2021, 1, 1)
    while v <= dt.date(2022, 9, 1):
        seen = [x for x in rows if x[3] is not None and add_months(x[2], x[3]) < v]
        r = FIRST_REPORT
        while r < v:
            sel = [x for x in seen if add_months(r, -11) <= x[2] <= r]
            if sel:
                want[(v, r)] = (sum(x[5] for x in sel), len({(x[0], x[1]) for x in sel}))
            r = add_months(r, 1)
        v = add_months(v, 1)
    assert got == want


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.sampled_from(["month_of_year", "chronological"]))
def test_plan_pairs_match_brute_force(spark, rows, mode):
    start = dt.date(2021, 7, 1)
    got = {(r["report_month"], r["service_type_id"], r["clinic_legal_id"]): r["unique_patient_clinic_plan"]
           for r in plan(to_cube(spark, rows), start, mode).collect()}
    base = [x for x in rows if timely(x[2], x[3]) and add_months(start, -12) <= x[2] <= add_months(start, -1)]
    want = {}
    for k in range(1, 13):
        r = add_months(start, k - 1)
        for t, c in {(x[4], x[1]) for x in base}:
            seg = [x for x in base if x[4] == t and x[1] == c]
            if mode == "month_of_year":
                rem = [x for x in seg if x[2].month > r.month]
            else:
                rem = [x for x in seg if x[2] > add_months(r, -12)]
            pairs = len({(x[0], x[1]) for x in rem})
            base_pairs = len({(x[0], x[1]) for x in seg})
            # A NULL clinic never matches its base totals, so its forecast is NULL.
            want[(r, t, c)] = None if c is None else pairs + k / 12 * base_pairs
    assert set(got) == set(want)
    for key, value in want.items():
        assert (got[key] is None) if value is None else abs(got[key] - value) < 1e-9
