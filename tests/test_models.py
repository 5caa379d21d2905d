"""The trend forecast, the late-finalization labels and the report order on hand-made rows."""

import datetime as dt

from claimcost.operators.forecast import plan_order
from claimcost.operators.models import late_labels, trend_forecast


def test_months_of_any_age_change_the_forecast(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(36)]

    def forecast(first_value):
        rows = [("a", m, 100.0 + i) for i, m in enumerate(months)]
        rows[0] = ("a", months[0], first_value)
        history = spark.createDataFrame(rows, "segment string, month date, bill double")
        return [r["forecast_avg_bill"] for r in trend_forecast(history, ["segment"], "bill", "month", "2023-01-01", 2)
                .orderBy("report_month").collect()]

    straight = forecast(100.0)
    assert [round(x, 6) for x in straight] == [136.0, 137.0]
    assert forecast(500.0) != straight


def test_open_registries_past_their_grace_month_are_late(spark):
    day = dt.datetime(2023, 5, 20)
    registries = spark.createDataFrame(
        [(1, dt.date(2023, 5, 20), day, None), (2, dt.date(2023, 5, 20), day, dt.datetime(2023, 6, 2)),
         (3, dt.date(2023, 5, 20), day, dt.datetime(2023, 7, 2))],
        "id long, recieved_date date, created_at timestamp_ntz, is_finished_at timestamp_ntz")
    month = lambda m: dt.date(2023, m, 1)
    claims = spark.createDataFrame(
        [(1, month(5), month(5), day.date()), (1, month(6), month(5), day.date()),
         (2, month(5), month(6), day.date()), (3, month(5), month(7), day.date())],
        "registry_id long, registry_month date, registry_finalized_date date, registry_record_date date")
    found = {(r["registry_id"], r["registry_month"].month): r["late"]
             for r in late_labels(claims, registries, "2023-07-15").collect()}
    # Registry 1 is open: too late for May, still within the month of grace for June.
    assert found == {(1, 5): 1.0, (1, 6): None, (2, 5): 0.0, (3, 5): 1.0}


def test_plan_rows_in_report_order(spark):
    month = lambda m: dt.date(2022, m, 1)
    rows = [(month(2), "L", 1.0), (month(1), None, 2.0), (month(1), "XL", 3.0), (month(1), "M", None), (month(1), "M", 4.0)]
    plan = spark.createDataFrame(rows, "report_month date, gwp_holding_size_cluster string, loss_plan double")
    out = [(r["plan"], r["order_group"], r["report_month"].month, r["gwp_holding_size_cluster"])
           for r in plan_order({"b": plan, "a": plan.limit(1)}).collect()]
    assert out == [("a", 1, 2, "L"), ("b", 1, 1, "M"), ("b", 1, 1, "M"), ("b", 2, 1, "XL"), ("b", 3, 1, None), ("b", 4, 2, "L")]
