"""Approximate and learned jobs: checked against exact results and held-out outcomes."""

from pyspark.sql import functions as F

from claimcost.plans import jobs

from conftest import data_dir

SCALE = "sf0.01"

def test_approx_rolling_pairs_within_five_percent(spark):
    folder = data_dir(SCALE)
    exact = {(r["method"], r["report_month"]): r for r in jobs.avg_bill_rolling(spark, folder).collect()}
    approx = jobs.approx_rolling_pairs(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["method"], r["report_month"])]
        assert r["loss"] == e["loss"]
        assert abs(r["approx_pairs"] - e["pairs"]) <= 0.05 * e["pairs"]

def test_approx_clinic_patients(spark):
    folder = data_dir(SCALE)
    from claimcost.operators.claims import scoped_claims
    from claimcost.sources.tables import Sources
    scoped = scoped_claims(Sources(spark, folder))
    exact = {(r[0], r[1]): r[2] for r in scoped.groupBy(
        "clinic_legal_id", F.year("registry_month").alias("y")).agg(F.count_distinct("patient_id")).collect()}
    for r in jobs.approx_clinic_patients(spark, folder).collect():
        n = exact[(r["clinic_legal_id"], r["service_year"])]
        if n < 100:
            assert r["approx_patients"] == n
        else:
            assert abs(r["approx_patients"] - n) <= 0.05 * n

def test_approx_price_quantiles_rank_error(spark):
    folder = data_dir(SCALE)
    from claimcost.operators.claims import scoped_claims
    from claimcost.sources.tables import Sources
    scoped = scoped_claims(Sources(spark, folder)).where(F.col("registry_record_total_price").isNotNull())
    prices = {}
    for r in scoped.select("service_type_id", F.col("registry_record_total_price").cast("double")).collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_price_quantiles(spark, folder).collect():
        values = prices[r["service_type_id"]]
        assert r["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(v <= r[col] for v in values) / len(values)
            assert abs(share - q) <= 0.01 + 1 / len(values)

def test_late_model_beats_base_rate_on_held_out_rows(spark):
    rows = jobs.late_finalization_model(spark, data_dir(SCALE)).where(F.col("split") == "holdout") \
        .select("late", "late_probability").collect()
    assert rows
    pos = [r["late_probability"] for r in rows if r["late"] == 1]
    neg = [r["late_probability"] for r in rows if r["late"] == 0]
    # Area under the ROC curve from pairwise ranks; 0.5 is a coin toss.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.55

def test_learned_forecast_shape(spark):
    out = jobs.learned_avg_bill_forecast(spark, data_dir(SCALE)).collect()
    months = {r["report_month"] for r in out}
    assert len(months) == 12
    assert all(r["forecast_avg_bill"] is not None for r in out)
