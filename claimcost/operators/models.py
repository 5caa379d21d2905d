"""Learned models: a trend forecast of the average bill and a late-finalization classifier.

Both are fitted with Spark: the trend by least-squares sums aggregated per
segment, the classifier with MLlib's logistic regression over target-encoded
features, so the work is distributed like every other job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules, add_months, month_start, to_date
from claimcost.functions.dates import first_of_month, lit_date, month_index, month_sequence, months_between_starts
from claimcost.operators.cube import is_timely
from claimcost.operators.metrics import rolling_measures

# -- average bill trend -----------------------------------------------------------


def trend_forecast(history: DataFrame, segment: list[str], value: str, time_col: str, first_future,
                   horizon: int = 12, half_life: int = 12) -> DataFrame:
    """Weighted least-squares line per segment through its whole history, extended ``horizon`` months.

    ``history`` has one row per segment and month (``time_col``, first-of-month dates).
    A month counts half as much as one ``half_life`` months later.
    """
    first_future = month_start(first_future)
    t = (month_index(F.col(time_col)) - month_index(lit_date(first_future))).cast("double")
    pts = history.where((F.col(time_col) < lit_date(first_future)) & F.col(value).isNotNull()).select(
        *segment, t.alias("t"), F.col(value).alias("y"), F.pow(F.lit(2.0), t / half_life).alias("w"))
    fit = pts.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("y")).alias("sy"), F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"))
    den = F.col("sw") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("n") >= 2) & (den != 0), (F.col("sw") * F.col("sty") - F.col("st") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("sw"))
    future = month_sequence(lit_date(first_future), lit_date(add_months(first_future, horizon - 1)))
    out = fit.withColumn("report_month", F.explode(future))
    step = (month_index(F.col("report_month")) - month_index(lit_date(first_future))).cast("double")
    return out.select(*segment, "report_month",
                      (F.col("intercept") + F.col("slope") * step).alias("forecast_avg_bill"),
                      F.col("slope").alias("trend_per_month"), F.col("n").cast("int").alias("fitted_months"))


def learned_avg_bill_forecast(cube: DataFrame, as_of, segment: str = "service_type_id", horizon: int = 12,
                              half_life: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Next ``horizon`` months of the timely rolling average bill per segment, from its trend.

    Alongside, ``holdout_mape`` is the error the same method makes when it
    is fitted on the history up to a year earlier and compared with the
    twelve months that followed (NULL when there is no such history).
    """
    history = rolling_measures(cube, as_of, (segment,), ("timely",), rules).select(
        segment, "report_month", "avg_bill")
    first_future = month_start(to_date(as_of))
    forecast = trend_forecast(history, [segment], "avg_bill", "report_month", first_future, horizon, half_life)
    back_start = add_months(first_future, -horizon)
    back = trend_forecast(history, [segment], "avg_bill", "report_month", back_start, horizon, half_life)
    known = history.select(F.col(segment).alias("_segment"), F.col("report_month").alias("_month"), "avg_bill")
    scored = (back.join(known, F.col(segment).eqNullSafe(F.col("_segment")) & (F.col("report_month") == F.col("_month")))
              .where(F.col("avg_bill").isNotNull() & (F.col("avg_bill") != 0))
              .groupBy("_segment").agg(F.avg(F.abs(F.col("forecast_avg_bill") / F.col("avg_bill") - 1))
                                    .alias("holdout_mape")))
    return forecast.join(scored, F.col(segment).eqNullSafe(F.col("_segment")), "left").select(
        segment, "report_month", "forecast_avg_bill", "trend_per_month", "fitted_months", "holdout_mape")


# -- late finalization ------------------------------------------------------------

FEATURES = ("clinic_legal_id", "service_type_id", "gwp_holding_size_cluster", "holding_id", "month_of_year", "arrival_lag")


def late_labels(scoped: DataFrame, registries: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claim rows with ``late`` = 1/0 where the outcome is known on ``as_of``, NULL where it is not.

    Known: the registry is finished (late iff finalized after the grace
    month), or it is still open although the grace month is over (late).
    Unknown: an unfinished registry still inside the grace window.
    """
    arrived = F.greatest(F.col("recieved_date"), F.col("created_at").cast("date"))
    finished = registries.select(F.col("id").alias("registry_id"),
                                 F.col("is_finished_at").isNotNull().alias("_finished"),
                                 first_of_month(arrived).alias("_arrived_month"))
    fin = F.col("registry_finalized_date")
    past_grace = fin.isNotNull() & ~is_timely(rules.grace_months)
    grace_over = F.col("registry_month") < lit_date(add_months(month_start(as_of), -rules.grace_months))
    late = (F.when(F.col("_finished") & fin.isNotNull(), F.when(is_timely(rules.grace_months), 0).otherwise(1))
            .when(past_grace | grace_over, 1))
    return (scoped.join(finished, "registry_id", "left")
            .withColumn("late", late.cast("double"))
            .withColumn("month_of_year", F.month("registry_month"))
            # Known before finalization: how long after the service month the registry arrived.
            .withColumn("arrival_lag", F.coalesce(
                months_between_starts(F.col("_arrived_month"), F.col("registry_month")).cast("double"), F.lit(-1.0)))
            .withColumn("arrival_unknown", F.col("_arrived_month").isNull().cast("double"))
            .withColumn("service_day", F.dayofmonth("registry_record_date").cast("double")))


def _encode(train: DataFrame, column: str, prior: Column, strength: float = 200.0) -> DataFrame:
    """Smoothed late rate per value of ``column``, learned on ``train`` (unseen values get the prior)."""
    return train.groupBy(column).agg(F.sum("late").alias("_k"), F.count(F.lit(1)).alias("_n")).select(
        column, ((F.col("_k") + F.lit(strength) * prior) / (F.col("_n") + F.lit(strength))).alias(f"{column}_rate"))


def late_finalization_model(scoped: DataFrame, registries: DataFrame, as_of, holdout_share: float = 0.2,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Probability that each claim row's registry is finalized late, and the cost at stake.

    Rows with a known outcome are split by registry (a hash, so the split is
    stable) into training and held-out rows.  Each feature is replaced by
    its smoothed late rate on the training rows, and a logistic regression
    combines them.  Every row, known or not, gets ``late_probability``;
    ``expected_late_cost`` is that probability times the billed price.
    ``split`` tells training, held-out, recent (known, but too new to learn
    from) and unknown rows apart.
    """
    from pyspark.ml import Pipeline as MLPipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = late_labels(scoped, registries, as_of, rules)
    # Months still inside the grace window only show their timely registries, so nothing is learned from them.
    grace_over = F.col("registry_month") < lit_date(add_months(month_start(as_of), -rules.grace_months))
    bucket = F.pmod(F.xxhash64("registry_id"), F.lit(1000)) < int(holdout_share * 1000)
    rows = rows.withColumn("split", F.when(F.col("late").isNull(), F.lit("unknown")).when(~grace_over, F.lit("recent"))
                           .when(bucket, F.lit("holdout")).otherwise(F.lit("train")))
    train = rows.where(F.col("split") == "train")
    prior = train.agg(F.avg("late").alias("p"))
    prior_value = F.lit(prior.first()["p"] or 0.0)
    encoded = rows
    for col in FEATURES:
        encoded = encoded.join(_encode(train, col, prior_value), [col], "left")
        encoded = encoded.withColumn(f"{col}_rate", F.coalesce(F.col(f"{col}_rate"), prior_value))
    encoded = encoded.withColumn("log_price", F.log1p(F.greatest(
        F.coalesce(F.col("registry_record_total_price").cast("double"), F.lit(0.0)), F.lit(0.0))))
    inputs = [f"{c}_rate" for c in FEATURES] + ["log_price", "arrival_unknown", "service_day"]
    model = MLPipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01),
    ]).fit(encoded.where(F.col("split") == "train"))
    scored = model.transform(encoded)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "registry_record_id", "registry_id", "registry_month", "clinic_legal_id", "service_type_id", "split",
        F.col("late").cast("int").alias("late"), prob.alias("late_probability"),
        (prob >= 0.5).alias("predicted_late"),
        (prob * F.col("registry_record_total_price").cast("double")).alias("expected_late_cost"))
