"""Held-out quality of the models and the forecast."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.plans import learning


def test_referral_model_beats_chance(spark, sf001, scratch):
    report = learning.run_referral_model(spark, sf001, f"{scratch}/referral")
    assert report["test_auc"] >= 0.55
    preds = learning.predict_referral_feedback(spark, sf001)
    bad = preds.where((F.col("positive_probability") < 0) | (F.col("positive_probability") > 1))
    assert bad.count() == 0
    assert preds.where(F.col("case_no").endswith("0")).count() == preds.count() > 0


def test_hours_model_beats_the_median(spark, sf001, scratch):
    report = learning.run_hours_model(spark, sf001, f"{scratch}/hours")
    assert report["test_mae"] < report["median_baseline_mae"]
    preds = learning.predict_hours_to_close(spark, sf001)
    assert preds.where(F.col("predicted_hours") < 0).count() == 0


def test_forecast_beats_the_mean_on_rolling_held_out_months(spark, sf001):
    series = learning.daily_new_cases(spark, sf001).cache()
    last = series.agg(F.max("day")).collect()[0][0]
    model_err, mean_err = [], []
    for k in range(1, 5):
        cut = last - dt.timedelta(days=28 * k)
        history = series.where(F.col("day") <= F.lit(cut))
        future = series.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(cut + dt.timedelta(days=28))))
        joined = learning.forecast_from(history, 28).join(future, "day")
        assert joined.count() == 28
        mean = history.agg(F.avg("cases")).collect()[0][0]
        m = joined.agg(F.avg(F.abs(F.col("forecast_cases") - F.col("cases"))).alias("model"),
                       F.avg(F.abs(F.lit(mean) - F.col("cases"))).alias("mean")).collect()[0]
        model_err.append(m["model"])
        mean_err.append(m["mean"])
    assert sum(model_err) < sum(mean_err)
