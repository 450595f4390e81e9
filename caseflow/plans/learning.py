"""Predictions over the reporting mart and a daily case-volume forecast."""

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.learning import FeatureSpec, fit, held_out_by_case_digit, prepare
from caseflow.plans.warehouse import case_fact, support_mart
from caseflow.schemas import CLOSED

# Mart attributes a referral model may use: anything but the five feedback labels.
REFERRAL_FEATURES = FeatureSpec(
    categorical=("priority_details", "severity", "communication_mode", "department", "brand",
                 "call_center_vendor", "call_center_country", "case_country", "sub_commodity_desc"),
    numeric=("hours_to_close", "sla_hours"),
)

# Attributes known when a case opens (no close date, survey or label columns).
HOURS_FEATURES = FeatureSpec(
    categorical=("priority", "priority_details", "severity", "communication_mode", "department", "brand",
                 "call_center_vendor", "call_center_country", "case_country", "sub_commodity_desc"),
    numeric=("sla_hours",),
)


def referral_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = support_mart(spark, base_dir).where((F.col("status") == CLOSED) & F.col("Referral_Feedback").isNotNull())
    return prepare(mart, REFERRAL_FEATURES).withColumn(
        "label", (F.col("Referral_Feedback") == "Positive").cast("double"))


def train_referral_model(train: DataFrame):
    return fit(train, REFERRAL_FEATURES, GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7))


def predict_referral_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a closed, surveyed case gives positive referral feedback (held-out cases)."""
    train, test = held_out_by_case_digit(referral_rows(spark, base_dir))
    # each pipeline stage and boosting round scans the training rows; keep them once
    model = train_referral_model(train.persist())
    train.unpersist()
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select("case_no", p.alias("positive_probability"), (p >= 0.5).alias("predicted_positive"))


def run_referral_model(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Train, save the pipeline (its stages carry the feature list) and report the test AUC."""
    train, test = held_out_by_case_digit(referral_rows(spark, base_dir))
    model = train_referral_model(train.persist())
    train.unpersist()
    model.write().overwrite().save(model_path)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return {"model_path": model_path, "features": REFERRAL_FEATURES.columns, "test_auc": auc}


def hours_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = support_mart(spark, base_dir).where(F.col("hours_to_close").isNotNull() & (F.col("hours_to_close") >= 0))
    # the model's columns alone: the mart's others cost most of its time, and would be kept in memory for the training
    return prepare(mart.select("case_no", "hours_to_close", *HOURS_FEATURES.columns), HOURS_FEATURES).withColumn(
        "label", F.col("hours_to_close").cast("double"))


def train_hours_model(train: DataFrame):
    """Linear model of log(1 + hours).  Resolution times are long-tailed; on the log
    scale the fit tracks the typical (median-like) case, which is what a
    mean-absolute-error target rewards."""
    return fit(train.withColumn("label", F.log1p("label")), HOURS_FEATURES, LinearRegression(regParam=0.01))


def _hours_prediction() -> "F.Column":
    return F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))


def predict_hours_to_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted hours to close for held-out cases from attributes known at opening."""
    train, test = held_out_by_case_digit(hours_rows(spark, base_dir))
    model = train_hours_model(train.persist())
    train.unpersist()
    scored = model.transform(test)
    return scored.select("case_no", _hours_prediction().alias("predicted_hours"))


def run_hours_model(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Train, save, and report test mean absolute error next to the training-median baseline."""
    train, test = held_out_by_case_digit(hours_rows(spark, base_dir))
    model = train_hours_model(train)
    model.write().overwrite().save(model_path)
    median = train.agg(F.median("label")).collect()[0][0]
    scored = model.transform(test).withColumn("p", _hours_prediction())
    m = scored.agg(F.avg(F.abs(F.col("p") - F.col("label"))).alias("mae"),
                   F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline")).collect()[0]
    return {"model_path": model_path, "test_mae": m["mae"], "median_baseline_mae": m["baseline"], "train_median": median}


# ------------------------------------------------------------------ forecasting

FORECAST_DAYS = 28


def daily_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases per create date, with zero-case days of the span filled in."""
    fact = case_fact(spark, base_dir).where(F.col("case_create_date").isNotNull())
    counts = fact.groupBy(F.col("case_create_date").alias("day")).agg(F.count(F.lit(1)).alias("cases"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("cases", F.lit(0)).cast("double").alias("cases"))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double")).withColumn(
        "dow", F.dayofweek("day").cast("string"))


# Linear trend plus day-of-week effects.  A month-of-year effect was tried and
# lowered accuracy on rolling held-out months, so it is left out.
FORECAST_FEATURES = FeatureSpec(categorical=("dow",), numeric=("t",))


def fit_volume_model(history: DataFrame, origin: dt.date):
    return fit(_calendar_features(history, origin).withColumn("label", F.col("cases")), FORECAST_FEATURES,
               LinearRegression(regParam=0.1, elasticNetParam=0.0))


def forecast_from(history: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``horizon`` days after the history's last day: linear trend plus
    day-of-week effects, fitted on the daily series (one row per day, so the fit
    grows with the calendar span, not with the number of cases)."""
    bounds = history.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).collect()[0]
    model = fit_volume_model(history, bounds["lo"])
    future = history.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(bounds["hi"]), F.col("id").cast("int")).alias("day"))
    scored = model.transform(_calendar_features(future, bounds["lo"]))
    return scored.select("day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_cases"))


def forecast_daily_case_volume(spark: SparkSession, base_dir: str, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Expected new cases for each of the ``horizon`` days after the last create date."""
    return forecast_from(daily_new_cases(spark, base_dir), horizon)
