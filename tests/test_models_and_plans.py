"""Model quality laws, and properties of the physical plans."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fareway import jobs
from fareway.plans.analytics import route_day_passengers

from .conftest import data_dir


def test_forecast_is_no_worse_than_last_week(spark):
    source = data_dir("sf0.01")
    forecast = jobs.ridership_forecast(spark, source)
    series = route_day_passengers(jobs.trip_operations_summary(spark, source))
    naive = series.select("route_id", F.date_add("trip_date", 7).alias("trip_date"),
                          F.col("total_passengers").alias("naive"))
    row = (forecast.join(naive, ["route_id", "trip_date"], "left").fillna(0, ["naive"])
           .agg(F.avg(F.abs(F.col("predicted_passengers") - F.col("actual_passengers"))).alias("model"),
                F.avg(F.abs(F.col("naive") - F.col("actual_passengers"))).alias("naive"),
                F.min("predicted_passengers").alias("lowest"), F.min("trip_date").alias("first"))
           .collect()[0])
    assert row["model"] <= row["naive"] + 1e-9
    assert row["lowest"] >= 0 and str(row["first"]) >= "2026-04-19"


def test_failure_model_ranks_failures_first(spark):
    scored = jobs.payment_failure_model(spark, data_dir("sf0.01"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.65
    assert scored.where((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).isEmpty()


def test_segments_cover_every_rider(spark):
    source = data_dir("sf0.01")
    segments = jobs.rider_segments(spark, source)
    assert segments.count() == jobs.rider_activity(spark, source).count()
    assert segments.select(F.count_distinct("segment")).first()[0] > 1
    assert segments.inputFiles() == []  # the features are stored, not worked out again from the landed tables


def test_anomaly_scores_one_row_per_trip(spark):
    source = data_dir("sf0.01")
    scores = jobs.trip_anomaly_scores(spark, source)
    assert scores.count() == jobs.trip_context(spark, source).count()
    assert scores.where(F.col("anomaly_score") < 0).isEmpty()


def test_audit_sample_is_stratified_and_repeatable(spark):
    source = data_dir("sf0.01")
    first = jobs.stratified_payment_audit_sample(spark, source)
    again = jobs.stratified_payment_audit_sample(spark, source)
    assert sorted(r["id"] for r in first.collect()) == sorted(r["id"] for r in again.collect())
    per = {r["franchise_id"]: r["n"] for r in first.groupBy("franchise_id").agg(F.count("*").alias("n")).collect()}
    sizes = {r["franchise_id"]: r["n"] for r in jobs.revenue_by_franchise(spark, source)
             .select("franchise_id", F.col("successful_transactions").alias("n")).collect()}
    assert per == {k: min(20, v) for k, v in sizes.items()}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark):
    source = data_dir("sf0.01")
    for name in ("route_performance_summary", "daily_revenue", "rider_journeys", "seat_double_bookings"):
        physical = plan(getattr(jobs, name)(spark, source))
        assert "CartesianProduct" not in physical and "BroadcastNestedLoopJoin" not in physical
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_scans_read_only_needed_columns(spark):
    physical = plan(jobs.revenue_by_type(spark, data_dir("sf0.01")))
    schema = physical.split("ReadSchema: ")[1].split(">")[0]
    assert "passenger" not in schema and "external_id" not in schema


def test_current_state_limits_before_the_shuffle(spark):
    physical = plan(jobs.current_trips(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in physical
