"""Named queries that run the models on a data directory. Predictions are made on held-out trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.cleaning import normalize_plan_name
from tripmart.functions.clock import day_start
from tripmart.models import demand, profiles
from tripmart.models.duration import DurationModel
from tripmart.models.subscribers import PlanModel
from tripmart.sources.tables import read_trips

# First day of the holdout period.
CUTOFF = dt.date(2024, 1, 29)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff and predict the duration of all later trips."""
    trips = read_trips(spark, data_dir)
    is_training = F.col("start_time") < day_start(F.lit(cutoff))
    predictions = DurationModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select(
        "trip_id", "start_time", "duration_minutes", "predicted_minutes"
    )


def predict_subscriber_type(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Train on labelled trips before the cutoff and predict the plan of all remaining trips."""
    trips = read_trips(spark, data_dir).withColumn(
        "plan", normalize_plan_name("subscriber_type")
    )
    is_training = (
        F.isnotnull("plan") & (F.col("start_time") < day_start(F.lit(cutoff)))
    ).eqNullSafe(True)
    predictions = PlanModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select("trip_id", "start_time", "plan", "predicted_plan")


def forecast_station_demand(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly trip starts per station for the week starting at the cutoff."""
    return demand.forecast_station_demand(read_trips(spark, data_dir), cutoff)


def detect_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a station's demand deviates from its seasonal baseline."""
    return demand.detect_demand_anomalies(read_trips(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly distribution of trip starts."""
    return profiles.cluster_station_profiles(read_trips(spark, data_dir))
