"""Trip duration prediction.

Log duration is modelled as the sum of an intercept, a ride effect (plan, bike type and time) and a route effect.
The log transform makes the effects multiplicative and limits the influence of outliers such as unreturned bikes,
so a prediction is a typical duration rather than an arithmetic mean. Effects with few trips are shrunk towards
their parent: a rare route towards its start station, and a rare station or ride type towards zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cleaning import normalize_plan_name
from tripmart.functions.clock import is_weekend, utc_day, utc_hour
from tripmart.functions.rows import row_hash
from tripmart.operators.skew import lookup_join
from tripmart.schema import ROUTE, STATION
from tripmart.sources.scratch import materialize

# Durations outside this range are recording errors or bikes that weren't returned.
PLAUSIBLE_MINUTES = (1, 1440)
HOURS_PER_DAYPART = 6

# Shrinkage strength: the trip count at which a group's mean and its parent's have equal weight.
RIDE_PRIOR_TRIPS = 5
STATION_PRIOR_TRIPS = 20
ROUTE_PRIOR_TRIPS = 0.5


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: the intercept `base` (None without training rows) and one materialized table per effect."""

    base: float | None
    rides: DataFrame
    stations: DataFrame
    routes: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on trips with a plausible duration, in a single scan."""
        valid_trips = _with_group_keys(
            trips.filter(F.col("duration_minutes").between(*PLAUSIBLE_MINUTES))
        )
        group_stats = materialize(
            valid_trips.groupBy("_ride", "_station", "_route").agg(
                F.count("*").alias("trips"),
                F.sum(F.log("duration_minutes")).alias("total"),
            )
        )
        count, total = F.col("trips"), F.col("total")
        base = group_stats.agg(F.sum(total) / F.sum(count)).first()[0]

        ride_effect = F.sum(total - count * F.lit(base)) / (
            F.sum(count) + RIDE_PRIOR_TRIPS
        )
        rides = materialize(
            group_stats.groupBy("_ride").agg(ride_effect.alias("ride_effect"))
        )
        residual_sum = F.sum(total - count * (F.lit(base) + F.col("ride_effect")))
        route_residuals = materialize(
            lookup_join(group_stats, rides, ["_ride"])
            .groupBy("_station", "_route")
            .agg(F.sum(count).alias("trips"), residual_sum.alias("total"))
        )
        station_effect = F.sum(total) / (F.sum(count) + STATION_PRIOR_TRIPS)
        stations = materialize(
            route_residuals.groupBy("_station").agg(
                station_effect.alias("station_effect")
            )
        )
        route_effect = (total + ROUTE_PRIOR_TRIPS * F.col("station_effect")) / (
            count + ROUTE_PRIOR_TRIPS
        )
        routes = route_residuals.join(stations, "_station").select(
            "_route", route_effect.alias("route_effect")
        )
        return cls(base, rides, stations, materialize(routes))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, even for unseen or null feature values. End time and duration are not read."""
        keyed_trips = _with_group_keys(trips)
        for key, effects in (
            ("_ride", self.rides),
            ("_station", self.stations),
            ("_route", self.routes),
        ):
            keyed_trips = lookup_join(keyed_trips, effects, [key], "left")
        location_effect = F.coalesce("route_effect", "station_effect", F.lit(0.0))
        minutes = F.exp(
            F.lit(self.base) + F.zeroifnull("ride_effect") + location_effect
        )
        return keyed_trips.select(
            *trips.columns, F.round(minutes, 4).alias("predicted_minutes")
        )


def _with_group_keys(trips: DataFrame) -> DataFrame:
    """Add the ride, station and route join keys. Hashing keeps them compact and null-safe."""
    ride_features = {
        "_plan": normalize_plan_name("subscriber_type"),
        "_weekend": is_weekend(utc_day("start_time")),
        "_daypart": F.floor(utc_hour("start_time") / HOURS_PER_DAYPART),
    }
    keys = {
        "_ride": row_hash(*ride_features, "bike_type"),
        "_station": row_hash(STATION),
        "_route": row_hash(*ROUTE),
    }
    return trips.withColumns(ride_features).withColumns(keys).drop(*ride_features)
