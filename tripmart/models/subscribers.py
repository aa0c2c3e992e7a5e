"""Subscription plan prediction from a trip's start station, start time, bike type and duration.

A naive Bayes classifier: each feature value adjusts a plan's odds by how often the two co-occur relative to the
plan's prior. Training is a single counting pass, regardless of the number of trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.cleaning import normalize_plan_name
from tripmart.functions.clock import is_weekend, utc_day, utc_hour
from tripmart.operators.ranking import top_n
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize

# Smoothing strength: the trip count at which a feature value's plan distribution and the prior have equal weight.
PRIOR_TRIPS = 20
DURATION_BANDS_PER_DOUBLING = 2
# Round scores so that they don't depend on floating-point summation order.
DECIMALS = 9


@dataclass(frozen=True)
class PlanModel:
    """A fitted model: the most frequent plan with its log prior, and log-odds shifts per plan and observed feature value.

    Any plan in the training data can be predicted, regardless of its frequency or the number of plans.
    """

    commonest: Row | None
    evidence: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> PlanModel:
        """Fit the model on trips that have a plan."""
        labelled = trips.withColumn(
            "plan", normalize_plan_name("subscriber_type")
        ).filter(F.isnotnull("plan"))
        feature_values = labelled.withColumns(_feature_columns()).select(
            "plan", _explode_features()
        )
        counts = materialize(feature_values.groupBy("clue", "value", "plan").count())
        total = counts.agg(F.sum("count")).first()[0] or 1
        shares = materialize(
            counts.groupBy("plan").agg((F.sum("count") / total).alias("share"))
        )
        log_prior = F.log("share").alias("prior")
        shift = F.log1p(F.col("count") / (PRIOR_TRIPS * F.col("share"))).alias("shift")
        evidence = lookup_join(counts, shares, ["plan"]).select(
            "clue", "value", "plan", log_prior, shift
        )
        return cls(
            top_n(shares, F.desc("share"), ["plan"], 1)
            .select(log_prior, "plan")
            .first(),
            materialize(evidence),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_plan`, which is null only if there were no training rows. The actual plan is not read.

        Each distinct feature combination is scored once. Shifts are non-negative, so a plan never observed with
        any of a trip's feature values can't outscore the most frequent plan.
        """
        if self.commonest is None:
            return trips.withColumn("predicted_plan", F.lit(None).cast("string"))
        featurized = trips.withColumns(_feature_columns())
        features = list(_feature_columns())
        feature_values = (
            featurized.select(features).distinct().select("*", _explode_features())
        )
        log_odds = F.round(F.max("prior") + F.sum("shift"), DECIMALS).alias("log_odds")
        scored = (
            lookup_join(feature_values, self.evidence, ["clue", "value"])
            .groupBy(*features, "plan")
            .agg(log_odds)
        )
        best_plan = F.max(F.struct("log_odds", "plan"))["plan"].alias("_plan")
        predictions = materialize(
            scored.filter(F.col("log_odds") > self.commonest.prior)
            .groupBy(features)
            .agg(best_plan)
        )
        predicted_plan = F.coalesce("_plan", F.lit(self.commonest.plan)).alias(
            "predicted_plan"
        )
        return lookup_join(featurized, predictions, features, "left").select(
            *trips.columns, predicted_plan
        )


def _feature_columns() -> dict[str, Column]:
    duration_band = F.floor(F.log2("duration_minutes") * DURATION_BANDS_PER_DOUBLING)
    return {
        "_where": F.xxhash64("start_station_id"),
        "_when": F.xxhash64(is_weekend(utc_day("start_time")), utc_hour("start_time")),
        "_how": F.xxhash64("bike_type", duration_band),
    }


def _explode_features() -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("clue"), F.col(name).alias("value"))
                for name in _feature_columns()
            )
        )
    )
