import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, collect_values
from tests.support.rows import make_route_trip, trip, make_trips_df
from tripmart.models.duration import DurationModel
from tripmart.models.subscribers import PlanModel


def test_duration_model_uses_route_and_bike_type_and_ignores_invalid_durations(spark):
    durations = {
        (1, "assisted"): 5,
        (1, "cargo"): 10,
        (2, "assisted"): 20,
        (2, "cargo"): 40,
    }
    valid_trips = [
        make_route_trip(source, 9, minutes, bike_type=bike_type)
        for (source, bike_type), minutes in durations.items()
    ]
    invalid_trips = [
        make_route_trip(1, 9, minutes, bike_type="cargo")
        for minutes in (None, -5, 0, 9000)
    ]
    model = DurationModel.fit(
        make_trips_df(spark, *(valid_trips + invalid_trips) * 100)
    )

    predictions = model.predict(
        make_trips_df(spark, *valid_trips).drop("duration_minutes", "end_time")
    )
    expected = [
        (*key, pytest.approx(minutes, rel=0.03)) for key, minutes in durations.items()
    ]
    assert (
        collect_rows(predictions, "start_station_id", "bike_type", "predicted_minutes")
        == expected
    )

    unseen_predictions = model.predict(
        make_trips_df(
            spark, make_route_trip(1, "new"), make_route_trip(2, None), trip(None, None)
        )
    )
    assert collect_values(unseen_predictions, "predicted_minutes") == pytest.approx(
        [50**0.5, 200**0.5, 800**0.5], rel=0.1
    )


def test_plan_model_predicts_from_features_and_falls_back_to_majority_class(spark):
    commuter_trip = make_route_trip(1, 9, 5, subscriber_type=" ANNUAL ")
    visitor_trip = make_route_trip(2, 9, 90, subscriber_type="Day pass")
    model = PlanModel.fit(
        make_trips_df(
            spark,
            *[commuter_trip] * 60,
            *[visitor_trip] * 40,
            *[make_route_trip(2, 9, subscriber_type=" ")] * 99
        )
    )
    unlabelled_df = make_trips_df(
        spark, commuter_trip, visitor_trip, trip(None, None, bike_type="new")
    ).drop("subscriber_type")
    expected = [(1, "annual"), (2, "day pass"), (None, "annual")]
    assert (
        collect_rows(model.predict(unlabelled_df), "start_station_id", "predicted_plan")
        == expected
    )


def test_plan_model_predicts_minority_class_when_features_indicate_it(spark):
    majority_trip = make_route_trip(1, 9, subscriber_type="Annual")
    minority_trip = make_route_trip(2, 9, subscriber_type="Staff")
    model = PlanModel.fit(
        make_trips_df(spark, *[majority_trip] * 9960, *[minority_trip] * 40)
    )
    predictions = collect_rows(
        model.predict(make_trips_df(spark, majority_trip, minority_trip)),
        "start_station_id",
        "predicted_plan",
    )
    assert predictions == [(1, "annual"), (2, "staff")]


@pytest.mark.parametrize(
    "model, column",
    [(DurationModel, "predicted_minutes"), (PlanModel, "predicted_plan")],
)
def test_empty_training_set_yields_null_prediction_for_every_trip(spark, model, column):
    trips = make_trips_df(spark, make_route_trip(1, 2), make_route_trip(1, 2))
    assert collect_values(
        model.fit(trips.filter(F.lit(False))).predict(trips), column
    ) == [None, None]
