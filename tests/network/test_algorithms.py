"""Compare the graph algorithms with single-machine reference implementations on difficult topologies."""

import random
from itertools import combinations, pairwise

import pytest

from tests.support.compare import assert_close, collect_rows
from tests.support.guarantees import solve_pagerank
from tests.support.rows import make_route_trip, make_trips_df
from tripmart.network.components import station_networks
from tripmart.network.districts import station_communities
from tripmart.network.pagerank import station_rank
from tripmart.network.paths import ride_time_from_hub
from tripmart.operators import skew

INVALID_STATION_TRIPS = [
    make_route_trip(None, 1),
    make_route_trip(1, None),
    make_route_trip(900, "Event"),
    make_route_trip(901, "1.0"),
]


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(2).sample(range(1, 201), 200)
    trips = make_trips_df(
        spark,
        *(make_route_trip(*edge) for edge in pairwise(chain)),
        make_route_trip(500, 500),
        make_route_trip(-3, "0600"),
        *INVALID_STATION_TRIPS
    )
    expected = [
        (-3, -3, 2),
        *((station, 1, 200) for station in sorted(chain)),
        (500, 500, 1),
        (600, -3, 2),
    ]
    assert collect_rows(station_networks(trips)) == expected


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {station: {station} for edge in edges for station in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (station, min(members), len(members)) for station, members in components.items()
    )
    assert (
        collect_rows(
            station_networks(
                make_trips_df(spark, *(make_route_trip(*edge) for edge in edges))
            )
        )
        == expected
    )


def test_shortest_path_prefers_faster_multi_hop_route_over_direct_edge(spark):
    chain_trips = [make_route_trip(*edge, minutes=2) for edge in pairwise(range(1, 14))]
    other_trips = [
        make_route_trip(1, 13, 20),
        make_route_trip(1, 13, 30),
        make_route_trip(1, 7, 0),
        make_route_trip(1, 7, None),
        make_route_trip(5, 5, 9),
        make_route_trip(99, 1),
    ]
    expected = [
        *((station, 1, 2.0 * (station - 1)) for station in range(1, 14)),
        (99, 1, None),
    ]
    assert (
        collect_rows(
            ride_time_from_hub(
                make_trips_df(spark, *chain_trips, *other_trips, *INVALID_STATION_TRIPS)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "links",
    [
        [(*edge, 1) for edge in pairwise(range(25))],
        [*((station, 0, station) for station in range(1, 20)), (0, 1, 1), (30, 30, 2)],
        [(7, 7, 1)],
    ],
    ids=["chain into a dead end", "star with a swing", "one station"],
)
def test_pagerank_matches_linear_system_solution(spark, links):
    trips = make_trips_df(
        spark,
        *(
            make_route_trip(source, target)
            for source, target, count in links
            for _ in range(count)
        ),
        *INVALID_STATION_TRIPS
    )
    assert_close(
        collect_rows(station_rank(trips)), solve_pagerank(links), tolerance=0.001
    )


def test_cliques_connected_by_single_trips_form_separate_communities(spark):
    cliques = [range(first_id, first_id + 5) for first_id in (10, 20, 30)]
    intra_clique_trips = [
        make_route_trip(*edge) for clique in cliques for edge in combinations(clique, 2)
    ] * 3
    communities_df = station_communities(
        make_trips_df(
            spark,
            *intra_clique_trips,
            make_route_trip(10, 20),
            make_route_trip(21, 31),
            make_route_trip(77, 77),
            *INVALID_STATION_TRIPS
        )
    )
    expected = [
        *((station, clique[0], 5) for clique in cliques for station in clique),
        (77, 77, 1),
    ]
    assert (
        collect_rows(communities_df, "station_id", "district_id", "district_size")
        == expected
    )
    assert collect_rows(
        communities_df.groupBy().sum("departures", "departures_within")
    ) == [(93, 91)]


@pytest.mark.parametrize(
    "analysis", [station_rank, ride_time_from_hub, station_communities]
)
def test_salting_hub_edges_does_not_change_result(spark, monkeypatch, analysis):
    hub_trips = [
        make_route_trip(*edge, minutes=station)
        for station in range(1, 40)
        for edge in ((0, station), (station, 0))
    ]
    trips = make_trips_df(
        spark,
        *hub_trips,
        make_route_trip(50, 51),
        make_route_trip(51, 50),
        make_route_trip(39, 50)
    )
    expected = collect_rows(analysis(trips))

    salt_calls, original_salt = [], skew.salt
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 10)
    monkeypatch.setattr(
        skew,
        "salt",
        lambda df, num_salts: salt_calls.append(df) or original_salt(df, num_salts),
    )
    assert_close(collect_rows(analysis(trips)), expected, tolerance=0.002)
    assert salt_calls
