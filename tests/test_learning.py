"""Test graph algorithms, clustering and regression against brute-force implementations on small inputs."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, make_df, make_raw_trips_df, collect_rows
from tripmart.operators import sizing
from tripmart.operators.clustering import k_means
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.regression import Moments
from tripmart.plans.predictions import duration_backtest, fit_tip_models
from tripmart.schemas import GREEN, YELLOW


@pytest.mark.parametrize(
    ("edges", "damping"),
    [
        ([(0, 1, 5), (0, 2, 1), (1, 1, 2), (1, 2, 1), (3, 0, 1)], 0.85),
        ([(0, 1, 1), (1, 0, 1), (2, 0, 1)], 0.5),
        ([], 0.85),
    ],
    ids=["dead ends", "cycle", "no edges"],
)
def test_page_rank_matches_brute_force(spark, edges, damping):
    scores_df = page_rank(
        spark.range(5).toDF("node"),
        make_df(spark, "source long, target long, weight long", edges),
        damping,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        brute_force.page_rank(range(5), edges, damping), abs=1e-9
    )


def test_shortest_paths_break_ties_by_hop_count_and_handle_long_chains(spark):
    chain = [(n, n + 1, 10**10) for n in range(10)]
    edges = [*chain, (0, 2, 2 * 10**10), (0, 10, 10**12), (3, 1, 1), (20, 21, 5)]
    paths_df = shortest_paths(
        make_df(spark, "source long, target long, cost long", edges)
    )
    assert_same_rows(paths_df, brute_force.shortest_paths(edges))
    assert (0, 10, 10**11, 9) in collect_rows(paths_df)


def test_graph_algorithms_match_brute_force_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1 << 40)
    edges = [(0, 1, 2), (1, 2, 3), (0, 2, 9)]
    edges_df = make_df(spark, "source long, target long, weight long", edges)
    scores_df = page_rank(spark.range(3).toDF("node"), edges_df, damping=0.5)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        brute_force.page_rank(range(3), edges, 0.5), abs=1e-9
    )
    assert_same_rows(
        shortest_paths(edges_df.withColumnRenamed("weight", "cost")),
        brute_force.shortest_paths(edges),
    )


def make_blobs():
    rng = random.Random(1)
    centres = itertools.product(range(3), range(2))
    return [
        (x + rng.gauss(0, 0.05), y + rng.gauss(0, 0.05))
        for x, y in centres
        for _ in range(30)
    ]


@pytest.mark.parametrize(
    "points",
    [
        make_blobs(),
        [(0.1, 0.7)] * 200 + make_blobs(),
        [(n / 1000, 1.0) for n in range(20)] + [(170.0, -80.0)],
    ],
    ids=["blobs", "hot point", "far outlier"],
)
def test_k_means_converges_to_compact_clusters(spark, points):
    clusters = k_means(
        make_df(spark, "x double, y double", points), 6, tolerance=0.0005
    )
    assert len(clusters) == 6
    brute_force.assert_clusters_converged(
        points, [(*cluster.centre, cluster.size) for cluster in clusters]
    )


def test_k_means_converges_with_zero_tolerance(spark):
    clusters = k_means(
        make_df(spark, "x double, y double", make_blobs()), 4, tolerance=0
    )
    assert len(clusters) == 4
    brute_force.assert_clusters_converged(
        make_blobs(), [(*cluster.centre, cluster.size) for cluster in clusters]
    )


@pytest.mark.parametrize(
    "points", [[], [(0.1, 0.3)] * 7, [(0.1, 0.3)] * 3 + [(0.1, 0.3000001), (5.0, 5.0)]]
)
def test_k_means_returns_one_cluster_per_distinct_point_when_fewer_than_k(
    spark, points
):
    clusters = k_means(
        make_df(spark, "x double, y double", points), 6, tolerance=0.0005
    )
    assert [(*cluster.centre, cluster.size) for cluster in clusters] == [
        (*p, points.count(p)) for p in sorted(set(points))
    ]


def test_least_squares_matches_numpy(spark):
    values = np.random.default_rng(1).normal(size=(50, 3)) * [1, 100, 5] + [1e4, 0, 3]
    df = make_df(
        spark, "a double, b double, y double", [*values.tolist(), (None, 1.0, 1e9)]
    )
    fit = Moments.of(df, ["a", "b", "y"]).fit(["a", "b"], "y")
    assert [fit.intercept, *fit.weights.values(), fit.rmse] == pytest.approx(
        brute_force.fit_least_squares(values)
    )


@pytest.mark.parametrize(
    "tolls",
    [lambda n: 0.3, lambda n: 0.0, lambda n: n / 10],
    ids=["constant", "zero", "collinear"],
)
def test_rank_deficient_tip_model_has_null_estimates(spark, tolls):
    trips = [
        {
            "fare_amount": 1.1 * n,
            "trip_distance": n % 3 + 1,
            "tolls_amount": tolls(n),
            "tip_amount": n % 4,
        }
        for n in range(1, 20)
    ]
    models_df = fit_tip_models(
        {
            GREEN: make_raw_trips_df(spark, GREEN, *trips),
            YELLOW: make_raw_trips_df(spark, YELLOW, {}),
        }
    )
    assert collect_rows(models_df) == [
        ("green", 19, *[None] * 5),
        ("yellow", 0, *[None] * 5),
    ]


@pytest.mark.parametrize("training_trips", [0, 3])
def test_durations_are_predicted_for_unseen_zones(spark, training_trips):
    holdout_trip = {
        "pickup": "2019-08-01 10:00:00",
        "pulocationid": None,
        "dolocationid": "new",
        "trip_distance": 99.0,
    }
    trips = [{}] * training_trips + [
        {**holdout_trip, "dropoff": f"2019-08-01 {time}"}
        for time in ("10:00:59", "10:01:00", "13:00:00")
    ]
    backtest_df = duration_backtest(
        make_raw_trips_df(spark, YELLOW, *trips), YELLOW, date(2019, 7, 1)
    )
    (short_actual, short_pred), (long_actual, long_pred) = sorted(
        collect_rows(backtest_df, "actual_minutes", "predicted_minutes")
    )
    assert (short_actual, long_actual) == (1, 180)
    assert 0 < short_pred == long_pred < math.inf
