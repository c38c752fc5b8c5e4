"""Compare operators with pure Python references, using low thresholds to exercise skew handling."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airledger.operators import groups
from airledger.operators.as_of import join_as_of
from airledger.operators.components import connected_components
from airledger.operators.lookup import Lookup
from airledger.operators.outliers import sigma_clip, with_median_and_mad
from airledger.operators.proximity import cluster_by_distance, pairs_within
from airledger.operators.runs import find_equal_value_runs
from airledger.operators.smoothing import with_exponential_smoothing
from airledger.operators.spelling import nearest_names
from tests.support import get_query_plan, collect_sorted_rows, parse_utc

START = parse_utc("2024-03-01")


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def group_by_key(pairs) -> dict:
    result = defaultdict(list)
    for key, value in pairs:
        result[key].append(value)
    return result


def labels_to_components(node_labels) -> set[frozenset]:
    return {
        frozenset(members)
        for members in group_by_key(
            (label, node) for node, label in node_labels
        ).values()
    }


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_lookup_above_broadcast_limit_uses_skew_join(spark, setting, capsys):
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        setting(f"spark.sql.adaptive.{name}", "10k")
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 100).alias("text")
    )

    assert Lookup.of(lookup_df).is_broadcast
    result_df = (
        Lookup.of(lookup_df, broadcast_limit=50_000)
        .attach(df, "key")
        .agg(F.sum("id"), F.count("text"))
    )
    assert tuple(result_df.collect()[0]) == (sum(range(100_000)), 95_000)
    plan = get_query_plan(result_df, capsys)
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "shape", ["text", "struct(text)", "array(text)", "map(1, binary(text))"]
)
def test_lookup_size_estimate_includes_nested_values(spark, shape):
    text_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    lookup_df = text_df.selectExpr("id", f"{shape} AS value")
    assert not Lookup.of(lookup_df, broadcast_limit=10_000).is_broadcast
    assert Lookup.of(lookup_df, broadcast_limit=20_000).is_broadcast


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_key_limits_rows_before_shuffle(spark, setting, capsys, threshold):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = spark.range(300).withColumn("key", F.least("id", F.lit(1)))
    top_n_df = groups.top_n_per_key(df, ["key"], [F.desc("id")], 3)
    assert collect_sorted_rows(top_n_df, "key", "position", "id") == [
        (0, 1, 0),
        (1, 1, 299),
        (1, 2, 298),
        (1, 3, 297),
    ]
    assert ("WindowGroupLimit" if threshold > 3 else "xxhash64") in get_query_plan(
        top_n_df, capsys
    )


def test_row_numbers_are_consecutive_across_range_buckets(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_LIMIT", 10)
    sort_keys = sorted(random.Random(1).sample(range(-50, 200), 40))
    df = spark.createDataFrame(
        [("a", n) for n in sort_keys] + [("b", 7)], "key string, n bigint"
    )
    expected = [("a", n, rank) for rank, n in enumerate(sort_keys, 1)] + [("b", 7, 1)]
    assert (
        collect_sorted_rows(
            groups.number_rows(df, "key", "n", "rank"), "key", "n", "rank"
        )
        == expected
    )


def test_equal_value_runs_continue_across_days_and_gaps(spark):
    rng = random.Random(2)
    points = [
        (
            key,
            START + timedelta(hours=hour),
            rng.choices([0, 1], weights)[0],
            float(rng.randrange(99)),
        )
        for key, weights in {"calm": [30, 1], "busy": [1, 1], "flat": [1, 0]}.items()
        for hour in sorted(rng.sample(range(24 * 30), 120))
    ]
    expected = []
    for key, series in group_by_key((point[0], point) for point in points).items():
        runs = [
            list(run)
            for _, run in itertools.groupby(series, key=lambda point: point[2])
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            peak = max(point[3] for point in run)
            expected.append(
                (
                    key,
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    len(run),
                    next_run and next_run[0][1],
                    peak,
                )
            )
    df = spark.createDataFrame(
        points, "key string, time timestamp, state int, level double"
    )
    assert collect_sorted_rows(
        find_equal_value_runs(df, "key", "time", ["state"], peak_of="level")
    ) == sorted(expected)


def test_as_of_join_matches_latest_event_within_tolerance(spark):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        return [
            (
                row_id,
                rng.choice(["hot", "hot", "cold", None]),
                START + timedelta(seconds=rng.randrange(600)),
            )
            for row_id in range(count)
        ]

    rows = [*generate_rows(200), (200, "hot", None)]
    events = generate_rows(80)
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (event_time, event_id)
            for event_id, event_key, event_time in events
            if key
            and time
            and event_key == key
            and 0 <= (time - event_time).total_seconds() <= 20
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    schema = "n int, key string, time timestamp"
    events_df = spark.createDataFrame(events, schema).withColumn("label", F.col("n"))
    joined_df = join_as_of(
        spark.createDataFrame(rows, schema), events_df, "key", "time", 20, ["n"]
    )
    assert collect_sorted_rows(joined_df, "n", "event.label") == expected


@pytest.fixture
def samples() -> list[tuple[str, float]]:
    rng = random.Random(4)
    group_sizes = {"odd": 301, "even": 300, "pair": 2}
    random_samples = [
        (key, rng.lognormvariate(0, 0.6))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    # The last value in the "tie" group is exactly three standard deviations from the mean.
    return random_samples + [("flat", 0.1)] * 30 + [("tie", 0.1)] * 9 + [("tie", 0.7)]


@pytest.mark.parametrize("group_limit", [1000, 1])
def test_median_and_mad_are_exact(spark, monkeypatch, samples, group_limit):
    monkeypatch.setattr("airledger.operators.outliers._SKETCH_ACCURACY", 50)
    expected = []
    for key, values in sorted(group_by_key(samples).items()):
        median = statistics.median(values)
        expected += [
            (
                key,
                len(values),
                median,
                statistics.median(abs(v - median) for v in values),
            )
        ] * len(values)
    stats_df = with_median_and_mad(
        spark.createDataFrame(samples, "key string, x double"),
        ["key"],
        "x",
        group_limit,
    )
    assert (
        collect_sorted_rows(stats_df, "key", "group_size", "median", "mad") == expected
    )


@pytest.mark.parametrize("group_limit", [1000, 0])
def test_sigma_clip_iterates_until_convergence(spark, samples, group_limit):
    expected = []
    for key, values in sorted(group_by_key(samples).items()):
        inliers = values
        for iterations in itertools.count():
            mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-12
            ]
            if next_inliers == inliers:
                break
            inliers = next_inliers
        expected.append(
            (key, len(inliers), len(values) - len(inliers), mean, stddev, iterations)
        )
    clipped_df = sigma_clip(
        spark.createDataFrame(samples, "key string, x double"),
        "key",
        "x",
        group_limit=group_limit,
    )
    actual = {key: tuple(stats) for key, *stats in collect_sorted_rows(clipped_df)}
    assert actual == {
        key: pytest.approx(tuple(stats), rel=1e-12, abs=0) for key, *stats in expected
    }


def test_smoothing_preserves_state_across_arrow_batches(spark, setting, samples):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = []
    for _, values in sorted(group_by_key(samples).items()):
        expected += itertools.accumulate(
            values, lambda acc, value: 0.2 * value + 0.8 * acc
        )
    df = spark.createDataFrame(
        [(*sample, n) for n, sample in enumerate(samples)],
        "key string, x double, n int",
    )
    actual = collect_sorted_rows(
        with_exponential_smoothing(df, "key", "n", "x", 0.2, "y"), "key", "n", "y"
    )
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-12)
    assert {row[2] for row in actual if row[0] == "flat"} == {0.1}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_fuzzy_matching_finds_every_best_match_within_edit_distance(spark):
    rng = random.Random(5)

    def generate_words(count: int) -> set[str]:
        return {
            "".join(rng.choices("abBč\U0001f600", k=rng.randrange(10)))
            for _ in range(count)
        }

    texts = generate_words(300) | {"x" * 3000}
    names = generate_words(40) | {"x" * 2999 + "y"}
    best_matches = {
        text: min(
            (edit_distance(text.lower(), name.lower()), name)
            for name in names
            if abs(len(name) - len(text)) < 9
        )
        for text in texts - {"x" * 3000}
    } | {"x" * 3000: (1, "x" * 2999 + "y")}
    expected = sorted(
        (text, name, distance)
        for text, (distance, name) in best_matches.items()
        if distance <= 2
    )
    input_dfs = [
        spark.createDataFrame([(word,) for word in words], "word string")
        for words in (texts, names)
    ]
    assert collect_sorted_rows(nearest_names(*input_dfs, 2)) == expected


@pytest.mark.parametrize("small_graph_edges", [1000, 20])
def test_connected_components_on_path_and_star_graphs(spark, small_graph_edges):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 130)]
        + [(-1, -2), (-2, -1)]
    )
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), small_graph_edges
    )
    assert labels_to_components(labels_df.collect()) == brute_force_components(
        {n for edge in edges for n in edge}, edges
    )


@pytest.fixture
def places() -> list[tuple[str, float, float]]:
    rng = random.Random(6)
    town = [(45 + rng.uniform(0, 0.1), 19 + rng.uniform(0, 0.14)) for _ in range(110)]
    antimeridian = [
        (rng.uniform(0, 0.03), rng.choice([-1, 1]) * rng.uniform(179.98, 180))
        for _ in range(20)
    ]
    pole = [(rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(20)]
    colocated = [(45.05, 19.05)] * 25
    return [
        (f"s{n:03}", *coords)
        for n, coords in enumerate(town + antimeridian + pole + colocated)
    ]


def find_nearby_pairs(locations) -> dict[tuple[str, str], float]:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    distances = {
        (a[0], b[0]): 2
        * 6371
        * math.asin(math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2)
        for a, b in itertools.combinations(locations, 2)
    }
    return {pair: km for pair, km in distances.items() if km <= 1}


def test_pairs_within_returns_each_nearby_pair_once(spark, places):
    df = spark.createDataFrame(places, "name string, latitude double, longitude double")
    actual = collect_sorted_rows(pairs_within(df, 1.0, block_size=4))
    assert [row[:2] for row in actual] == sorted(find_nearby_pairs(places))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        find_nearby_pairs(places), abs=1e-8
    )


def test_distance_clusters_match_connected_components_of_nearby_pairs(spark, places):
    df = spark.createDataFrame(places, "name string, latitude double, longitude double")
    expected = brute_force_components(
        [place[0] for place in places], find_nearby_pairs(places)
    )
    assert (
        labels_to_components(cluster_by_distance(df, 1.0, block_size=2).collect())
        == expected
    )
