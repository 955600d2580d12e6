"""Compare the operators with brute-force reference implementations on random data with one hot key."""

import math
import random
import statistics
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwake.operators import graph, running
from clickwake.operators.asof import asof_join
from clickwake.operators.copies import expand_copies
from clickwake.operators.learning import fit_logistic_regression, compute_roc_auc
from clickwake.operators.nearest import with_nearest_site
from clickwake.operators.throttle import select_slot_candidates, throttle
from clickwake.operators.windows import with_trailing_sums
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def draw():
    return random.Random(7)


def random_skewed_key(rng) -> str:
    return "hot" if rng.random() < 0.6 else rng.choice("abcxyz")


def test_hot_key_is_numbered_in_bounded_chunks(spark):
    df = spark.range(400_000).select(F.lit("hot").alias("key"), "id").repartition(3)
    numbered = running.with_preceding_aggregates(
        running.with_ordered_chunks(df, ["key"], ["id"]), ["key"], n=running.row_count()
    )
    chunk_sizes = [
        row["count"]
        for row in numbered.filter("n = id")
        .groupBy(running.CHUNK_COLUMN)
        .count()
        .collect()
    ]
    assert sum(chunk_sizes) == 400_000
    assert max(chunk_sizes) == 65_536


def test_preceding_aggregates_span_chunk_boundaries(spark, draw):
    rows = [
        (random_skewed_key(draw), seq, draw.choice([None, draw.randrange(1_000)]))
        for seq in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, turn int, value int")
    aggregates = {
        "top": running.max_aggregate("value"),
        "sum": running.total("value"),
        "last": running.last("value"),
    }
    result = running.with_preceding_aggregates(
        running.with_ordered_chunks(df, ["key"], ["turn"]), ["key"], **aggregates
    )

    def expected_row(key, seq):
        preceding = [
            value
            for row_key, row_seq, value in rows
            if row_key == key and row_seq < seq and value is not None
        ]
        return (
            seq,
            max(preceding, default=None),
            sum(preceding),
            next(reversed(preceding), None),
        )

    assert collect_sorted_rows(result.select("turn", *aggregates)) == [
        expected_row(key, seq) for key, seq, _ in rows
    ]


def test_medians_are_exact_for_odd_and_even_groups(spark, draw):
    rows = [
        (random_skewed_key(draw), row_id, float(draw.randrange(30)))
        for row_id in range(300)
    ] + [("lone", 300, 1.0)]
    df = spark.createDataFrame(rows, "key string, number int, value double")
    result = running.with_median(df, ["key"], "value", "number")
    values_by_key = {
        key: [value for row_key, _, value in rows if row_key == key]
        for key, _, _ in rows
    }
    assert collect_sorted_rows(result.select("number", "group_size", "median")) == [
        (row_id, len(values_by_key[key]), statistics.median(values_by_key[key]))
        for key, row_id, _ in rows
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_within_tolerance(spark, draw, forward):
    left = [
        (row_id, random_skewed_key(draw), draw.randrange(200)) for row_id in range(300)
    ]
    right = {
        (random_skewed_key(draw), draw.randrange(200)): f"offer {offer_id}"
        for offer_id in range(60)
    }
    offers = [(*lookup_key, offer) for lookup_key, offer in right.items()]
    result = asof_join(
        spark.createDataFrame(left, "number int, key string, time bigint"),
        spark.createDataFrame(offers, "key string, time bigint, offer string"),
        ["key"],
        "time",
        forward=forward,
        tolerance=5,
    )

    def expected_offer(key, time):
        lookup_keys = (
            (key, time + offset if forward else time - offset) for offset in range(6)
        )
        return next(
            (right[lookup_key] for lookup_key in lookup_keys if lookup_key in right),
            None,
        )

    assert collect_sorted_rows(result) == [
        (row_id, key, time, expected_offer(key, time)) for row_id, key, time in left
    ]


def test_expand_copies_restores_exact_row_counts(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 10_001), ("hot", 95_000)]
    expanded = expand_copies(spark.createDataFrame(counts, "key string, copies bigint"))
    assert collect_sorted_rows(expanded.groupBy("key").count()) == counts


def test_trailing_sums_span_block_boundaries(spark, draw):
    series = {
        boundary + offset: draw.randrange(9)
        for boundary in (0, 4_096)
        for offset in draw.sample(range(-90, 90), 80)
    }
    df = spark.createDataFrame(
        [("key", *item) for item in series.items()],
        "key string, step bigint, value int",
    )
    result = with_trailing_sums(df, ["key"], "step", 60, total=F.col("value"))
    assert dict(collect_sorted_rows(result.select("step", "total"))) == {
        step: sum(series.get(step - lag, 0) for lag in range(60)) for step in series
    }


def assert_throttle_matches_reference(
    spark, rows: list[tuple], earlier: dict[str, int]
) -> None:
    sightings = spark.createDataFrame(
        rows, "userid string, second int, turn int, client_ms bigint"
    )
    candidates = select_slot_candidates(
        sightings.withColumn("clock", F.timestamp_seconds("second")), "clock", ["turn"]
    )
    state = spark.createDataFrame(earlier.items(), "userid string, last_ms bigint")
    state = state.withColumn("dt", F.lit("1970-01-01"))

    expected = []
    last_accepted_ms = defaultdict(lambda: -math.inf, earlier)
    for (userid, _), slot_rows in groupby(
        sorted(rows), key=lambda row: (row[0], row[1] // 20)
    ):
        if eligible_rows := [
            row for row in slot_rows if row[3] - last_accepted_ms[userid] > 300_000
        ]:
            *_, seq, last_accepted_ms[userid] = eligible_rows[-1]
            expected.append((seq,))
    assert collect_sorted_rows(
        throttle(candidates, earlier=state).select("sighting.turn")
    ) == sorted(expected)


def test_throttle_handles_client_clock_jitter(spark, draw):
    seconds = sorted(draw.randrange(600) for _ in range(2_000))
    rows = [
        (
            random_skewed_key(draw),
            second,
            seq,
            second * 5_000 + draw.randrange(-40, 40) * 10_000 + draw.randrange(2),
        )
        for seq, second in enumerate(seconds)
    ]
    assert_throttle_matches_reference(spark, rows, earlier={"a": 1_000_000})


def test_throttle_handles_hot_key_with_decreasing_client_time_in_every_slot(spark):
    hot_key_rows = [
        ("hot", seq // 1_000, seq, 3_000_000 - seq % 20_000 * 100)
        for seq in range(120_000)
    ]
    assert_throttle_matches_reference(
        spark, [*hot_key_rows, ("calm", 0, -1, 5)], earlier={"hot": 1_500_000}
    )


def test_nearest_site_is_exact_near_poles_antimeridian_and_dense_clusters(spark, draw):
    def random_position():
        lat, lng, spread = draw.choice(
            [(0, 0, 180), (32, 118, 0.05), (89.9, 0, 180), (-16, 180, 0.5)]
        )
        lat = max(
            -90.0,
            min(90.0, lat + draw.uniform(-spread, spread) / (200 if lat > 80 else 2)),
        )
        return lat, (lng + draw.uniform(-spread, spread) + 180) % 360 - 180

    sites = [(f"{site_id:03}", random_position()) for site_id in range(120)]
    sites += [("twin", sites[0][1])]
    points = list(
        enumerate(
            [random_position() for _ in range(400)]
            + [sites[0][1], (90.0, 180.0), (-90.0, -180.0)]
        )
    )
    position_ddl = "position struct<lat double, lng double>"
    result = with_nearest_site(
        spark.createDataFrame(points, f"number int, {position_ddl}"),
        spark.createDataFrame(sites, f"site string, {position_ddl}"),
        "site",
    )
    assert collect_sorted_rows(result.select("number", "site")) == [
        (
            point_id,
            min(
                (brute_force.distance_km(point, position), site)
                for site, position in sites
            )[1],
        )
        for point_id, point in points
    ]


def test_connected_components_handles_long_chain_hub_and_cycles(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 150)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    result = graph.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert dict(collect_sorted_rows(result)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys(range(101, 151), 100) | {201: 200}


def test_find_nearest_sources_breaks_ties_by_smallest_source(spark, draw, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_UNION", 3)
    monkeypatch.setattr(graph, "_LINKS_PER_PIECE", 2)
    edges = [(draw.randrange(80), draw.randrange(80)) for _ in range(80)]
    sources = [3, 40, 77, 999]
    result = graph.find_nearest_sources(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame(zip(sources), "node int"),
    )
    expected = brute_force.nearest_sources(edges, sources)
    assert {row.node: (row.hops, row.source) for row in result.collect()} == expected
    assert result.count() == len(expected)


def test_page_rank_converges_with_hubs_dangling_nodes_and_rank_sinks(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(graph, "_LINKS_PER_PIECE", 4)
    weights = {("hub", f"p{spoke}"): draw.randint(1, 9) for spoke in range(30)}
    weights |= {(f"p{spoke}", "hub"): 1 for spoke in range(10)}
    weights |= {
        ("p0", "ping"): 5,
        ("ping", "pong"): 1,
        ("pong", "ping"): 1,
        ("outside", "hub"): 2,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "src string, dst string, weight int")
    assert dict(collect_sorted_rows(graph.page_rank(edges))) == pytest.approx(
        brute_force.page_rank(weights), rel=1e-3
    )


def test_roc_auc_counts_ties_as_half(spark, draw):
    rows = [(float(draw.randrange(12)), draw.random() < 0.3) for _ in range(200)]
    metrics = compute_roc_auc(
        spark.createDataFrame(rows, "score double, label boolean"), "label"
    ).first()
    assert metrics.auc == pytest.approx(brute_force.roc_auc(rows))
    assert metrics.positives + metrics.negatives == len(rows)


def test_logistic_regression_needs_both_classes_to_learn(spark):
    examples = spark.range(20).selectExpr("double(id) AS size", "id >= 10 AS large")
    predictions = examples.select(
        fit_logistic_regression(examples, ["size"], "large")
    ).collect()
    assert np.all(np.diff(predictions, axis=0) > 0)
    assert collect_sorted_rows(
        examples.select(
            fit_logistic_regression(examples.filter("large"), ["size"], "large")
        ).distinct()
    ) == [(0.5,)]
