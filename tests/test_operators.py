"""Tests comparing the skew-aware operators with naive reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, permutations
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.operators.evaluation import assert_rows
from cardflow.operators.frequent import merge_counters
from cardflow.operators.graphs import connected_components, sender
from cardflow.operators.ordered import number_rows, with_preceding_aggregates
from cardflow.operators.overlap import find_similar_sets
from cardflow.operators.quantiles import exact_quantiles
from cardflow.operators.sampling import stratified_sample
from cardflow.operators.sessions import with_session_no
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(strained):
    """Return skewed rows: a third share one key, a sixth have a null key, the rest form small groups."""
    return strained.range(600).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 101 END AS key",
        "if(id % 11 = 0, NULL, pmod(hash(id), 900) - 300) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_window_functions(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_value = F.expr("if(value > 560, value, NULL)")
    actual_df = with_preceding_aggregates(
        skewed,
        keys,
        ["id"],
        sums={"sum": F.col("value")},
        maxima={"rare": sparse_value, "previous": F.col("id")},
    )
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max(sparse_value).over(preceding_window),
        F.lag("id").over(Window.partitionBy(*keys).orderBy("id")),
    )
    assert_same_rows(actual_df, expected_df)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr("xxhash64(id) AS id").repartition(5)
    numbered_rows = collect_sorted_rows(
        number_rows(df, ["id"], "number", start=2**40), "id", "number"
    )
    assert [number for _, number in numbered_rows] == list(range(2**40, 2**40 + 5000))


def test_quantiles_are_exact(skewed):
    non_null_df = skewed.dropna(subset="value")
    quantiles = {
        "low": Fraction(1, 4),
        "half": Fraction(1, 2),
        "top": Fraction(99, 100),
    }
    groups = defaultdict(list)
    for key, value in collect_sorted_rows(non_null_df, "key", "value"):
        groups[key].append(value)
    expected = {
        (
            key,
            len(group),
            *(group[ceil(q * len(group)) - 1] for q in quantiles.values()),
        )
        for key, group in groups.items()
    }
    histogram_df = non_null_df.groupBy("key", "value").count()
    assert (
        set(
            collect_sorted_rows(
                exact_quantiles(histogram_df, ["key"], "value", quantiles)
            )
        )
        == expected
    )


def test_session_continues_when_inactivity_equals_gap(strained):
    intervals = random.Random(3).choices([0, 1, 9, 10, 11, 25], k=300)
    times = [time - 1000 for time in accumulate(intervals)]
    expected = accumulate([1] + [interval > 10 for interval in intervals[1:]])
    events_df = strained.createDataFrame(
        [(1, time) for time in times], "key int, time bigint"
    )
    sessions_df = with_session_no(events_df, ["key"], "time", gap=10)
    assert collect_sorted_rows(sessions_df, "time", "session_no") == list(
        zip(times, expected, strict=True)
    )


def test_connected_components_handles_path_star_and_self_loop(spark):
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    components_df = connected_components(
        spark.createDataFrame([*path_edges, *star_edges, (-5, -5)], "a long, b long")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-5],
        list(range(301)),
        list(range(1000, 1200)),
    ]


def test_sender_propagates_high_degree_node_value_once_per_edge(strained):
    edges_df = strained.range(200).selectExpr(
        "if(id < 150, 0, id % 7) AS source", "id AS target"
    )
    nodes_df = edges_df.groupBy("source").agg(
        F.count("*").alias("degree"), F.max("target").alias("value")
    )
    with sender(edges_df, "source", "target", edges_per_task=8) as send:
        assert_same_rows(
            send(nodes_df), edges_df.join(nodes_df, "source").drop("degree")
        )


@pytest.mark.parametrize(("min_shared", "active"), [(1, 0), (3, 0), (3, 400)])
def test_similar_sets_include_brute_force_top_k_jaccard_pairs(
    strained, min_shared, active
):
    rng, top_k = random.Random(5), 5
    sets = {
        set_id: {
            member for member in range(150) if rng.random() < 1 / (member + 1) ** 0.7
        }
        | set(rng.sample(range(-active, 0), active // (1 + set_id % 20)))
        for set_id in range(70)
    }
    sets |= {70 + i: sets[3] for i in range(8)} | {80: {0}, 81: {0, 1}}
    all_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    }
    top_scores = {
        a: sorted(pair[3] for pair in all_pairs if pair[0] == a)[-top_k:] for a in sets
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    memberships_df = strained.createDataFrame(memberships, "set_id long, member long")
    actual_pairs = collect_sorted_rows(
        find_similar_sets(memberships_df, top_k, min_shared, block_size=8)
    )
    assert len(actual_pairs) == len(set(actual_pairs))
    assert (
        {pair for pair in all_pairs if pair[3] >= top_scores[pair[0]][0]}
        <= set(actual_pairs)
        <= all_pairs
    )
    assert not active or len(actual_pairs) < 0.8 * len(all_pairs)


def test_merge_counters_respects_size_and_error_bounds(spark):
    rng, max_counters = random.Random(7), 19
    batches = [
        [int(rng.paretovariate(0.5)) + shift for _ in range(1500)]
        for shift in (0, 40, 0, 90)
    ]
    summary = []
    for batch in batches:
        counts_df = spark.createDataFrame(
            summary + [(0, item, 1) for item in batch], "day int, item long, count long"
        )
        summary = collect_sorted_rows(
            merge_counters(counts_df, ["day"], "item", max_counters)
        )
        assert len(summary) <= max_counters
    estimates = {item: count for _, item, count in summary}
    for item, count in Counter(item for batch in batches for item in batch).items():
        assert count - 6000 / (max_counters + 1) <= estimates.get(item, 0) <= count


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(300_001).selectExpr("id", "if(id < 7, id % 2, NULL) AS stratum")
    stratum_window = Window.partitionBy("stratum")
    hash_rank = F.row_number().over(stratum_window.orderBy(F.xxhash64(F.lit(4), "id")))
    expected_df = df.withColumn(
        "drawn", hash_rank <= F.ceil(F.count("*").over(stratum_window) / 100)
    ).filter("drawn")
    sample_df = stratified_sample(
        df.repartition(3), ["stratum"], "id", one_in=100, seed=4
    )
    assert collect_sorted_rows(sample_df, "id") == collect_sorted_rows(
        expected_df, "id"
    )
    assert sample_df.agg(F.sum("weight")).first()[0] == pytest.approx(300_001)


def test_assert_rows_fails_job_and_reports_violating_row(spark):
    assert assert_rows(spark.range(3), "id < 3", "too large").count() == 3
    with pytest.raises(Exception, match='too large: {"id":3}'):
        assert_rows(spark.range(4), "id < 3", "too large").count()
