"""Tests for line and document deduplication against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardflow.llm.arrays import sizes_to_bounds, count_hashes_per_row, mix64
from cardflow.llm.banding import find_candidate_buckets
from cardflow.llm.blocks import split_words, word_hashes
from cardflow.llm.corpus import store
from cardflow.llm.darts import dart_signatures
from cardflow.llm.line_dedup import LineDedup
from cardflow.llm.near_dedup import NearDedup
from cardflow.llm.similarity import JaccardClasses
from cardflow.llm.union_find import find_roots
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)


def alike(a: Counter, b: Counter) -> bool:
    return bool(a) and (a & b).total() / (a | b).total() >= 0.8


def character_shingles(line: str) -> Counter:
    return Counter({line[i : i + 5] for i in range(max(len(line) - 4, 1))})


def word_shingles(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def generate_near_duplicates(
    rng: random.Random, sentences: int, most_edits: int
) -> list[str]:
    """Generate unrelated texts mixed with star-shaped clusters and a chain of edited variants.

    The variants fall on both sides of the similarity threshold.
    """
    texts = [generate_text(rng, sentences) for _ in range(40)]
    for base_text, num_variants in zip(texts[:4], (60, 8, 3, 2), strict=True):
        texts += [
            replace_random_words(rng, base_text, rng.randint(0, most_edits))
            for _ in range(num_variants)
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


def test_union_find_merges_chains_and_hubs_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1100)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(100)
    ]
    rng.shuffle(edges)
    roots = dict(
        find_roots(store(table(spark, edges, "a bigint, b bigint")), 120).collect()
    )
    nodes = sorted({node for edge in edges for node in edge})
    undirected_edges = set(map(frozenset, edges))
    assert brute_force_components(nodes, lambda a, b: roots[a] == roots[b]) == (
        brute_force_components(nodes, lambda a, b: {a, b} in undirected_edges)
    )


def test_candidate_buckets_are_exactly_those_with_multiple_distinct_ids(spark):
    def extract_signatures(batches):
        for batch in batches:
            yield batch["id"].to_numpy(), batch["bucket"].to_numpy()[:, None]

    rng = random.Random(2)
    rows = [(0 if n % 3 == 0 else rng.randrange(-400, 400), n) for n in range(600)]
    bucket_sizes = Counter(bucket for bucket, _ in rows)
    candidates_df = find_candidate_buckets(
        table(spark, rows * 2, "bucket bigint, id bigint"), extract_signatures, 0
    )
    assert collect_sorted_rows(candidates_df) == sorted(
        row for row in rows if bucket_sizes[row[0]] > 1
    )


@pytest.mark.parametrize("scale", [0.001, 1, 1000])
def test_dart_signatures_estimate_weighted_jaccard(scale):
    rng = np.random.default_rng(3)
    set_size, num_pairs = 30, 100
    weights_a = rng.exponential(scale, (num_pairs, set_size))
    weights_b = weights_a * rng.uniform(0.2, 1.8, weights_a.shape)
    elements = np.tile(mix64(np.arange(num_pairs * set_size)), 2)
    weights = np.append(weights_a, weights_b)
    bounds = sizes_to_bounds(np.full(2 * num_pairs, set_size))
    signatures = dart_signatures(elements, weights, bounds, 128)
    estimates = (signatures[:num_pairs] == signatures[num_pairs:]).mean(axis=1)
    errors = estimates - np.minimum(weights_a, weights_b).sum(1) / np.maximum(
        weights_a, weights_b
    ).sum(1)
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.055
    assert not (signatures[0] == signatures[1]).any()
    single_row_signatures = dart_signatures(
        elements[:set_size], weights[:set_size], bounds[:2], 128
    )
    assert (single_row_signatures[0] == signatures[0]).all()


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", 1 << 20), ("strained", 10_000)]
)
def test_document_clusters_match_brute_force(request, session, block_bytes):
    texts = generate_near_duplicates(random.Random(4), sentences=12, most_edits=4)
    docs = documents(request.getfixturevalue(session), texts)
    expected = brute_force_components(list(map(word_shingles, texts)), alike)
    assert 40 < len(set(expected)) < 100
    assert collect_sorted_rows(NearDedup(block_bytes=block_bytes).classes(docs)) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_clustering_texts_with_shared_passage_is_linear_and_finds_all_duplicates(spark):
    texts_read = spark.sparkContext.accumulator(0)

    def hash_distinct_words(texts):
        texts_read.add(len(texts))
        words = split_words(texts)
        hashes, _, bounds = count_hashes_per_row(
            word_hashes(words.vocabulary)[words.codes], words.bounds
        )
        return hashes, bounds

    def make_text(topic: int, num_topic_words: int) -> str:
        return " ".join(
            [f"p{n}" for n in range(30)]
            + [f"t{topic}w{n}" for n in range(num_topic_words)]
        )

    # A 40-word prefix of a 50-word text is exactly at the Jaccard threshold; 39 is just below.
    texts = [make_text(topic, 20) for topic in range(600)]
    texts += [make_text(topic, 10 - topic % 2) for topic in range(40)]
    df = table(spark, enumerate(texts), "id bigint, text string")
    clusterer = JaccardClasses(hash_distinct_words, 0.8, block_bytes=20_000)
    roots = dict(clusterer.find(df.selectExpr("0L AS bucket", "id"), df).collect())
    clusters = {
        frozenset(n for n in roots if roots[n] == root) for root in roots.values()
    }
    assert clusters == {frozenset((topic, 600 + topic)) for topic in range(0, 40, 2)}
    assert texts_read.value < 6 * len(texts)


def test_near_dedup_handles_edge_case_documents(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 25_000)
    phrase = "one two three four five six "
    texts = [
        None,
        "",
        "###",
        "##",
        "Two words",
        "two, WORDS!",
        long_text,
        replace_random_words(rng, long_text, 99),
    ]
    texts += [phrase * 10, phrase * 11, phrase * 30]
    docs = with_conflicting_columns(
        documents(spark, texts, (None, "no id"), (2, "###"), (3, "#"))
    )
    deduped_df = NearDedup().apply(docs)
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (n,) for n in (0, 2, 3, 4, 6, 8, 10)
    ]
    assert_columns_preserved(deduped_df, docs)


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", 1 << 20), ("strained", 10_000)]
)
def test_line_dedup_matches_brute_force(request, session, block_bytes):
    lines = generate_near_duplicates(random.Random(6), sentences=3, most_edits=3)
    cluster_ids = brute_force_components(list(map(character_shingles, lines)), alike)
    assert 40 < len(set(cluster_ids)) < 100
    groups = [range(len(lines))[start : start + 4] for start in range(0, len(lines), 4)]
    texts = ["\n".join(lines[i] for i in group) for group in groups]
    report_df = LineDedup(block_bytes=block_bytes).report(
        documents(request.getfixturevalue(session), texts)
    )
    expected_lines = [
        [lines[i] for i in group if cluster_ids[i] == i] for group in groups
    ]
    assert collect_sorted_rows(report_df) == [
        (
            doc_id,
            "\n".join(retained_lines),
            len(group),
            len(group) - len(retained_lines),
        )
        for doc_id, (group, retained_lines) in enumerate(
            zip(groups, expected_lines, strict=True)
        )
    ]


def test_line_dedup_handles_edge_case_lines(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 25_000)
    texts = [
        None,
        "",
        "a\n\n \na\nb\n",
        "b\n \na",
        "é😀\né😀é",
        long_text,
        f"{long_text} more\nlast",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, (None, "no id"), (2, texts[2]))
    )
    deduped_df = LineDedup().apply(docs)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, None),
        (1, ""),
        (2, "a\n\n \nb\n"),
        (4, texts[4]),
        (5, long_text),
        (6, "last"),
    ]
    assert_columns_preserved(deduped_df, docs)
