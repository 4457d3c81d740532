"""Tests for suffix arrays and benchmark matching against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm.decontamination import Decontamination
from cardflow.llm.suffix_array import suffix_array
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_matches(text, items, window_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        size = min(window_size, len(item_words))
        ngrams = [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
        for i in range(len(words)):
            if size and words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_sorts_suffixes(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("shard_bytes, part_bytes", [(1 << 20, 1 << 20), (600, 400)])
def test_report_matches_brute_force(spark, shard_bytes, part_bytes):
    rng = random.Random(1)

    def make_text(num_words: int) -> str:
        tokens = rng.choices(["a", "A", "b", "É", "é", "7"], k=num_words)
        return "".join(token + rng.choice([" ", "_", ",\n"]) for token in tokens)

    items = [(n, make_text(rng.choice([4, 5, 8, 20]))) for n in range(30)] + [
        (30, None),
        (31, "?"),
    ]
    texts = [
        make_text(rng.randrange(40)) + item[rng.randrange(9) :]
        for _, item in items[:30]
    ]
    texts += [make_text(30) for _ in range(60)] + [
        None,
        "",
        items[0][1][:4],
        items[0][1][4:],
    ]
    decontamination = Decontamination(7, shard_bytes, part_bytes)
    report = sorted(
        decontamination.report(
            documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [tuple(row[1:4]) for row in report] == [
        brute_force_matches(t, items, 7) for t in texts
    ]

    normalized_items = [f" {' '.join(tokenize_words(item))} " for _, item in items]
    for row in report:
        words = tokenize_words(texts[row.doc_id])
        for start, length, item_id, item_start in row.matches:
            item_words = tokenize_words(items[int(item_id)][1])[item_start:]
            assert words[start : start + length] == item_words[:length]
            for extended_start in (start - 1, start):
                extended_match = words[
                    max(extended_start, 0) : extended_start + length + 1
                ]
                in_benchmark = any(
                    f" {' '.join(extended_match)} " in item for item in normalized_items
                )
                assert len(extended_match) <= max(length, 6) or not in_benchmark


def test_decontamination_handles_edge_case_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    benchmark_df = table(
        spark, [(None, passage), (5, "x " * 300), (5, "x " * 12)], BENCHMARK_SCHEMA
    )
    texts = ["x " * 400_000, "y " * 400_000 + passage, passage[:-4], None]
    docs = with_conflicting_columns(
        documents(spark, texts, (None, passage), (3, None), (None, "ok"))
    )
    assert collect_sorted_rows(
        Decontamination().report(docs, benchmark_df), "doc_id", "n_hit", "item_ids"
    ) == [
        (None, 0, []),
        (None, 10, [""]),
        (0, 400_000, ["5"]),
        (1, 10, [""]),
        (2, 0, []),
        (3, 0, []),
        (3, 0, []),
    ]
    clean_df = Decontamination().apply(docs, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (2,), (3,), (3,)]
    assert_columns_preserved(clean_df, docs)
    assert Decontamination().apply(docs, benchmark_df.limit(0)).count() == docs.count()
