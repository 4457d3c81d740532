"""Tests for sequence packing against the reference tokenizer and naive best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
    plan_slots,
)
from cardflow.llm.tokens import Encoder, load_tokenizer
from tests.comparison import assert_same_rows
from tests.llm.made_up import documents, generate_text, with_conflicting_columns

FRAGMENTS = [
    *"ab1.'!<|é😀 \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0",
    "'s",
    "'ll",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def best_fit_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist()
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 25)))
def test_plan_slots_matches_best_fit_decreasing(histogram):
    loads, ranks = defaultdict(int), Counter()
    for slots in plan_slots(histogram, 24):
        assert slots.first_rank == ranks[slots.length]
        for i in range(slots.end_rank - slots.first_rank):
            sequence_id = slots.first_sequence + i // slots.per_sequence
            assert (
                loads[sequence_id]
                == slots.first_offset + i % slots.per_sequence * slots.length
            )
            loads[sequence_id] += slots.length
            ranks[slots.length] += 1
    assert ranks == histogram and sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_bin_loads(list(ranks.elements()), 24)


def test_plan_slots_stays_compact_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(plan_slots({n: rng.randrange(2 * 10**9) for n in range(1, 1025)}, 1024))
        < 5000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(5)) for _ in range(80)] + ["same"] * 40
    texts += [None, " a" * 31, " a" * 32, " a" * 63, generate_text(rng, 3000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, (None, "no id"), (0, texts[0]))
    )
    assigned_df = assign_sequences(
        tokenize_and_split(docs_df, 32, end_id=2), 32, stripes=4
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }

    ids_by_doc = defaultdict(list)
    pieces = assigned_df.orderBy("doc_id", "piece").collect()
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 32
        )
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        ids_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == best_fit_bin_loads([piece.length for piece in pieces], 32)
    assert_same_rows(
        assign_sequences(assigned_df.repartition(3), 32, stripes=4), assigned_df
    )
