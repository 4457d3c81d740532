"""Best-fit packing of documents into training sequences, planned from a length histogram.

In best-fit decreasing, chunks of equal length are interchangeable, as are sequences with equal free
space. The plan therefore needs only the chunk count per length, and its size depends on the sequence
length rather than the corpus size. Chunks are then joined to slots by length and rank.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.arrays import sizes_to_bounds, concat_ranges
from cardflow.llm.blocks import from_bytes, text_blocks
from cardflow.llm.corpus import deduplicate_by_doc_id, store, text_or_empty
from cardflow.llm.tokens import Encoder, load_tokenizer, share
from cardflow.tasks import Batches, map_batches

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKENIZED_BYTES = 2 << 20


class Slots(NamedTuple):
    """Slot assignment for the chunks of one length with ranks ``first_rank`` to ``end_rank - 1``.

    Consecutive sequences each hold ``per_sequence`` contiguous chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start``,
    ``length`` and ``ids`` (token IDs as little-endian uint32). Only a document's first chunk may be
    shorter than ``capacity``. Null or empty text yields just ``end_id``. Rows with a null ``doc_id``
    are dropped, and the rest are deduplicated by ``doc_id``.
    """
    tokenizer = share(docs.sparkSession, load_tokenizer(tokenizer_path))

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer.value)
        for block in text_blocks(batches, _TOKENIZED_BYTES):
            ids, bounds = encoder.encode(block["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            n_chunks = -(-sizes // capacity)
            chunk_indices = concat_ranges(0, n_chunks)
            ends = (
                np.repeat(sizes - (n_chunks - 1) * capacity, n_chunks)
                + chunk_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = from_bytes(
                ids, ids.itemsize * sizes_to_bounds(lengths), pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), n_chunks),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": token_bytes.cast(pa.binary()),
                }
            )

    texts = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_batches(texts, tokenize_batches, _PIECE_SCHEMA)


def assign_sequences(
    chunks: DataFrame, capacity: int, stripes: int = 1024
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through, and existing assignments are overwritten. The result is independent of partitioning.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    clipped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    plan = plan_slots(dict(chunks.groupBy(clipped_length).count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )

    candidates = _rank_within_length(chunks, stripes).join(F.broadcast(slots), "length")
    return candidates.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Open sequences are stored as runs of ``(free space, first sequence ID, count)``. The best-fitting
    sequence remains the best fit until no more chunks of that length fit, so a whole run is filled
    in one step. Each length adds at most two runs, so the plan size is bounded by ``capacity`` alone.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan, runs, next_id = [], [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            best_fit = bisect_left(runs, (length,))
            new_run = (capacity, next_id, 0)
            free_space, first_id, count = (
                runs.pop(best_fit) if best_fit < len(runs) else new_run
            )
            per_seq = min(free_space // length, total - rank)
            n_filled = min((total - rank) // per_seq, count or total)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + n_filled * per_seq,
                    first_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_seq
            next_id = max(next_id, first_id + n_filled)
            insort(runs, (free_space - per_seq * length, first_id, n_filled))
            if n_filled < count:
                insort(runs, (free_space, first_id + n_filled, count - n_filled))
    return plan


def _rank_within_length(chunks: DataFrame, stripes: int) -> DataFrame:
    """Rank the chunks of each length from 0, salting into ``stripes`` buckets to avoid skew."""
    salt = F.pmod(F.xxhash64("doc_id", "piece"), stripes).alias("stripe")
    salted = chunks.select("length", salt, F.struct("*").alias("row"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "stripe").count().withColumn("base", preceding_count)
    )
    salted_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("base") + F.row_number().over(salted_window) - 1
    return salted.join(rank_offsets, ["length", "stripe"]).select(
        "length", rank.alias("rank"), "row"
    )
