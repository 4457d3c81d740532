"""Fuzzy line deduplication across a corpus, using MinHash over character shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    sizes_to_bounds,
    chunk_ranges,
    count_hashes_per_row,
    mix64,
    hash_shingles,
)
from cardflow.llm.banding import band_buckets, find_candidate_buckets
from cardflow.llm.blocks import BLOCK_BYTES, to_utf8_bytes
from cardflow.llm.corpus import expand_struct, deduplicate_by_doc_id, store
from cardflow.llm.similarity import JaccardClasses
from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.tasks import Batches

# Sized so that a chunk of shingles stays in the CPU cache across all permutations.
_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LineDedup:
    """Keeps one line from each connected component of exact or near-duplicate lines.

    Lines are split on ``\\n``. Two lines are near duplicates if their sets of ``width``-character
    shingles have a Jaccard similarity of at least ``threshold``; a shorter line is a single
    shingle. Candidates come from LSH with ``bands`` bands of ``rows`` MinHash values and are
    verified exactly. With the defaults, candidate recall is 99.1% at similarity 0.8 and 99.96% at
    0.85. Lines and shingles are identified by 64-bit hashes.

    The first occurrence by ``doc_id`` and line number is kept, so duplicates within a document are
    also removed. Blank lines are always kept to preserve layout. A null text has no lines and stays
    null. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 20
    rows: int = 7
    block_bytes: int = BLOCK_BYTES

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` per document.

        Blank lines are not counted.
        """
        return self._rewritten(docs).select(
            "row.doc_id", "text", "n_lines", "n_removed"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines and drop documents that become blank, preserving all columns."""
        remaining_docs = self._rewritten(docs).filter(
            "n_removed = 0 OR n_removed < n_lines"
        )
        updated_row = F.col("row").withField("text", F.col("text"))
        return remaining_docs.select(updated_row.alias("row")).select("row.*")

    def removals(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and zero-based ``line_no`` of each line to remove. IDs must be unique."""
        lines = docs.select(
            "doc_id", F.posexplode(_lines("text")).alias("line_no", "line")
        )
        lines = lines.filter(_is_non_blank(F.col("line"))).select(
            "doc_id",
            "line_no",
            F.xxhash64("line").alias("id"),
            F.col("line").alias("text"),
        )
        positions = store(lines.drop("text"))
        texts = lines.select("id", "text")
        buckets = find_candidate_buckets(
            texts, self._sign, self.bands * positions.count()
        )
        clusterer = JaccardClasses(self._elements, self.threshold, self.block_bytes)
        roots = broadcast_if_small(clusterer.find(buckets, texts))
        members = positions.join(roots, "id", "left").select(
            F.coalesce("root", "id").alias("root"),
            F.struct("doc_id", "line_no").alias("place"),
        )
        clusters = members.groupBy("root").agg(
            F.min("place").alias("first"), F.count("*").alias("n")
        )
        duplicates = lookup_join(members, clusters.filter("n > 1"), ["root"], "inner")
        return duplicates.filter("place <> first").select("place.*")

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute MinHash signatures, one row per line. Lines must be non-empty."""
        hashes, bounds = self._shingles(lines)
        values = hashes.astype(np.uint32)
        starts = bounds[:-1]
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((len(multipliers), len(lines)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return min_hashes.T

    def _rewritten(self, docs: DataFrame) -> DataFrame:
        docs = deduplicate_by_doc_id(docs)
        removals = (
            self.removals(docs)
            .groupBy("doc_id")
            .agg(F.collect_list("line_no").alias("gone"))
        )
        rows = docs.select("doc_id", F.struct("*").alias("row"))
        with_removals = rows.join(
            broadcast_if_small(store(removals)), "doc_id", "left"
        ).select(
            "row",
            F.coalesce("gone", F.array()).alias("gone"),
            _lines("row.text").alias("lines"),
        )
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size("lines") - 1), "gone"
        )
        non_blank_count = F.array_size(F.filter("lines", _is_non_blank))
        result = F.struct(
            F.array_join(
                F.transform(keep_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            F.coalesce(non_blank_count, F.lit(0)).cast("long").alias("n_lines"),
            F.array_size("gone").cast("long").alias("n_removed"),
        )
        return with_removals.select("row", expand_struct(result))

    def _sign(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
            lines = batch["text"].take(first_indices)
            chunks = chunk_ranges(to_utf8_bytes(lines)[1], _SHINGLES_PER_CHUNK)
            signatures = np.concatenate(
                [self.signatures(lines[start:end]) for start, end in chunks]
            )
            yield ids, band_buckets(signatures, self.bands)

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            str(to_utf8_bytes(lines)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        bounds = sizes_to_bounds(pc.utf8_length(lines).to_numpy())
        return hash_shingles(code_points + np.uint64(1), bounds, self.width)

    def _elements(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, bounds = count_hashes_per_row(*self._shingles(lines))
        return shingles, bounds


def _lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")
