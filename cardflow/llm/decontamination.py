"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in every shard. The corpus is never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import sizes_to_bounds, row_indices, concat_ranges, take_rows
from cardflow.llm.blocks import Words, as_lists, as_structs, split_words
from cardflow.llm.columns import make_text_udf
from cardflow.llm.corpus import expand_struct, store
from cardflow.llm.suffix_array import search_suffixes, suffix_array

_MATCHES_SCHEMA = (
    "array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words bigint, item_ids array<string>, matches {_MATCHES_SCHEMA}>"
)


@dataclass(frozen=True)
class Decontamination:
    """Finds exact word-sequence matches between documents and a benchmark.

    Only A-Z are lowercased. A word is a run of ASCII letters, digits and non-ASCII characters. A
    match covers at least ``window`` consecutive words of one item, or all words of a shorter item.
    The benchmark (``item_id`` and ``text``) is measured and broadcast in parts of about
    ``part_bytes``; each additional part costs another pass over the corpus.

    Null and empty texts have no words and never match. Every document row gets a result, even if
    its id is null or duplicated. Items that share an id count as one, and a null item id is treated
    as an empty string.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    part_bytes: int = 8 << 20

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``matches`` per row.

        ``n_hit`` counts the words covered by any match. ``matches`` lists the maximal matches
        (those not contained in another) with their ``start`` and ``length`` in words. Each
        identifies one source item and the match's offset in that item, ``item_start``.
        """
        findings_df = self._findings(docs_df.select("doc_id", "text"), benchmark_df)
        hit_count = _count_covered_words(F.col("matches")).alias("n_hit")
        return findings_df.select(
            "row.doc_id", "n_words", hit_count, "item_ids", "matches"
        )

    def apply(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Drop documents that match the benchmark, preserving all columns."""
        return (
            self._findings(docs_df, benchmark_df)
            .filter("size(matches) = 0")
            .select("row.*")
        )

    def _findings(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        findings_df = None
        for part in self._parts(benchmark_df):
            search = make_text_udf(
                partial(self._search, part), _FINDINGS_SCHEMA, self.shard_bytes
            )
            if findings_df is None:
                findings_df = docs_df.select(F.struct("*").alias("row"))
                findings_df = findings_df.select(
                    "row", expand_struct(search("row.text"))
                )
                continue
            previous_df = store(
                findings_df.selectExpr("row", "item_ids AS old_ids", "matches AS old")
            )
            findings_df = previous_df.select(
                "*", expand_struct(search("row.text"))
            ).select(
                "row",
                "n_words",
                F.array_sort(F.array_union("old_ids", "item_ids")).alias("item_ids"),
                F.arrow_udf(_drop_nested_matches, _MATCHES_SCHEMA)(
                    F.concat("old", "matches")
                ).alias("matches"),
            )
        return findings_df

    def _parts(self, benchmark_df: DataFrame) -> list[Broadcast]:
        """Broadcast the benchmark items' ids and words in parts of bounded size."""
        items_df = benchmark_df.filter("text IS NOT NULL").selectExpr(
            "coalesce(cast(item_id AS string), '') AS item_id", "text"
        )
        total_bytes = items_df.selectExpr(
            "sum(octet_length(item_id) + octet_length(text))"
        ).first()[0]
        num_parts = (total_bytes or 0) // self.part_bytes + 1
        parts = []
        for part_idx in range(num_parts):
            part_df = items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_parts) == part_idx
            ).distinct()
            table = part_df.toArrow().sort_by(
                [("item_id", "ascending"), ("text", "ascending")]
            )
            ids, texts = (column.combine_chunks() for column in table.columns)
            parts.append(
                items_df.sparkSession.sparkContext.broadcast((ids, _words(texts)))
            )
        return parts

    def _search(self, part: Broadcast, texts: pa.Array) -> pa.Array:
        """Search one shard of documents for matches with one part of the benchmark."""
        (item_ids, items), words = part.value, _words(texts)
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        symbols = np.insert(words.codes, words.bounds[1:], sentinels)
        doc_bounds = words.bounds + np.arange(len(texts) + 1)
        doc_idx = row_indices(doc_bounds)
        item_idx = row_indices(items.bounds)
        suffixes = suffix_array(symbols)

        patterns = _remap_to_vocabulary(items, words.vocabulary)
        remaining = items.bounds[1:][item_idx] - np.arange(len(patterns))
        min_lengths = np.minimum(np.diff(items.bounds), self.window)[item_idx]
        match_lengths, source_offsets = np.zeros((2, len(symbols)), np.int64)
        pairs = [np.zeros(0, np.int64)]
        for depth, active, low, high in search_suffixes(
            symbols, suffixes, patterns, remaining
        ):
            if not (is_match := min_lengths[active] <= depth).any():
                continue
            # Identical passages share a suffix array range; deduplicate to visit each range once.
            active = active[is_match]
            low, first_idx, passage_ids = np.unique(
                low[is_match], return_index=True, return_inverse=True
            )
            sizes = high[is_match][first_idx] - low
            positions = suffixes[concat_ranges(low, sizes)]
            match_lengths[positions], source_offsets[positions] = depth, np.repeat(
                active[first_idx], sizes
            )
            if (is_new := min_lengths[active] == depth).any():
                passage_docs = _distinct_pairs(
                    np.repeat(np.arange(len(low)), sizes), doc_idx[positions]
                )
                pairs.append(
                    _join_on_passage(
                        passage_docs,
                        _distinct_pairs(passage_ids[is_new], item_idx[active[is_new]]),
                    )
                )

        starts = np.flatnonzero(
            (match_lengths > 0) & (match_lengths >= np.roll(match_lengths, 1))
        )
        source_items = item_idx[source_offsets[starts]]
        matches = as_structs(
            start=starts - doc_bounds[doc_idx[starts]],
            length=match_lengths[starts],
            item_id=item_ids.take(source_items),
            item_start=source_offsets[starts] - items.bounds[source_items],
        )
        docs, matched_items = _unpack_pairs(np.concatenate(pairs))
        docs, matched_items = _distinct_pairs(
            docs, pc.index_in(item_ids, item_ids).to_numpy()[matched_items]
        )
        matched_item_bounds = np.searchsorted(docs, np.arange(len(texts) + 1))
        return as_structs(
            n_words=np.diff(words.bounds),
            item_ids=as_lists(item_ids.take(matched_items), matched_item_bounds),
            matches=as_lists(matches, np.searchsorted(starts, doc_bounds)),
        )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _remap_to_vocabulary(items: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode the items' words with another vocabulary, using -1 for out-of-vocabulary words."""
    indices = pc.index_in(vocabulary, items.vocabulary).fill_null(-1).to_numpy()
    codes = np.full(len(items.vocabulary), -1)
    codes[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
    return codes[items.codes]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_pairs(np.unique(left << 32 | right))


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _join_on_passage(
    passage_docs: tuple[np.ndarray, np.ndarray],
    passage_items: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Join sorted (passage, document) with (passage, item) into packed (document, item) pairs."""
    (doc_keys, docs), (item_keys, items) = passage_docs, passage_items
    docs, bounds = take_rows(
        docs, np.searchsorted(doc_keys, np.arange(doc_keys[-1] + 2)), item_keys
    )
    return docs << 32 | np.repeat(items, np.diff(bounds))


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]


def _drop_nested_matches(lists: pa.Array) -> pa.Array:
    """Drop matches contained in another match of the same list, and sort the rest by start."""
    matches = lists.flatten()
    bounds = sizes_to_bounds(lists.value_lengths().to_numpy())
    starts = row_indices(bounds) << 32 | matches.field("start").to_numpy()
    ends = starts + matches.field("length").to_numpy()
    order = np.lexsort((-ends, starts))
    maximal_idx = np.flatnonzero(np.diff(np.maximum.accumulate(ends[order]), prepend=0))
    return as_lists(
        matches.take(order[maximal_idx]), np.searchsorted(maximal_idx, bounds)
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by ``matches``, whose starts and ends must both be increasing."""

    def count_new_words(match: Column, index: Column) -> Column:
        return _match_end(match) - F.greatest(
            match["start"], _match_end(F.get(matches, index - 1))
        )

    return F.aggregate(
        F.transform(matches, count_new_words),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
