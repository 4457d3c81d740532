"""Near-duplicate document detection by weighted Jaccard similarity, using DartMinHash."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    count_hashes_per_row,
    concat_ranges,
    hash_shingles,
)
from cardflow.llm.banding import band_buckets, find_candidate_buckets
from cardflow.llm.blocks import BLOCK_BYTES, split_words, text_blocks, word_hashes
from cardflow.llm.corpus import (
    deduplicate_by_doc_id,
    store,
    text_or_empty,
    exclude_docs,
)
from cardflow.llm.darts import dart_signatures
from cardflow.llm.similarity import JaccardClasses
from cardflow.operators.joins import lookup_join
from cardflow.tasks import Batches

# Even the shortest text needs a few thousand darts, so compute signatures in small blocks.
_SIGNATURE_BLOCK_BYTES = 1 << 16


@dataclass(frozen=True)
class NearDedup:
    """Groups documents into clusters of exact and near duplicates.

    Each document is represented as a multiset of shingles of ``width`` lowercased words; a shorter
    document is a single shingle. Two documents match if their weighted Jaccard similarity (sum of
    minimum counts over sum of maximum counts) is at least ``threshold``. Clusters are the connected
    components of these matches. Candidates come from LSH with ``bands`` bands of ``rows`` signature
    values and are verified exactly. With the defaults, candidate recall is 99.95% at similarity 0.8
    and 99.9996% at 0.85. Signatures are computed once per distinct text.

    Null text is treated as empty, and a text without words matches only identical texts. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows: int = 7
    block_bytes: int = BLOCK_BYTES

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``class_id`` (lowest ID in its cluster) and ``kept``."""
        docs = deduplicate_by_doc_id(docs)
        labelled = docs.select("doc_id").join(self._copies(docs), "doc_id", "left")
        return labelled.selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "class_id IS NULL AS kept",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the lowest ID in each cluster, preserving all columns."""
        docs = deduplicate_by_doc_id(docs)
        return exclude_docs(docs, self._copies(docs))

    def _copies(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` for all but the lowest-ID document in each cluster."""
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        digests = store(
            texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
        )
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("id"))
        exact_dups = lookup_join(digests, canonical_ids, ["digest"], "inner").filter(
            "doc_id <> id"
        )
        exact_dups = store(exact_dups.select("doc_id", "id"))

        distinct_texts = exclude_docs(texts, exact_dups).withColumnRenamed(
            "doc_id", "id"
        )
        buckets = find_candidate_buckets(
            distinct_texts, self._sign, self.bands * digests.count()
        )
        clusterer = JaccardClasses(self._elements, self.threshold, self.block_bytes)
        roots = clusterer.find(buckets, distinct_texts)
        cluster_ids = roots.groupBy("root").agg(F.min("id").alias("class_id"))
        near_dups = (
            lookup_join(roots, cluster_ids, ["root"], "inner")
            .filter("id <> class_id")
            .drop("root")
        )

        remapped_dups = lookup_join(exact_dups, near_dups, ["id"]).selectExpr(
            "doc_id", "coalesce(class_id, id)"
        )
        return near_dups.selectExpr("id AS doc_id", "class_id").union(remapped_dups)

    def _weighted_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(pc.utf8_lower(texts))
        hashes = word_hashes(words.vocabulary)[words.codes]
        return count_hashes_per_row(*hash_shingles(hashes, words.bounds, self.width))

    def _sign(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in text_blocks(batches, _SIGNATURE_BLOCK_BYTES):
            shingles, weights, bounds = self._weighted_shingles(block["text"])
            signatures = dart_signatures(
                shingles, weights, bounds, self.bands * self.rows
            )
            has_words = np.diff(bounds) > 0
            yield block["id"].to_numpy()[has_words], band_buckets(
                signatures[has_words], self.bands
            )

    def _elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Give each shingle occurrence its own hash, reducing weighted Jaccard to set Jaccard."""
        shingles, counts, bounds = self._weighted_shingles(texts)
        occurrences = (
            np.repeat(shingles, counts)
            + concat_ranges(0, counts).astype(np.uint64) * GOLDEN_GAMMA
        )
        return occurrences, sizes_to_bounds(counts)[bounds]
