"""Cluster texts from MinHash buckets by exact Jaccard similarity, without materializing pairs.

Each bucket is assigned to a *pivot*, its most connected member, and buckets with the same pivot
form a *neighbourhood*. Near-duplicates that share many buckets are therefore verified only once.
Texts are compared in *tiles* of bounded size, and each tile emits only a spanning forest of its
edges.

1. Each neighbourhood is split into blocks, and each block plus the pivot forms a tile. This fully
   resolves single-block neighbourhoods and links a hot group of duplicates to its pivot in linear
   time.
2. In multi-block neighbourhoods, each member not yet merged into the pivot's cluster is compared
   with all members.
3. Step 2 would be quadratic in an oversized neighbourhood (a *crowd*), where many dissimilar texts
   share a passage. Prefix filtering first re-buckets its members by their rarest elements. This
   splits them up without losing edges: two texts that must share k elements also share one that is
   outside the k - 1 most frequent elements of each.

Any two texts that share a bucket and meet the threshold end up in one cluster; nothing is capped.
The cost remains quadratic only for dissimilar texts made up almost entirely of frequent elements.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.arrays import chunk_ranges, row_indices, run_bounds
from cardflow.llm.blocks import BLOCK_BYTES, text_blocks, to_utf8_bytes
from cardflow.llm.corpus import store
from cardflow.llm.union_find import min_component_labels, find_roots
from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.session import get_shuffle_partitions
from cardflow.tasks import Batches, map_batches

# Maps texts to a ragged array of each text's distinct elements.
ElementExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Per-member overhead added to the text size, which limits a block to about 500 members.
_MEMBER_BYTES = 2048
_COLUMNS_PER_PRODUCT = 4096
_TILE_KEYS = ["pivot", "probe_block", "block"]


@dataclass(frozen=True)
class JaccardClasses:
    """Clusters texts whose sets of ``elements`` have a Jaccard similarity of ``threshold`` or more.

    A neighbourhood is oversized if its unmerged members fill more than ``crowd_blocks`` blocks.
    """

    elements: ElementExtractor
    threshold: float
    block_bytes: int = BLOCK_BYTES
    crowd_blocks: float = 8

    def find(self, buckets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``id`` and cluster ``root`` of each text that matches another text.

        ``buckets`` must contain distinct ``(bucket, id)`` rows. ``texts`` contains ``(id, text)``
        rows and may include duplicates.
        """
        neighbours = store(_build_neighbourhoods(store(buckets)))
        member_ids = broadcast_if_small(neighbours.select("id"))
        texts = store(
            texts.join(member_ids, "id", "left_semi").select("id", "text").distinct()
        )
        weights = texts.select(
            "id", (F.octet_length("text") + _MEMBER_BYTES).alias("weight")
        )
        members = store(self._with_blocks(neighbours.join(weights, "id"), "blocks"))

        blocks = F.when(F.col("id") == F.col("pivot"), _all_blocks("blocks"))
        tiles = members.withColumn(
            "block", F.explode(blocks.otherwise(F.array(_hash_block("blocks"))))
        )
        edges = self._links(
            tiles.selectExpr("*", "block AS probe_block", "true AS probe"), texts
        )
        roots = find_roots(edges)

        multi_block = members.filter("blocks > 1")
        if (
            multi_block.isEmpty()
            or (unmerged := store(_unmerged_members(multi_block, roots))).isEmpty()
        ):
            return roots
        unmerged = self._with_blocks(unmerged, "probe_blocks")
        is_oversized = F.col("probe_blocks") > self.crowd_blocks
        if not (
            oversized := unmerged.filter(is_oversized).select("pivot").distinct()
        ).isEmpty():
            to_rebucket = texts.join(
                lookup_join(multi_block, oversized, ["pivot"], "inner"),
                "id",
                "left_semi",
            )
            roots = roots.union(self._roots_in_crowds(store(to_rebucket)))
        new_edges = self._links(
            self._outsider_tiles(unmerged.filter(~is_oversized), multi_block), texts
        )
        return find_roots(
            new_edges.union(roots.filter("id <> root").select("id", "root"))
        )

    def _roots_in_crowds(self, texts: DataFrame) -> DataFrame:
        """Recluster texts with prefix filtering, using each text's rarest elements as buckets."""
        partitioned = texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "id"
        )
        postings = map_batches(
            partitioned, self._list_elements, "bucket bigint, id bigint, needed bigint"
        )
        doc_freqs = postings.groupBy("bucket").count().filter("count > 1")
        shared = lookup_join(postings, doc_freqs, ["bucket"], "inner")
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "bucket")
        )
        rarest = (
            shared.withColumn("place", rank)
            .filter("place >= needed")
            .select("bucket", "id")
        )
        return replace(self, crowd_blocks=inf).find(rarest, texts)

    def _list_elements(self, batches: Batches) -> Batches:
        for block in text_blocks(batches):
            elements, bounds = self.elements(block["text"])
            sizes = np.diff(bounds)
            ids = np.repeat(block["id"].to_numpy(), sizes)
            min_overlap = np.repeat((self.threshold * sizes).astype(np.int64), sizes)
            yield pa.record_batch(
                {"bucket": elements.view(np.int64), "id": ids, "needed": min_overlap}
            )

    def _with_blocks(self, members: DataFrame, output_col: str) -> DataFrame:
        """Add the number of blocks needed for the given members of each neighbourhood."""
        n_blocks = F.ceil(F.sum("weight") / self.block_bytes)
        counts = members.groupBy("pivot").agg(
            F.least(n_blocks, F.count("*")).alias(output_col)
        )
        return lookup_join(members, counts, ["pivot"], "inner")

    def _outsider_tiles(self, unmerged: DataFrame, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block of unmerged members with each neighbourhood block."""
        counts = unmerged.select("pivot", "probe_blocks").distinct()
        probes = unmerged.select(
            "pivot",
            _hash_block("probe_blocks"),
            F.explode(_all_blocks("blocks")),
            "id",
            F.lit(True),
        )
        candidates = lookup_join(members, counts, ["pivot"], "inner").select(
            "pivot",
            F.explode(_all_blocks("probe_blocks")),
            _hash_block("blocks"),
            "id",
            F.lit(False),
        )
        return probes.union(candidates).toDF(*_TILE_KEYS, "id", "probe")

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each tile's probes with all its texts and materialize the edges ``(a, b)``."""
        joined = tiles.select(
            F.xxhash64(*_TILE_KEYS).alias("tile"), "id", "probe"
        ).join(texts, "id")
        partitioned = joined.repartition(
            get_shuffle_partitions(texts.sparkSession), "tile"
        )
        ordered = partitioned.sortWithinPartitions("tile")
        return store(map_batches(ordered, self._verify, "a bigint, b bigint"))

    def _verify(self, batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            ids = batch["id"].to_numpy()
            is_probe = batch["probe"].to_numpy(zero_copy_only=False)
            elements, bounds = self.elements(batch["text"])
            text_idx = row_indices(bounds)
            sizes = np.diff(bounds)
            tile_bounds = run_bounds(batch["tile"].to_numpy()).tolist()
            roots = np.arange(len(ids))
            for start, end in zip(tile_bounds[:-1], tile_bounds[1:], strict=True):
                span = slice(bounds[start], bounds[end])
                probes = is_probe[start:end].nonzero()[0]
                overlap = _intersection_sizes(
                    elements[span], text_idx[span] - start, probes, end - start
                )
                union = sizes[start + probes, None] + sizes[start:end] - overlap
                a, b = np.nonzero(overlap / np.maximum(union, 1) >= self.threshold)
                roots[start:end] = start + min_component_labels(
                    end - start, probes[a], b
                )
            non_root = ids != ids[roots]
            yield pa.record_batch({"a": ids[non_root], "b": ids[roots][non_root]})


def _build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Return distinct ``(pivot, id)`` rows.

    Pivots are chosen by total bucket size, since the source of a group of near-duplicates appears
    in the largest buckets.
    """
    with_sizes = lookup_join(
        buckets, buckets.groupBy("bucket").count(), ["bucket"], "inner"
    )
    scored = with_sizes.withColumn(
        "company", F.sum("count").over(Window.partitionBy("id"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "id"))["id"].alias("pivot")
    )
    return (
        lookup_join(buckets, pivots, ["bucket"], "inner")
        .select("pivot", "id")
        .distinct()
    )


def _unmerged_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members not yet merged into their pivot's cluster."""
    pivot_roots = roots.selectExpr("id AS pivot", "root AS pivot_root")
    joined = lookup_join(lookup_join(members, roots, ["id"]), pivot_roots, ["pivot"])
    return joined.filter("coalesce(root, id) <> coalesce(pivot_root, pivot)").select(
        members.columns
    )


def _hash_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), block_count_col)


def _all_blocks(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup rows sorted by tile into small batches aligned to tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_starts = run_bounds(rows["tile"].to_numpy())[:-1]
        for start, end in chunk_ranges(
            to_utf8_bytes(rows["text"])[1][tile_starts], BLOCK_BYTES
        ):
            yield rows[tile_starts[start] : tile_starts[end]]
        pending = [rows[tile_starts[-1] :]]
    yield from pending


def _intersection_sizes(
    elements: np.ndarray, text_idx: np.ndarray, probes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the elements each probe shares with every other text among ``n_texts`` texts."""
    order = np.argsort(elements)
    doc_freqs = np.diff(run_bounds(elements[order]))
    rows = text_idx[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlap = np.zeros((len(probes), n_texts))
    offset = 0
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        chunk = doc_freqs[start : start + _COLUMNS_PER_PRODUCT]
        columns = np.repeat(np.arange(len(chunk)), chunk)
        incidence = np.zeros((n_texts, len(chunk)), np.float32)
        incidence[rows[offset : offset + len(columns)], columns] = 1
        overlap += incidence[probes] @ incidence.T
        offset += len(columns)
    return overlap
