"""LSH banding of MinHash signatures, to find items that share a bucket.

Nearly all buckets contain a single item. Bands are therefore packed by shard for the shuffle,
and only those that collide with another item are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardflow.llm.arrays import GOLDEN_GAMMA, mix64, run_bounds
from cardflow.llm.blocks import from_bytes
from cardflow.session import get_shuffle_partitions
from cardflow.tasks import Batches, map_batches

# Maps a task's rows to blocks of (item ids, buckets), with one row of buckets per item.
SignatureFn = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]

_BANDS_PER_SHARD = 1_000_000
_BANDS_PER_BATCH = 500_000


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-width bands and hash each band together with its index."""
    bands = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    buckets = np.tile(mix64(np.arange(num_bands)), (len(signatures), 1))
    for row in range(bands.shape[2]):
        buckets *= GOLDEN_GAMMA
        buckets += bands[:, :, row]
    return mix64(buckets).view(np.int64)


def find_candidate_buckets(
    df: DataFrame, signature_fn: SignatureFn, total_bands: int
) -> DataFrame:
    """Return the distinct ``(bucket, id)`` pairs of all buckets with two or more ids.

    ``total_bands`` estimates the number of bands across all rows and is only used to size the
    shards. An id may appear any number of times, but must always have the same buckets.
    """
    num_shards = max(
        2 * get_shuffle_partitions(df.sparkSession), total_bands // _BANDS_PER_SHARD
    )

    def pack_by_shard(batches: Batches) -> Batches:
        buffer = []
        for ids, buckets in signature_fn(batches):
            buffer.append(
                np.column_stack([buckets.ravel(), np.repeat(ids, buckets.shape[1])])
            )
            if sum(map(len, buffer)) >= _BANDS_PER_BATCH:
                yield _partition_entries(np.concatenate(buffer), num_shards)
                buffer = []
        if buffer:
            yield _partition_entries(np.concatenate(buffer), num_shards)

    def find_collisions(shard_table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(shard_table["entries"].to_pylist()), np.int64)
        collisions = _find_bucket_collisions(entries.reshape(-1, 2))[1]
        return pa.table({"bucket": collisions[:, 0], "id": collisions[:, 1]})

    packed_df = map_batches(df, pack_by_shard, "shard bigint, entries binary")
    return (
        packed_df.groupBy("shard")
        .applyInArrow(find_collisions, "bucket bigint, id bigint")
        .distinct()
    )


def _partition_entries(entries: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Partition ``(bucket, id)`` entries into shards.

    One representative id per bucket goes to the bucket's own shard. If a bucket has several ids in
    this batch, they are already known to collide and also go together to a shard salted by their
    minimum id, which reduces skew from hot buckets.
    """
    representatives, collisions = _find_bucket_collisions(entries)
    runs = run_bounds(collisions[:, 0])
    salt = np.repeat(mix64(collisions[runs[:-1], 1]).view(np.int64), np.diff(runs))
    shard_ids = (
        np.concatenate([representatives[:, 0], collisions[:, 0] ^ salt]) % num_shards
    )
    order = np.argsort(shard_ids)
    shard_ids = shard_ids[order]
    entries = np.concatenate([representatives, collisions]).take(order, axis=0)
    bounds = run_bounds(shard_ids)
    packed = from_bytes(
        entries.ravel(), 2 * entries.itemsize * bounds, pa.large_binary()
    )
    return pa.record_batch(
        {"shard": shard_ids[bounds[:-1]], "entries": packed.cast(pa.binary())}
    )


def _find_bucket_collisions(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's minimum entry, and the sorted distinct entries of multi-id buckets."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    runs = run_bounds(entries[:, 0])
    min_ids, max_ids = (
        ufunc.reduceat(entries[:, 1], runs[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    collisions = np.unique(entries[np.repeat(min_ids < max_ids, np.diff(runs))], axis=0)
    return np.column_stack([entries[runs[:-1], 0], min_ids]), collisions
