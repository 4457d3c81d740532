"""Task-side helpers that batch texts by size and tokenize them without creating Python strings."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardflow.llm.arrays import (
    sizes_to_bounds,
    chunk_ranges,
    mix64,
    concat_ranges,
    row_sums,
)

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, which also limits the number of rows in a block.
_ROW_BYTES = 128

# Lookup tables indicating whether each UTF-8 byte is part of a word.
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class Words(NamedTuple):
    """Tokenized texts: ragged ``codes`` indexing into ``vocabulary``, and word byte offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as a ragged array. The input must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Convert a ragged byte array to an Arrow ``large_string`` or ``large_binary`` array."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(bounds) - 1, buffers)


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_structs(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> Words:
    """Tokenize texts into maximal runs of word bytes."""
    data, text_bounds = to_utf8_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    words = from_bytes(
        data[in_word], sizes_to_bounds(sizes), pa.large_string()
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(words.indices.to_numpy(), bounds, words.dictionary, starts)


def byte_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each byte with its offset in the word. Summing over a prefix gives the prefix's hash."""
    data, bounds = to_utf8_bytes(words)
    return mix64(concat_ranges(0, np.diff(bounds)) * 256 + data), bounds


def word_hashes(words: pa.Array) -> np.ndarray:
    return mix64(row_sums(*byte_hashes(words)))


def block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    bounds = to_utf8_bytes(texts)[1]
    return chunk_ranges(bounds + _ROW_BYTES * np.arange(len(bounds)), block_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        for start, end in block_ranges(batch["text"], block_bytes):
            yield batch[start:end]
