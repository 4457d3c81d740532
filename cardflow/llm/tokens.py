"""Text tokenization with a per-task cache that avoids re-tokenizing repeated words."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cardflow.llm.arrays import sizes_to_bounds, chunk_ranges, take_rows
from cardflow.llm.blocks import from_bytes, to_utf8_bytes

_CACHE_BYTES = 8 << 20
_WORD_BYTES_PER_CALL = 1 << 16

_BLANK, _ALPHANUMERIC, _MARK, _BEYOND_ASCII, _CONTROL = range(5)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _BEYOND_ASCII
    if byte <= 0x20:
        return _BLANK if byte in b" \t\n\r" else _CONTROL
    return _ALPHANUMERIC if chr(byte).isalnum() else _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))

# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = bytes(byte in (0x80, 0x81, 0x9A, 0xC2) for byte in range(256))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer and check that it does not alter the input text."""
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise ValueError(
            "the tokenizer must be byte-level BPE without normalizer or prefix space"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def share(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a tokenizer to the executors. Its size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(tokenizer)


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a non-whitespace character with following whitespace, or a letter or
    digit with following punctuation. Texts can therefore be split at those boundaries and the ids
    of each piece looked up in a cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        # A task has one core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        added = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        # Keep added tokens intact by never splitting before any byte they contain.
        self._may_start = bytes(byte not in added.encode() for byte in range(256))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids as a ragged array. ``texts`` must not contain nulls."""
        data, text_bounds = to_utf8_bytes(texts)
        splits = self._cuts(data.tobytes())
        splits[text_bounds] = True
        splits = np.flatnonzero(splits)
        words = from_bytes(data, splits, pa.large_string()).dictionary_encode()
        cache_rows = self._look_up(words.dictionary)[words.indices.to_numpy()]
        # Arrow would otherwise retain the memory of its temporary hash tables.
        pa.default_memory_pool().release_unused()
        ids, word_bounds = take_rows(self._ids, self._bounds, cache_rows)
        return ids, word_bounds[np.searchsorted(splits, text_bounds)]

    def _cuts(self, data: bytes) -> np.ndarray:
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        left, right = byte_classes[:-1], byte_classes[1:]
        non_ascii = left == _BEYOND_ASCII
        non_ascii[1:] &= ~np.frombuffer(data.translate(_UNICODE_SPACE_BYTES), bool)[:-2]
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = (right == _BLANK) & (
            non_ascii | (left == _ALPHANUMERIC) | (left == _MARK)
        )
        splits[1:-1] |= (right == _MARK) & (left == _ALPHANUMERIC)
        splits[:-1] &= np.frombuffer(data.translate(self._may_start), bool)
        return splits

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each of the distinct ``words``, tokenizing and caching misses."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        cache_rows = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._words) + np.arange(len(misses))
        new_words, ids, sizes = words.take(misses), [], []
        for start, end in chunk_ranges(
            to_utf8_bytes(new_words)[1], _WORD_BYTES_PER_CALL
        ):
            chunk = new_words[start:end].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.append(
            self._bounds, len(self._ids) + sizes_to_bounds(np.array(sizes, int))[1:]
        )
        self._ids = np.append(self._ids, np.array(ids, np.int32))
        return cache_rows

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)


class Decoder:
    """Decodes token ids to text, including added tokens."""

    def __init__(self, tokenizer: Tokenizer):
        # The vocabulary represents non-printable bytes as characters starting at U+0100.
        alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        byte_map = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 256)
        )
        added = tokenizer.get_added_tokens_decoder()
        vocabulary = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        tokens = [
            (
                token.encode()
                if token_id in added
                else token.translate(byte_map).encode("latin-1")
            )
            for token_id, token in enumerate(vocabulary)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._bounds = sizes_to_bounds(np.array([len(token) for token in tokens]))

    def decode(self, ids: np.ndarray) -> str:
        return take_rows(self._bytes, self._bounds, ids)[0].tobytes().decode()
