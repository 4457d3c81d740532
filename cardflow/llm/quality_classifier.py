"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

A text's terms are its words, word shapes (such as ``Aa,`` or ``A!``) and bigram repeat distances.
Term counts are hashed into a fixed-width vector, and a truncated singular value decomposition of
the labelled vectors defines the latent space. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cardflow.llm.arrays import GOLDEN_GAMMA, mix64, row_indices
from cardflow.llm.blocks import (
    NOT_SPACE,
    as_lists,
    from_bytes,
    split_words,
    to_utf8_bytes,
    word_hashes,
)
from cardflow.llm.columns import make_text_udf
from cardflow.llm.corpus import sample_labelled_docs

_WORD_TERMS = 480
_SHAPE_TERMS = 272
_DISTANCE_TERMS = 16
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _DISTANCE_TERMS

# Dot products of unit vectors quantized at this scale are exact in float32 for any summation
# order, so scores do not depend on how documents are batched.
_QUANTIZATION_SCALE = 1 << 11

_PRODUCTS_PER_CHUNK = 1 << 21


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_SHAPES = bytes(map(_byte_shape, range(256)))


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent projection (``centre``, ``basis``) and labelled training ``vectors``."""

    centre: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the cosine-weighted mean label of its neighbours.

        Uses brute-force search over all labelled vectors. Ties with the k-th neighbour are included,
        and vectors with non-positive cosine similarity are excluded. A text with no neighbours, such
        as a null or empty one, gets the mean label, or 0.5 if there are no labels. Every row is
        scored, even if its ID is null or duplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            partial(_knn_scores, broadcast_model, neighbours), "double"
        )
        return docs.select("doc_id", score_udf("text").alias("score"))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a latent unit vector, or a zero vector if it has no words."""
        return _project(_term_vectors(texts), self.centre, self.basis)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, dimensions: int = 48
) -> NeighbourModel:
    """Fit a quality model on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    Samples at most ``max_rows`` whole documents. This bounds the data collected to the driver (3 kB
    per document) and the broadcast size (4 bytes per document for each of the ``dimensions``).
    """
    vectorize_udf = make_text_udf(_term_lists, "array<float>")
    labelled = sample_labelled_docs(docs, labels, max_rows)
    vectorized = labelled.select("draw", "label", vectorize_udf("text").alias("terms"))
    sample = vectorized.toArrow().sort_by("draw")
    terms = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    centre = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    blocks = np.array_split(terms, len(terms) // 1000 + 1)
    scatter = sum((block - centre).T @ (block - centre) for block in blocks)
    basis = np.ascontiguousarray(np.linalg.eigh(scatter).eigenvectors[:, -dimensions:])
    vectors = np.concatenate([_project(block, centre, basis) for block in blocks])
    return NeighbourModel(
        centre, basis, vectors, sample["label"].to_numpy().astype(np.float64)
    )


def _knn_scores(shared: Broadcast, neighbours: int, texts: pa.Array) -> pa.Array:
    model = shared.value
    if not len(model.labels):
        return pa.array(np.full(len(texts), 0.5))
    queries = model.embed(texts)
    scores = np.full(len(texts), model.labels.mean())
    kth = max(len(model.labels) - neighbours, 0)
    chunk_size = max(_PRODUCTS_PER_CHUNK // len(model.labels), 1)
    for start in range(0, len(texts), chunk_size):
        cosines = queries[start : start + chunk_size] @ model.vectors.T
        cutoffs = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]], 1 / _QUANTIZATION_SCALE**2
        )
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= cutoffs), cosines.shape[1]
        )
        weights = cosines[query_idx, neighbour_idx]
        weight_sums = np.bincount(query_idx, weights, len(cosines))
        label_sums = np.bincount(
            query_idx, weights * model.labels[neighbour_idx], len(cosines)
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + chunk_size],
            where=weight_sums > 0,
        )
    return pa.array(scores)


def _project(terms: np.ndarray, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    latent = (terms - centre) @ basis * terms.any(axis=1, keepdims=True)
    norms = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    return (
        np.round(latent / norms * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).astype(np.float32)


def _term_lists(texts: pa.Array) -> pa.Array:
    return as_lists(
        _term_vectors(texts).ravel(), _NUM_TERMS * np.arange(len(texts) + 1)
    )


def _term_vectors(texts: pa.Array) -> np.ndarray:
    """Return each text's relative term frequencies, square-rooted to downweight common terms."""
    words = split_words(texts, NOT_SPACE)
    doc_indices = row_indices(words.bounds)
    hashes = word_hashes(words.vocabulary)
    shape_hashes = word_hashes(_word_shapes(words.vocabulary))
    term_groups = (
        (hashes % _WORD_TERMS).astype(np.int64)[words.codes],
        (shape_hashes % _SHAPE_TERMS).astype(np.int64)[words.codes] + _WORD_TERMS,
        _bigram_repeat_distances(hashes[words.codes], doc_indices)
        + _WORD_TERMS
        + _SHAPE_TERMS,
    )
    flat_indices = np.concatenate(
        [doc_indices * _NUM_TERMS + terms for terms in term_groups]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts.astype(np.float32) / totals.astype(np.float32))


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map each word's letters and digits to ``A``, ``a`` or ``0`` and collapse consecutive repeats."""
    data, bounds = to_utf8_bytes(vocabulary)
    char_classes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return from_bytes(
        char_classes[run_starts], np.searchsorted(run_starts, bounds), pa.large_string()
    )


def _bigram_repeat_distances(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each bigram's distance to its previous occurrence in the text, or 0."""
    prev_hashes = np.roll(hashes, 1) * (np.diff(doc_indices, prepend=-1) == 0)
    bigrams = mix64(prev_hashes * GOLDEN_GAMMA + hashes)
    order = np.argsort(bigrams, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_repeat = (bigrams[earlier] == bigrams[later]) & (
        doc_indices[earlier] == doc_indices[later]
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[later[is_repeat]] = np.frexp((later - earlier)[is_repeat])[1]
    return np.minimum(distances, _DISTANCE_TERMS - 1)
