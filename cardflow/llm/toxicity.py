"""Toxicity classification by multiple-instance learning from document-level labels.

Each sentence gets a logistic score from its words, word prefixes, bigrams and document context. A
document is non-toxic only if all its sentences are, so its score is the noisy-OR of their scores.
Maximizing the likelihood of the document labels trains the sentence scores, which locate the toxic
sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    count_hashes_per_row,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
    take_rows,
)
from cardflow.llm.blocks import (
    as_lists,
    as_structs,
    byte_hashes,
    split_words,
    text_blocks,
    to_utf8_bytes,
)
from cardflow.llm.columns import make_text_udf
from cardflow.llm.corpus import expand_struct, sample_labelled_docs, limit_by_bytes
from cardflow.llm.noisy_or import LEAK, Bags, fit_context, fit_weights, context_features
from cardflow.tasks import Batches, map_batches

# Length range, in bytes, of the word prefixes used as stems to match inflected forms.
_SHORTEST_STEM, _LONGEST_STEM = 3, 10

_FOLDS = 4

_SCORES_SCHEMA = "struct<score double, sentences array<struct<start bigint, end bigint, score double>>>"
_BAG_SCHEMA = "struct<size bigint, hits array<struct<sentence int, feature int>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level toxicity model over sorted, hashed ``features``.

    All ``weights`` are positive, so benign words cannot offset toxic ones. ``context`` holds the
    coefficients that combine a sentence's own logit with features of the rest of its document.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    context: np.ndarray

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and the toxic ``sentences`` for each row.

        A sentence ends at the end of a line, or at one of ``.!?`` followed by whitespace. Its
        ``start`` and exclusive ``end`` are code point offsets. A text that is null or has no words
        has no sentences and scores about 0. Every row is scored, even if its id is null or
        duplicated.
        """
        score_udf = make_text_udf(
            partial(self._score, sentence_threshold), _SCORES_SCHEMA
        )
        return docs.select("doc_id", expand_struct(score_udf("text")))

    def _score(self, threshold: float, texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.hits(self.features)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], sentences.bounds[-1]
        )
        hazards = np.logaddexp(
            0, context_features(logits, sentences.bounds) @ self.context
        )
        scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(scores >= threshold)
        start, end = sentences.spans(toxic_idx)
        spans = as_structs(start=start, end=end, score=scores[toxic_idx])
        return as_structs(
            score=-np.expm1(-LEAK - row_sums(hazards, sentences.bounds)),
            sentences=as_lists(spans, np.searchsorted(toxic_idx, sentences.bounds)),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    max_features: int = 20_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    The training sample is limited to ``max_rows`` whole documents and ``max_bytes`` of text. Spark
    selects the ``max_features`` features most associated with toxic documents, and their weights
    are fitted with an L1 ``penalty``. Without toxic examples, every score is about 0.
    """
    sample = limit_by_bytes(sample_labelled_docs(docs, labels, max_rows), max_bytes)
    features = _select_toxic_features(sample, max_features)
    bag_udf = make_text_udf(partial(_build_bags, features), _BAG_SCHEMA)
    rows = (
        sample.select("draw", "label", expand_struct(bag_udf("text")))
        .toArrow()
        .sort_by("draw")
    )
    hits = rows["hits"].combine_chunks()
    bounds = sizes_to_bounds(rows["size"].to_numpy())
    local_idx, feature_idx = (column.to_numpy() for column in hits.flatten().flatten())
    sentence_idx = local_idx + np.repeat(bounds[:-1], hits.value_lengths().to_numpy())
    bags = Bags(rows["label"].to_numpy() == 1, bounds, sentence_idx, feature_idx)

    # Fit the context weights on out-of-fold logits to avoid label leakage.
    folds = np.arange(len(rows)) % _FOLDS
    oof_logits = np.zeros(bounds[-1])
    for fold in range(_FOLDS):
        logits = bags.logits(*fit_weights(bags, folds != fold, len(features), penalty))
        np.copyto(oof_logits, logits, where=np.repeat(folds == fold, np.diff(bounds)))
    weights, bias = fit_weights(bags, folds >= 0, len(features), penalty)
    active = weights > 0
    return ToxicityModel(
        features[active], weights[active], bias, fit_context(bags, oof_logits)
    )


class _Sentences:
    """Sentence segmentation of a block of texts. ``bounds`` gives each text's sentence range."""

    def __init__(self, texts: pa.Array):
        # Lowercasing preserves the code point count, so spans are also valid for the original text.
        texts = pc.utf8_lower(texts)
        self._data, self._text_bounds = data, text_bounds = to_utf8_bytes(texts)
        self.words = split_words(texts)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[1:-1] = np.isin(data[:-1], list(b".!?"), kind="sort") & (
            data[1:] <= ord(" ")
        )
        breaks[:-1] |= data == ord("\n")
        breaks[text_bounds] = True
        breaks = np.flatnonzero(breaks)
        ends = breaks[np.searchsorted(breaks, self.words.starts, "right")]
        runs = run_bounds(ends)
        self._starts = self.words.starts[runs[:-1]]
        self._ends = ends[runs[:-1]]
        self._of_word = row_indices(runs)
        self.bounds = np.searchsorted(runs, self.words.bounds)

        self._stems, self._stem_bounds = _stems(self.words.vocabulary)
        word_hashes = self._stems[self._stem_bounds[1:] - 1][self.words.codes]
        prev_hashes = np.roll(word_hashes, 1)
        prev_hashes[runs[:-1]] = 0
        self._pairs = mix64(prev_hashes * GOLDEN_GAMMA + word_hashes)

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each occurrence of the sorted ``features``."""
        stem_hits, stem_idx = _lookup_features(self._stems, features)
        hit_bounds = np.searchsorted(stem_hits, self._stem_bounds)
        stem_idx, bounds = take_rows(stem_idx, hit_bounds, self.words.codes)
        bigram_hits, bigram_idx = _lookup_features(self._pairs, features)
        return self._of_word[np.append(row_indices(bounds), bigram_hits)], np.append(
            stem_idx, bigram_idx
        )

    def distinct_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ragged arrays of each text's distinct features: stems first, then bigrams."""
        stems, bounds = take_rows(self._stems, self._stem_bounds, self.words.codes)
        for ragged in (
            (stems, bounds[self.words.bounds]),
            (self._pairs, self.words.bounds),
        ):
            features, _, per_text_bounds = count_hashes_per_row(*ragged)
            yield features, per_text_bounds

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences in their texts."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts = self._text_bounds[
            np.searchsorted(self.bounds, indices, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self._starts[indices], self._ends[indices]]
        )
        base, start, end = byte_offsets - np.searchsorted(continuations, byte_offsets)
        return start - base, end - base


def _stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's prefix hashes followed by its whole-word hash, as a ragged array."""
    hashes, bounds = byte_hashes(vocabulary)
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
    counts = (
        np.diff(bounds).clip(_SHORTEST_STEM - 1, _LONGEST_STEM) - _SHORTEST_STEM + 2
    )
    stem_bounds = sizes_to_bounds(counts)
    ends = concat_ranges(bounds[:-1] + _SHORTEST_STEM, counts)
    ends[stem_bounds[1:] - 1] = bounds[1:]
    stems = prefix_sums[ends] - np.repeat(prefix_sums[bounds[:-1]], counts)
    stems[stem_bounds[1:] - 1] += GOLDEN_GAMMA
    return stems, stem_bounds


def _lookup_features(
    hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each match in ``hashes`` and in the sorted ``features``."""
    positions = np.searchsorted(features, hashes)
    found = np.flatnonzero(positions < len(features))
    found = found[features[positions[found]] == hashes[found]]
    return found, positions[found]


def _count_features(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        for features, bounds in _Sentences(block["text"]).distinct_features():
            distinct, inverse, counts = np.unique(
                features, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                inverse, block["label"].to_numpy()[row_indices(bounds)], len(distinct)
            )
            yield pa.record_batch(
                {
                    "feature": distinct.view(np.int64),
                    "docs": counts,
                    "toxic": n_toxic.astype(int),
                }
            )


def _select_toxic_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features most overrepresented in toxic documents, ranked by a G-test."""
    n_docs, n_toxic = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    rate = (n_toxic + 0.5) / (n_docs + 1)

    def g_term(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (expected_rate * F.col("docs"))), F.lit(0)
        )

    g_score = g_term(F.col("toxic"), rate) + g_term(
        F.col("docs") - F.col("toxic"), 1 - rate
    )
    candidates = (
        map_batches(
            sample, _count_features, "feature bigint, docs bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") > 1) & (F.col("toxic") > rate * F.col("docs")))
    )
    top_features = (
        candidates.orderBy(g_score.desc(), "feature").limit(limit).select("feature")
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_bags(features: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's sentence count and the features matched in each sentence."""
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.hits(features)
    order = np.argsort(sentence_idx, kind="stable")
    bounds = np.searchsorted(sentence_idx[order], sentences.bounds)
    local_idx = sentence_idx[order] - sentences.bounds[row_indices(bounds)]
    hits = as_structs(
        sentence=local_idx.astype(np.int32), feature=feature_idx[order].astype(np.int32)
    )
    return as_structs(size=np.diff(sentences.bounds), hits=as_lists(hits, bounds))
