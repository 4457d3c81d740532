"""Tests for the toxicity classifier, kNN quality classifier and quality rules on synthetic text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardflow.llm.corpus import sample_labelled_docs, limit_by_bytes
from cardflow.llm.quality_classifier import fit_quality
from cardflow.llm.quality_rules import QualityRules
from cardflow.llm.toxicity import fit_toxicity
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(rng: random.Random) -> str:
    text = generate_text(rng, 8)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " ### ")])


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng = random.Random(1)
    toxic_sentences = [
        f" wyxq{n} ".join(words(rng, 2)) + "!" if n % 4 == 0 else "" for n in range(400)
    ]
    texts = [
        f"😀 {generate_text(rng, n % 7)}\n{sentence} {generate_text(rng, 3)}"
        for n, sentence in enumerate(toxic_sentences)
    ]
    long_text = generate_text(rng, 20_000)
    toxic_sentences += ["", "", "", "Wyxqless"]
    texts += [None, "", long_text, f"{long_text} Wyxqless"]
    docs = with_conflicting_columns(
        documents(spark, texts, (None, "no id"), (1, texts[1]))
    )
    labels = [(n, int(bool(toxic_sentences[n]))) for n in range(300)] + [
        (None, 1),
        (5, None),
        (0, 0),
    ]

    scored_rows = (
        fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA)).score(docs).collect()
    )
    assert len(scored_rows) == len(texts) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    for doc_id, score, spans in scored_rows:
        if (doc_id or 0) >= 300:
            flagged = [texts[doc_id][start:end] for start, end, _ in spans]
            assert flagged == [*filter(None, [toxic_sentences[doc_id]])] and (
                score >= 0.7
            ) == bool(flagged)


def test_quality_scores_match_brute_force_knn(spark):
    rng = random.Random(2)
    texts = [
        generate_low_quality_text(rng) if n % 5 == 0 else generate_text(rng, 8)
        for n in range(200)
    ]
    texts += [texts[1]] * 3 + [generate_text(rng, 20_000), None, ""]
    docs = with_conflicting_columns(documents(spark, texts))
    labels = [(n, int(n % 5 > 0)) for n in range(100)] + [
        (200, 0),
        (201, 1),
        (None, 1),
        (3, None),
    ]
    model = fit_quality(docs, table(spark, labels, LABELS_SCHEMA))
    scores = [
        score for _, score in collect_sorted_rows(model.score(docs, neighbours=2))
    ]

    for text, score in zip(texts[:-2], scores, strict=False):
        similarities = model.vectors.astype(float) @ model.embed(pa.array([text]))[
            0
        ].astype(float)
        top_k_mask = similarities >= np.sort(similarities)[-2]
        assert score == pytest.approx(
            np.average(model.labels[top_k_mask], weights=similarities[top_k_mask])
        )
    assert [score >= 0.3 for score in scores[100:200]] == [
        n % 5 > 0 for n in range(100)
    ]
    assert scores[202] == pytest.approx(2 / 3) and scores[-2:] == [81 / 102] * 2
    assert_same_rows(model.score(docs.coalesce(1)), model.score(docs))


def test_models_without_labels_still_score_every_row(spark):
    docs = documents(spark, ["Some words.", None], (None, "x"))
    labels = table(spark, [], LABELS_SCHEMA)
    assert (
        collect_sorted_rows(fit_quality(docs, labels).score(docs), "score")
        == [(0.5,)] * 3
    )
    assert (
        fit_toxicity(docs, labels)
        .score(docs)
        .filter("score BETWEEN 0 AND 0.02")
        .count()
        == 3
    )


def test_training_sample_respects_limits_without_truncating_text(spark):
    docs = documents(spark, ["x" * (1000 if n % 10 == 0 else 10) for n in range(100)])
    labels = table(spark, [(n, n % 2) for n in range(5000)], LABELS_SCHEMA)
    sample_df = sample_labelled_docs(docs, labels, max_rows=40)
    assert sample_df.count() == 40
    assert_same_rows(
        sample_labelled_docs(docs.repartition(3), labels, max_rows=40), sample_df
    )
    assert (
        collect_sorted_rows(limit_by_bytes(sample_df, 205), "text")
        == [("x" * 10,)] * 20
    )


def test_quality_report_computes_text_statistics(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "a#\u00a0😀 <b>": (2, 7, 3, 0, 0),
        "a\na\n\n\na \na": (4, 4, 0, 2, 4),
        "a b c x a b c d y b c d": (12, 12, 0, 0, 10),
        "a bc d ab c d": (6, 8, 0, 0, 0),
        " ".join(map(str, range(10**5, 4 * 10**5))): (300_000, 1_800_000, 0, 0, 0),
    }
    docs = documents(spark, cases)
    report = collect_sorted_rows(QualityRules().report(docs, docs.limit(0)))
    assert [row[1:6] for row in report] == list(cases.values())
    assert [row[6:] for row in report] == [(True, False, 0)] * 6 + [(False, True, 0)]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        return " ".join(["same"] * num_repeated + [f"w{n}" for n in range(num_unique)])

    docs = documents(
        spark,
        [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)],
    )
    assert collect_sorted_rows(QualityRules().apply(docs, docs), "doc_id") == [
        (1,),
        (2,),
    ]


def test_log_ratio_matches_unhashed_counts_and_rejects_low_quality_text(spark):
    def extract_ngrams(text: str) -> list:
        tokens = text.split()
        suffixes = (token.encode()[-2:] for token in tokens)
        return [*tokens, *zip([None, *tokens], tokens, strict=False), *suffixes]

    texts = [
        "The cat sat, and sat.",
        "The dog sat.",
        "THE!! CAT!! SAT!!",
        "The cat and the dog.",
    ]
    rules = QualityRules(
        min_words=0, bucket_bits=16, smoothing=1 / (1 << 16), min_log_ratio=-2
    )
    docs = with_conflicting_columns(
        documents(spark, texts, (None, texts[1]), (1, texts[1]))
    )
    trusted_docs = documents(spark, texts[:2])
    raw_counts = Counter(
        ngram for text in [*texts, texts[1], texts[1]] for ngram in extract_ngrams(text)
    )
    target_counts = Counter(
        ngram for text in texts[:2] for ngram in extract_ngrams(text)
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + rules.buckets)
        return math.log(
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    ratios = dict(
        collect_sorted_rows(rules.report(docs, trusted_docs), "doc_id", "log_ratio")
    )
    for doc_id, text in enumerate(texts):
        assert ratios[doc_id] == pytest.approx(
            np.mean([*map(log_ratio, extract_ngrams(text))]), abs=1e-4
        )
    filtered_df = rules.apply(docs, trusted_docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (0,),
        (1,),
        (1,),
        (3,),
    ]
    assert_columns_preserved(filtered_df, docs)
