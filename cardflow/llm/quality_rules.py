"""Quality filtering with built-in Spark functions: text statistics and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams, bigrams and word suffixes, one estimated
from trusted texts and one from the full raw corpus (following Xie et al., "Data selection for
language models via importance resampling", 2023). It is normalized by the n-gram count and compared
with a fixed threshold, so the result is deterministic and independent of text length. Scoring
requires no shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.corpus import expand_struct, store, text_or_empty

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# Fixed-point scale: log ratios are stored as integers so that their sums are exact.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that pass the base rules and are similar enough to the trusted texts.

    The base rules reject a text with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated trigrams. The remaining texts are kept if their
    mean log-likelihood ratio, in nats per n-gram, is at least ``min_log_ratio``. The trusted
    multinomial is smoothed towards the raw one with ``smoothing`` pseudo-counts per bucket, so
    every ratio is 0 when there are no trusted texts.

    Null text is treated as empty: its counts and ratio are 0. Every row is scored, even if its id
    is null or duplicated, and rows are not deduplicated before counting.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25
    bucket_bits: int = 15
    smoothing: float = 1.0

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def report(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``log_ratio`` per row.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
        counts characters in ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate
        an earlier line.
        """
        text = text_or_empty("row.text")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": F.size("words"),
            "word_chars": F.length(F.concat_ws("", "words")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.col("n_repeat_words"),
        }
        scored = self._judged(docs.select("doc_id", "text"), trusted).withColumn(
            "lines", lines
        )
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return scored.select(
            "row.doc_id", *count_cols, "base_failed", "kept", "log_ratio"
        )

    def apply(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return the rows that pass the rules, with all their original columns."""
        return self._judged(docs, trusted).filter("kept").select("row.*")

    def log_ratios(self, docs: DataFrame, trusted: DataFrame) -> list[int]:
        """Estimate each bucket's trusted-to-raw log probability ratio from all input n-grams."""
        texts = docs.selectExpr("text", "NULL AS trusted").union(
            trusted.selectExpr("text", "1")
        )
        words = texts.select("trusted", _words("text").alias("words"))
        exploded = words.select("*", F.posexplode_outer("words").alias("at", "word"))
        word = F.col("word")
        prev_word = F.get("words", F.col("at") - 1)
        buckets = self._buckets(
            word, F.hash(word), F.when(F.col("at") > 0, F.hash(prev_word))
        )
        ngrams = exploded.filter("at IS NOT NULL").select(
            "trusted", F.explode(F.array(*buckets))
        )
        counts = store(
            ngrams.groupBy(F.col("col").alias("bucket"))
            .agg(F.count("trusted").alias("target"), F.count("*").alias("both"))
            .withColumn("raw", F.col("both") - F.col("target"))
        )
        n_target, n_raw = (
            n or 0 for n in counts.selectExpr("sum(target)", "sum(raw)").first()
        )
        prior = self.smoothing * self.buckets
        raw_prob = (F.col("raw") + 1) / (n_raw + self.buckets)
        target_prob = (F.col("target") + prior * raw_prob) / (n_target + prior)
        ratio = F.round(F.log(target_prob / raw_prob) * _UNITS_PER_NAT).cast("int")
        ratios = dict(counts.select("bucket", ratio).collect())
        return [ratios.get(bucket, 0) for bucket in range(self.buckets)]

    def _buckets(
        self, word: Column, word_hash: Column, prev_hash: Column
    ) -> list[Column]:
        """Return the hash buckets for a word, the bigram ending in it, and its two-byte suffix."""
        bigram = _combine_hashes(F.coalesce(prev_hash, F.lit(-1)), word_hash)
        suffix = F.hash(F.substring(word.cast("binary"), -2, 2), F.lit(0))
        return [
            ngram.bitwiseAND(self.buckets - 1) for ngram in (word_hash, bigram, suffix)
        ]

    def _judged(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        ratios = F.from_json(
            F.lit(json.dumps(self.log_ratios(docs, trusted))), "array<int>"
        )

        def log_ratio_at(word_hash: Column, pos: Column) -> Column:
            buckets = self._buckets(
                F.get("words", pos), word_hash, F.get("hashes", pos - 1)
            )
            unigram, bigram, suffix = (F.get(ratios, bucket) for bucket in buckets)
            return unigram + bigram + suffix

        tokenized = docs.select(
            F.struct("*").alias("row"), _words("text").alias("words")
        )
        tokenized = tokenized.withColumn(
            "hashes", F.transform("words", lambda word: F.hash(word))
        )
        ngram_count = 3 * F.greatest(F.size("words"), F.lit(1)).cast("long")
        ratio_sum = _array_sum(F.transform("hashes", log_ratio_at))
        metrics = F.struct(
            _count_covered_words(F.col("repeats")).alias("n_repeat_words"),
            (ratio_sum / (ngram_count * _UNITS_PER_NAT)).alias("log_ratio"),
            F.size("words").cast("long").alias("n_words"),
        )
        scored = _with_repeated_trigrams(tokenized).select(
            "row", "words", expand_struct(metrics)
        )
        base_failed = (F.col("n_words") < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col("n_words")
        )
        passed = ~base_failed & (F.col("log_ratio") >= self.min_log_ratio)
        return scored.withColumns({"base_failed": base_failed, "kept": passed})


def _words(column: str) -> Column:
    text = text_or_empty(column)
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _combine_hashes(left: Column, right: Column) -> Column:
    """Combine two consecutive hashes into one order-sensitive hash."""
    return F.shiftrightunsigned(left, 1).bitwiseXOR(right)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of trigrams that occur more than once.

    For speed, trigrams are first sorted as integer keys, with the hash in the high bits and the
    position in the low bits. Only candidates with matching hashes are then compared as text.
    """

    def pack_key(word_hash: Column, pos: Column) -> Column:
        trigram = _combine_hashes(
            _combine_hashes(word_hash, F.get("hashes", pos + 1)),
            F.get("hashes", pos + 2),
        )
        return F.shiftleft(trigram.cast("long"), 32) + pos

    def resolve_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = F.concat_ws(
            " ", *(F.get("words", pos + offset) for offset in range(3))
        )
        return F.struct(trigram.alias("window"), pos.alias("at"))

    keys = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("words") - 2, F.lit(0))), pack_key
    )
    candidates = _filter_adjacent_duplicates(
        F.col("keys"), lambda key: F.shiftright(key, 32)
    )
    duplicates = _filter_adjacent_duplicates(
        F.col("suspects"), lambda trigram: trigram["window"]
    )
    return (
        df.withColumn("keys", F.sort_array(keys))
        .withColumn("suspects", F.sort_array(F.transform(candidates, resolve_trigram)))
        .withColumn("repeats", F.sort_array(duplicates["at"]))
    )


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_neighbour(item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(items, i - 1))) | (
            key(item) == key(F.get(items, i + 1))
        )

    return F.filter(items, matches_neighbour)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the given sorted start positions."""
    return _array_sum(
        F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
    )
