"""Jobs that run each operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.chat_trees import ChatTrees
from cardflow.llm.corpus import expand_struct, read_corpus
from cardflow.llm.decontamination import Decontamination
from cardflow.llm.html_text import extract_visible_text
from cardflow.llm.line_dedup import LineDedup
from cardflow.llm.near_dedup import NearDedup
from cardflow.llm.packing import tokenize_and_split, assign_sequences
from cardflow.llm.quality_classifier import fit_quality
from cardflow.llm.quality_rules import QualityRules
from cardflow.llm.secrets import PATTERN_KINDS, SecretScan
from cardflow.llm.toxicity import fit_toxicity
from cardflow.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and report toxic sentences, holding out a third from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _select_predictions(model.score(docs), held_out, threshold=0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a k-NN classifier, holding out a fifth from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the rules."""
    docs = read_corpus(spark, data_dir)
    return QualityRules().report(
        docs, trusted(docs, read_corpus(spark, data_dir, "labels"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return LineDedup().report(read_corpus(spark, data_dir))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return NearDedup().classes(read_corpus(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and positions."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    overlap = Decontamination().report(docs, benchmark)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    findings = SecretScan().find(read_corpus(spark, data_dir))
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text and its length in characters."""
    text = expand_struct(F.struct(extract_visible_text("html").alias("text")))
    rendered = read_corpus(spark, data_dir, "pages").select("page_id", "url", text)
    return rendered.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_corpus(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum replacing its token IDs."""
    chunks = tokenize_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through chat trees and return digests and sizes for each one."""
    formatter = ChatTrees()
    transcript = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return formatter.unfold(formatter.build(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as high quality (``quality = 1``)."""
    high_quality_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"))
    return docs.select("doc_id", "text").join(high_quality_ids, "doc_id", "left_semi")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by hashing ``doc_id``, so the split is stable. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
