"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized in the shared scratch
directory and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.corpus import read_corpus, store
from cardflow.llm.decontamination import Decontamination
from cardflow.llm.jobs import packing_manifest, trusted
from cardflow.llm.line_dedup import LineDedup
from cardflow.llm.near_dedup import NearDedup
from cardflow.llm.quality_rules import QualityRules


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return QualityRules().apply(
        docs, trusted(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that become blank as a result."""
    return LineDedup().apply(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return NearDedup().apply(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return Decontamination().apply(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences using best-fit bin packing."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    df = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        df = store(stage(spark, df, sf_dir))
    return df
