"""Corpus table schemas and helpers shared by several operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import broadcast_if_small
from cardflow.sources.storage import materialize
from cardflow.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SAMPLE_ROWS_PER_TASK = 2_500
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the :data:`TABLES` from a data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of how they are used later."""
    return F.inline(F.array(struct))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators in which documents reference each other.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. If
    there are no duplicates, only the ids are shuffled.
    """
    docs_df = docs_df.filter(F.col("doc_id").isNotNull())
    if docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_df
    nested_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(F.desc("row.text"), F.to_json("row"))
    return (
        nested_df.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .select("row.*")
    )


def exclude_docs(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded_df``, preserving all columns."""
    ids_df = broadcast_if_small(
        store(excluded_df.select(F.col("doc_id").alias("unwanted_id")))
    )
    return docs_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["unwanted_id"]), "left_anti"
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents labelled 0 or 1, as ``draw``, ``label`` and ``text``.

    Sampling is deterministic: it takes the rows with the smallest ``draw``, a hash of the id. Null
    ids and other labels are ignored; a document with both labels gets label 1.
    """
    sampled_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    joined_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    partitioned_df = joined_df.repartition(
        -(-max_rows // _SAMPLE_ROWS_PER_TASK), "draw"
    )
    return store(
        partitioned_df.groupBy("draw", "label").agg(
            F.max(text_or_empty()).alias("text")
        )
    )


def limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Limit the output of :func:`sample_labelled_docs` to ``max_bytes`` of text.

    Rows are taken in ``draw`` order. Texts that do not fit are skipped rather than truncated.
    """
    remaining_bytes, selected_keys = max_bytes, []
    for sample_key, size in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_keys.append(sample_key)
    keys_df = sample_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return sample_df.join(F.broadcast(keys_df), "draw", "left_semi")
