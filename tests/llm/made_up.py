"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id row rank count root score label kept words tokens lines gone matches spans length
    offset piece ids bucket draw n_words class_id unwanted_id path turns bytes""".split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeioué"
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of ``texts`` with ids from 0, plus any extra ``(doc_id, text)`` rows."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(output_df: DataFrame, input_df: DataFrame) -> None:
    assert output_df.columns == input_df.columns
    assert {tuple(row) for row in output_df.select(CONFLICTING_COLUMNS).collect()} == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, 9)).capitalize() + "." for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def brute_force_components(
    items: Sequence, is_similar: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component of the similarity graph."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_similar(items[a], items[b]):
            merged = labels[a], labels[b]
            labels = [min(merged) if label in merged else label for label in labels]
    return labels
