"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import re
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from cardflow.llm import jobs
from cardflow.llm.corpus import TABLES, read_corpus, store
from cardflow.specs import get_spec_sql
from tests.comparison import assert_same_table, collect_sorted_rows


def expected(job, data_dir: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    return connection.sql(get_spec_sql(job)).to_arrow_table()


def chat_digests(spark, data_dir):
    return jobs.chat_digests(read_corpus(spark, data_dir, "conversations"))


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name, schema in TABLES.items():
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        pq.write_table(empty_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.quality_verdicts])
def test_job_matches_sql_spec(spark, medium_dir, job):
    expected_table = expected(job, medium_dir)
    assert_same_table(
        job(spark, medium_dir).select(expected_table.column_names).toArrow(),
        expected_table,
    )


def test_chat_digests_match_sql_spec(spark, medium_dir):
    expected_table = expected(jobs.chat_digests, medium_dir)
    assert_same_table(
        chat_digests(spark, medium_dir).select(expected_table.column_names).toArrow(),
        expected_table,
    )


def test_secret_counts_and_digests_match_reference_regexes(spark, medium_dir):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    secrets_df = jobs.secret_spans(spark, medium_dir).join(
        read_corpus(spark, medium_dir), "doc_id"
    )
    for row in secrets_df.collect():
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, row.text)
            if len(match[1]) >= min_length
        )
        assert list(row[1:4]) == [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        assert (
            row.base_sha256
            == sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )
        assert {span[2] for span in spans} <= set(row.spans.split(","))


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are dummy credentials and grant no access.
    text = f"😀 API_KEY = 'AKIA{'Z7' * 8}' passwd=short my_token:{'0f' * 12}"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:33,access:13:33,assign:51:81,hex:57:81"
    expected_row = (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans)
    assert jobs.secret_spans(spark, str(tmp_path)).collect() == [expected_row]


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_classifier_separates_held_out_documents_by_label(spark, large_dir, job, label):
    scored_df = job(spark, large_dir).join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.85


def test_quality_rules_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    plan = (
        jobs.quality_verdicts(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_each_pipeline_stage_consumes_previous_stage_output(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, medium_dir))
        assert (
            output_df.dtypes == docs.dtypes
            and output_df.join(docs, "doc_id", "left_anti").isEmpty()
        )
        row_counts.append((docs.count(), output_df.count()))
        docs = output_df
    assert all(0.75 * before < after <= before for before, after in row_counts)
    assert docs.where("n_chars <> length(text)").isEmpty()
    contaminated_df = jobs.benchmark_overlap(spark, medium_dir).where("contaminated")
    assert docs.join(contaminated_df, "doc_id").count() < contaminated_df.count() / 2
    packed_df = corpus_pipeline.pack(spark, docs, medium_dir)
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_overlap,
        jobs.deduplicated_lines,
        jobs.duplicate_classes,
        jobs.packed_documents,
        jobs.page_texts,
        jobs.quality_scores,
        jobs.quality_verdicts,
        jobs.secret_spans,
        jobs.toxicity_scores,
        chat_digests,
        corpus_pipeline.run,
    ],
)
def test_job_handles_empty_tables(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []
