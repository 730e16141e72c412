"""Test the pipeline end to end, and check that all reports handle empty tables and native ones avoid Python UDFs."""

import re
import zlib
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from spendlens.llm import queries
from spendlens.llm.corpus import REQUIRED_COLUMNS, read_corpus, stored
from spendlens.llm.secret_scan import REDACTION_PLACEHOLDER
from spendlens.workspace import run_concurrently
from tests.llm.corpora import sort_rows, generate_text, table, with_edge_case_rows
from tests.llm.test_tokens import expected_pieces
from tests.plans import get_physical_plan

NATIVE_QUERIES = [queries.quality_rules, queries.secret_scans, queries.url_filters]
OTHER_QUERIES = [
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.language_id,
    queries.best_fit_packing,
    queries.benchmark_decontamination,
    queries.token_id_output,
    queries.preference_formatting,
    queries.embedding_whitening,
    queries.personal_data,
    queries.periodic_runs,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for name in REQUIRED_COLUMNS.keys() - {"preferences"}:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    preferences_table = pa.table(
        {"pair_id": [1], "side": [""], "turn": [1], "role": [""], "text": [""]}
    )
    pq.write_table(preferences_table.slice(0, 0), corpus_dir / "preferences.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("report", [*NATIVE_QUERIES, *OTHER_QUERIES])
def test_empty_tables_produce_empty_report_with_scalable_plans(
    spark, empty_corpus, monkeypatch, report
):
    def validate_plan(df):
        forbidden_operators = (
            "Cartesian|NestedLoop"
            + "|Python|Pandas|Arrow|ExistingRDD" * (report in NATIVE_QUERIES)
        )
        assert not re.search(forbidden_operators, get_physical_plan(df))
        return df

    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(validate_plan(df))),
    )
    assert validate_plan(report(spark, empty_corpus)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(23)
    benchmark_text = generate_text(rng, 25)
    texts = [generate_text(rng, 120) for _ in range(12)] + [generate_text(rng, 3000)]
    # The password is a dummy test value.
    injected_texts = {
        20: None,
        21: "1 2 3",
        22: texts[0].upper(),
        23: f"{texts[1][:300]} {benchmark_text}",
        24: "my password=madeup123456",
    }
    rows = [
        (i, text, "xx" if i % 5 else None, None, -1)
        for i, text in [*enumerate(texts), (3, texts[3]), *injected_texts.items()]
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    stage_df, ids_by_stage = docs_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = stored(stage(spark, stage_df, str(tmp_path)))
        assert stage_df.dtypes == docs_df.dtypes
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in stage_df.where("doc_id >= 20 OR doc_id = 3").collect()
            )
        )
    assert ids_by_stage == [[3, 3, 22, 23, 24], [3, 23, 24], [3, 24], [3, 24]]
    assert {row.n_chars for row in stage_df.collect()} == {
        -1,
        len(f"my {REDACTION_PLACEHOLDER}"),
    }

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = expected_pieces(
        [*enumerate(texts), (24, f"my {REDACTION_PLACEHOLDER}")], 2048
    )
    assert sort_rows((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == sort_rows(
        expected
    )
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


def test_each_stage_handles_edge_case_and_very_long_rows_in_isolation(spark, tmp_path):
    rng = Random(26)
    long_text = generate_text(rng, 150_000)
    placeholder_text = f"{generate_text(rng, 30)} {REDACTION_PLACEHOLDER}"
    rows = [
        (doc_id, text, "xx", None, -1)
        for doc_id, text in with_edge_case_rows([long_text, placeholder_text])
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["another under"]}),
        tmp_path / "benchmark.parquet",
    )
    identified, deduplicated, decontaminated, redacted, chunks = (
        stage(spark, docs_df, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )

    def count_occurrences(stage_rows, text: str | None) -> int:
        return sum(row.text == text for row in stage_rows)

    duplicate_text = "this row is in the table twice"
    counts = [
        [
            count_occurrences(stage_rows, text)
            for text in (long_text, duplicate_text, None)
        ]
        for stage_rows in (identified, deduplicated, decontaminated)
    ]
    assert (
        counts == [[1, 2, 0], [1, 1, 1], [1, 2, 2]]
        and len(decontaminated) == len(rows) - 1
    )
    assert sort_rows(redacted) == sort_rows(docs_df.collect())
    expected = expected_pieces([row[:2] for row in rows], 2048)
    assert sort_rows((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == sort_rows(
        expected
    )


def test_concurrent_writes_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    run_concurrently(
        spark,
        [
            partial(stored, spark.range(10**exponent).repartition(2))
            for exponent in range(6)
        ],
    )
    assert "true" not in [
        value for key, value in spark.conf.getAll.items() if "fileCleanup" in key
    ]
    assert original_conf.items() <= spark.conf.getAll.items()


def test_missing_required_column_error_names_table_and_column(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="documents lacks text"):
        read_corpus(spark, str(tmp_path))
