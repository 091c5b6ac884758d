"""End-to-end tests for the jobs and the pipeline on sample, synthetic and empty corpora."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    count_by_columns,
)
from tests.support import assert_same_rows
from tillroll.llm import queries, statements
from tillroll.llm.__main__ import main

TABLES = ("documents", "embeddings", "labels", "benchmark")
EXPECTED_COLUMNS = {
    queries.benchmark_contamination: "doc_id contaminated n_items item_id coverage tiles",
    queries.document_licences: "doc_id licence families notices",
    queries.toxicity_scores: "doc_id held_out score predicted worst_word",
    queries.embedding_duplicates: "vec_id n_links component_id kept",
    queries.simhash_duplicates: "doc_id fingerprint component_id",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.cross_site_lines: "doc_id n_lines n_removed kept_sha256",
    queries.packed_pieces: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    corpus_pipeline.run: "doc_id piece start length ids sequence_id offset",
}


@pytest.fixture(scope="module")
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [queries.embedding_duplicates, queries.repeated_passages, queries.cross_site_lines],
)
def test_job_matches_brute_force_sql(spark, sample, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(statements, job.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(job(spark, sample).toArrow(), expected)


def test_language_accuracy_on_held_out_sample_documents(spark, sample, tmp_path):
    main(["document_languages", sample, str(tmp_path / "found")])
    predictions_df = spark.read.parquet(str(tmp_path / "found")).filter("held_out")
    match_counts = count_by_columns(
        predictions_df.join(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
        ),
        "lang = lang_pred",
    )
    assert match_counts[True,] >= 0.99 * match_counts.total() > 0


def test_toxicity_recall_and_specificity_on_held_out_sample_documents(spark, sample):
    predictions_df = queries.toxicity_scores(spark, sample).filter("held_out")
    confusion_matrix = count_by_columns(
        predictions_df.join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]


def test_empty_tables_produce_empty_results_with_expected_columns(
    spark, sample, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, str(tmp_path)).toArrow(), EXPECTED_COLUMNS
        )
        assert [(len(table), " ".join(table.schema.names)) for table in results] == [
            (0, c) for c in EXPECTED_COLUMNS.values()
        ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(12)
    item = prose(rng, 30)
    valid_rows = [
        (i, f"Share this page\n{prose(rng, 50)}", "north", f"site {i}")
        for i in range(12)
    ]
    rows_to_drop = [
        (20, prose(rng, 50, "east")),
        (21, "Share this page"),
        (22, valid_rows[3][1].upper().removeprefix("SHARE THIS PAGE")),
        (23, f"{prose(rng, 50)} {item}"),
    ]
    article = prose(rng, 60)
    syndicated_rows = [(30 + i, article, "north", f"site {i}") for i in range(12)]
    input_df = documents(
        spark,
        [*valid_rows, *rows_to_drop, *syndicated_rows, *make_edge_case_rows(2_000)],
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [(0, item)]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        input_df,
        *(
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    id_counts = [count_by_columns(df, "doc_id") for df in stage_dfs]
    dropped_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(id_counts, id_counts[1:], strict=False)
    ]
    assert dropped_ids == [
        {20, 900, 901, 902, 903, 904, None, -5},
        {21},
        {22, *range(31, 42), 906},
        {23},
    ]
    assert (
        stage_dfs[-1]
        .filter("contains(text, 'Share') OR n_chars <> length(text)")
        .isEmpty()
    )
    assert_columns_preserved(stage_dfs[-1], input_df)
    assert count_by_columns(packed_df.filter("piece = 0"), "doc_id") == id_counts[-1]
