"""Validate the built-in queries on the sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, read_input_rows
from tests.support import assert_same_rows, index_by_key, run_duckdb, to_records
from tillquant.llm import queries, queries_sql
from tillquant.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_input_rows(data_dir, "documents", "doc_id", "text")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["benchmark_overlap", "nearest_vectors"],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb(data_dir, sql))


def test_similar_documents(spark, data_dir, docs):
    assert_rows_equal(
        queries.similar_documents(spark, data_dir),
        brute_force.similarity_classes(docs, 4, "0.85"),
    )


def test_repeated_passages(spark, data_dir, docs):
    expected = brute_force.reference_remove_repeats(docs, 200)
    for row in expected:
        row |= {
            "n_spans": len(row.pop("removed_spans")),
            "kept_sha256": hashlib.sha256(row.pop("kept")).hexdigest(),
        }
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_source_mix(spark, data_dir, docs):
    rows = to_records(queries.source_mix(spark, data_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in docs
    }
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * sum(row["size"] for row in rows), rel=0.01
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    predictions = index_by_key(queries.toxicity_scores(spark, input_dir), "doc_id")
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_input_rows(input_dir, "labels", "doc_id", "toxic")
        if is_held_out(row[0])
    ]
    confusion = Counter(
        (toxic, predictions[doc_id]["predicted"]) for doc_id, toxic in labels
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 15 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tiny_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    flipped_labels = [
        (i, toxic ^ is_held_out(i))
        for i, toxic in read_input_rows(tiny_dir, "labels", "doc_id", "toxic")
    ]
    spark.createDataFrame(flipped_labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, tiny_dir),
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    predictions = index_by_key(queries.document_languages(spark, data_dir), "doc_id")
    held_out = [
        row
        for row in read_input_rows(data_dir, "documents", "doc_id", "lang")
        if is_held_out(row[0])
    ]
    assert sum(
        predictions[doc_id]["lang_pred"] == lang for doc_id, lang in held_out
    ) > 0.98 * len(held_out)


def test_page_texts_match_html_body_ignoring_whitespace(spark, data_dir):
    extracted = index_by_key(queries.page_texts(spark, data_dir), "page_id")
    for page_id, page_html in read_input_rows(data_dir, "pages", "page_id", "html"):
        body = html.unescape(
            re.sub(r"<[a-z/!][^>]*>", "", page_html.partition("<body>")[2])
        )
        assert "".join(
            re.sub(r"(?m)^- ", "", extracted[page_id]["text"]).split()
        ) == "".join(body.split())


def test_cli_writes_one_sequence_per_conversation(spark, tiny_dir, tmp_path):
    main(["chat_sequences", "--data", tiny_dir, "--output", str(tmp_path / "out")])
    sequences = index_by_key(spark.read.parquet(str(tmp_path / "out")), "conv_id")
    assert sequences.keys() == {
        conv_id for (conv_id,) in read_input_rows(tiny_dir, "conversations", "conv_id")
    }
    assert all(
        len(row["input_ids"]) == len(row["loss_mask"]) for row in sequences.values()
    )
