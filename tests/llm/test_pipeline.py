"""End-to-end pipeline tests. The injected documents, including the toxic text and the secret, are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, read_input_rows, random_text, table
from tests.support import to_records
from tillquant.sources.tables import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline_stages(spark, docs, data_dir) -> dict[str, list[dict]]:
    """Run each stage, assert that it preserves all columns, and return the output rows by stage name."""
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns + ["epoch"] * (name == "mixing")
        results[name] = to_records(docs)
    return results


@pytest.fixture(scope="module")
def staged(spark, data_dir):
    rng = random.Random(24)
    original = random_text(rng, 300)
    benchmark_text = read_input_rows(data_dir, "benchmark", "text")[0][0]
    texts = {
        1: original,
        2: f"{random_text(rng, 40)} you stupid worthless idiot, pathetic clown",
        3: original,
        4: replace_random_words(rng, original, 2),
        5: f"{random_text(rng, 60)} {benchmark_text}",
        6: "log in with token = 'made-up-for-this-test' today",
        7: random_text(rng, 100_000),
        8: None,
        9: "",
    }
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    rows += [
        (None, random_text(rng, 20), None, None, None),
        *[(10, random_text(rng, 20), "en", "books", 0)] * 2,
    ]
    return run_pipeline_stages(spark, table(spark, rows, DOCUMENTS_SCHEMA), data_dir)


def test_each_filter_removes_only_expected_rows(staged):
    remaining_ids = Counter([*range(1, 11), 10, None])
    removed_ids_by_stage = {
        "toxicity": [2],
        "near_duplicates": [3, 4, 10],
        "decontamination": [5],
        "secrets": [],
    }
    for name, removed_ids in removed_ids_by_stage.items():
        remaining_ids -= Counter(removed_ids)
        assert Counter(row["doc_id"] for row in staged[name]) == remaining_ids, name


def test_redaction_changes_only_the_secret_and_recomputes_n_chars(staged):
    original_texts = {row["doc_id"]: row["text"] for row in staged["decontamination"]}
    changed = [
        (row["text"], row["n_chars"])
        for row in staged["secrets"]
        if row["text"] != original_texts[row["doc_id"]]
    ]
    assert changed == [("log in with token = '<SECRET>' today", 36)]


def test_mixing_upsamples_small_sources_and_drops_rows_without_words(staged):
    copies = Counter(row["doc_id"] for row in staged["mixing"])
    assert (
        copies.keys() == {1, 6, 7, 10, None}
        and copies[10] == copies[None] == max(copies.values()) == 2
    )


def test_all_stages_handle_empty_input(spark, tiny_dir):
    assert not any(
        run_pipeline_stages(
            spark, table(spark, [], DOCUMENTS_SCHEMA), tiny_dir
        ).values()
    )


def test_output_has_no_near_duplicates_contamination_or_secrets(spark, tiny_dir):
    mixed_rows = to_records(corpus_pipeline.run(spark, tiny_dir))
    docs = [(row["doc_id"], row["text"]) for row in mixed_rows if row["epoch"] == 1]
    items = read_input_rows(tiny_dir, "benchmark", "item_id", "text")
    assert (
        len(read_input_rows(tiny_dir, "documents", "doc_id")) / 2
        < len(docs)
        < len(mixed_rows)
    )
    assert not any(
        row["n_links"] for row in brute_force.similarity_classes(docs, 5, "0.8")
    )
    assert not any(
        row["contaminated"]
        for row in brute_force.reference_contamination_report(docs, items)
    )
    assert not any(brute_force.find_secrets_by_pattern(text) for _, text in docs)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    started_stages = []
    conditions = {"even": "doc_id % 2 = 0", "low": "assert_true(doc_id < 6) IS NULL"}

    def make_stage(name: str):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(conditions[name])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("even"), make_stage("low")]
    )
    argv = ["--data", tiny_dir, "--output", str(tmp_path)]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    conditions["low"] = "doc_id < 6"
    corpus_pipeline.main(argv)
    assert started_stages == ["even", "low", "low"]
    assert sorted(
        row["doc_id"] for row in to_records(spark.read.parquet(str(tmp_path / "low")))
    ) == [0, 2, 4]
