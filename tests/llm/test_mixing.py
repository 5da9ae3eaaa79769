import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import random_text, uses_python_udf, table
from tests.support import to_records
from tillquant.llm.mixing import MixConfig, mix_documents, mix_report

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    counts = {"B": 20, "a": 900, "b": 400, "～": 30, "\U0001f600": 500, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, random_text(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no\tid", "a"),
        (-1, None, "a"),
        (-2, " \n", "b"),
        (-3, "no\xa0break", "b"),
        (-4, "w " * 2_000, "B"),
    ]
    return [*rows, *edge_cases, rows[100], rows[100]]


@pytest.fixture(scope="module")
def report(spark, docs):
    report_df = mix_report(table(spark, docs, DOCS_SCHEMA))
    assert not uses_python_udf(report_df)
    return to_records(report_df)


def test_targets_are_capped_and_excess_is_redistributed(docs, report):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], [5, 2, 1] * 2))
    targets = brute_force.reference_source_targets(sizes, weights, 1.5, 2)
    assert len(report) == len(docs)
    assert {row["source"]: row["source_size"] for row in report} == sizes
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)


def test_each_source_completes_full_epochs_and_is_within_half_a_document_of_target(
    report,
):
    for source in {row["source"] for row in report}:
        rows = [row for row in report if row["source"] == source and row["size"]]
        full_epochs = rows[0]["target"] // rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert {row["copies"] for row in rows} <= {full_epochs, min(full_epochs + 1, 2)}
    assert all(row["copies"] == 0 for row in report if not row["size"])


def test_mix_matches_reported_copies_after_repartitioning(spark, docs, report):
    input_df = (
        table(spark, docs[::-1], DOCS_SCHEMA)
        .withColumn("epoch", lit("old"))
        .repartition(5)
    )
    mixed_df = mix_documents(input_df)
    assert mixed_df.columns == input_df.columns
    expected = Counter(
        (row["doc_id"], epoch + 1, "key")
        for row in report
        for epoch in range(row["copies"])
    )
    assert (
        Counter(
            (row["doc_id"], row["epoch"], row["key"]) for row in to_records(mixed_df)
        )
        == expected
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [(i, "word", "web") for i in range(8_000)] + [
        (-1, "w " * 500_000, "unlisted")
    ]
    config = MixConfig(
        {"web": 1},
        budget=400 / 508_000,
        quality=lambda docs: 1 + 3 * (docs["doc_id"] % 2),
    )
    sampled_ids = [
        row["doc_id"]
        for row in to_records(mix_report(table(spark, rows, DOCS_SCHEMA), config))
        if row["taken"]
    ]
    assert len(sampled_ids) == 400 and -1 not in sampled_ids
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 400 == pytest.approx(
        0.8, abs=0.06
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    report = to_records(mix_report(table(spark, rows, DOCS_SCHEMA)))
    assert [(row["target"], row["taken"]) for row in report] == [(0.0, 0)] * len(rows)
