import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    replace_random_words,
    random_text,
    uses_python_udf,
    table,
)
from tests.support import index_by_key, to_records
from tillquant.llm import decontamination
from tillquant.llm.decontamination import (
    ContaminationRule,
    contamination_report,
    drop_contaminated,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    long_item = random_text(rng, 40)
    shared_passage = random_text(rng, 13)
    items = [
        (1, long_item),
        (1, long_item),
        (2, f"{shared_passage} one ending"),
        (10, f"another opening {shared_passage}"),
        (3, "Zebra"),
        (4, "École 42"),
        (5, "la " * 15),
        (6, "five words make this item"),
        (None, "an item without any id"),
        (7, None),
        (8, " ... "),
    ]
    docs = [
        (1, f"{random_text(rng, 5)} {long_item.upper()} {random_text(rng, 5)}"),
        (2, ",\n".join(long_item.split()[3:15])),
        (3, "--".join(long_item.split()[27:])),
        (4, f"{shared_passage} {random_text(rng, 247)}"),
        (5, f"{shared_passage} {random_text(rng, 248)}"),
        (6, "ZEBRA"),
        (7, "école 42, ÉCOLE-42 and zebras"),
        (8, "la " * 500),
        (9, "five words make this item five words make this"),
        (10, f"{random_text(rng, 150_000)} {long_item}"),
        (11, None),
        (12, ""),
        (None, "see an item without any id"),
        (None, "clean"),
        (13, shared_passage),
        (13, shared_passage),
        (13, "clean"),
    ]
    return docs, items


def test_report_matches_brute_force(spark, corpus):
    docs, items = corpus
    report_df = contamination_report(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        report_df, brute_force.reference_contamination_report(docs, items)
    )
    assert not uses_python_udf(report_df)


def test_drops_only_contaminated_rows_and_preserves_columns(spark, corpus):
    docs, items = corpus
    input_df = table(spark, docs)
    clean_df = drop_contaminated(input_df, table(spark, items, ITEMS_SCHEMA))
    expected = [
        row
        for row, result in zip(
            docs, brute_force.reference_contamination_report(docs, items)
        )
        if not result["contaminated"]
    ]
    assert clean_df.columns == input_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [{"doc_id": doc_id, "text": text} for doc_id, text in expected],
    )


def test_lower_containment_threshold_matches_any_single_word_substitution(spark):
    rng = random.Random(2)
    words = random_text(rng, 13).split()
    docs = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(13)]
    docs.append((99, replace_random_words(rng, " ".join(words), 7)))
    benchmark_df = table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    rule = ContaminationRule(containment=0.7)
    report = index_by_key(
        contamination_report(table(spark, docs), benchmark_df, rule), "doc_id"
    )
    assert {doc_id: row["n_hit"] for doc_id, row in report.items()} == dict.fromkeys(
        range(13), 13
    ) | {99: 0}


def test_handles_empty_documents_or_benchmark(spark):
    docs = [(1, "some words")]
    items = [(1, "some words")]
    assert_rows_equal(
        contamination_report(table(spark, docs), table(spark, [], ITEMS_SCHEMA)),
        brute_force.reference_contamination_report(docs, []),
    )
    assert (
        to_records(
            contamination_report(table(spark, []), table(spark, items, ITEMS_SCHEMA))
        )
        == []
    )


def test_tokenizer_matches_reference_on_unicode_and_invalid_utf8(spark):
    texts = [
        f"Ab{chr(code)}Yz{chr(code)}".encode()
        for code in [*range(0x180), 0x3A3, 0x212A, 0xFFFF, 0x1F600]
    ]
    # The invalid UTF-8 is synthetic test data.
    texts += [None, b"", b" \t-^]\\", b"Cut\xff off \xc3"]
    df = spark.createDataFrame([(text,) for text in texts], "text binary")
    actual = [
        tuple(row[0])
        for row in df.select(
            decontamination.words(col("text").cast("string"))
        ).collect()
    ]
    assert actual == [
        brute_force.tokenize_words((text or b"").decode(errors="replace"))
        for text in texts
    ]


def test_word_pattern_uses_no_character_ranges():
    assert re.fullmatch(r"\[\^(\\x[0-7][0-9A-F])+\]\+", decontamination.WORD_PATTERN)


def test_rejects_window_smaller_than_shingle():
    with pytest.raises(ValueError, match="fit into a window"):
        ContaminationRule(window_words=2)
