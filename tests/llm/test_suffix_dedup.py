import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    replace_random_words,
    random_text,
    table,
)
from tests.support import to_records
from tillquant.llm import suffix_dedup, suffix_sort
from tillquant.llm.suffix_dedup import remove_repeats


def assert_sorts_all_suffixes(content: bytes) -> None:
    data = np.frombuffer(content, np.uint8)
    starts = np.arange(len(content))
    result = suffix_sort.suffix_array(
        data, starts, len(data) - starts, np.array([len(data)])
    )
    expected = sorted(content[start:] for start in starts)
    assert [content[start:] for start in np.argsort(result.rank)] == expected
    assert result.common[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaaaa"]), min_size=1, max_size=40
    ).map(b"".join)
)
def test_suffix_array_matches_naive_sort(content):
    assert_sorts_all_suffixes(content)


def test_hash_collision_triggers_retry_with_next_base(monkeypatch):
    bases = iter([0, 12_345, 7])
    monkeypatch.setattr(suffix_sort, "hash_bases", lambda: bases)
    assert_sorts_all_suffixes(b"mississippi river, mississippi state")
    assert next(bases) == 7


def test_remove_repeats_matches_brute_force(spark):
    rng = random.Random(13)
    base_text = random_text(rng, 400)
    passage = random_text(rng, 100)
    long_text = random_text(rng, 110_000)
    texts = [
        *(replace_random_words(rng, base_text, num_edits) for num_edits in (0, 3, 9)),
        *(f"<{passage[:size]}>" for size in (199, 200, 201)),
        f"[{passage[:300]}]",
        f"é{passage[300:]}é",
        f"ũ{passage[300:]}è",
        f"{long_text} {long_text[524_000:525_000]}",
        *("x" * 200, "y" * 201, "ab" * 3_000, "\0" * 450),
        *("p" * 150, "p" * 150, "p" * 150),
        *(None, "", "short", "short"),
    ]
    duplicate_doc = (500, random_text(rng, 50))
    docs = [
        *enumerate(texts),
        duplicate_doc,
        duplicate_doc,
        (500, random_text(rng, 50)),
        (None, base_text[:250]),
        (None, "no id"),
    ]
    assert_rows_equal(
        remove_repeats(table(spark, docs)),
        brute_force.reference_remove_repeats(docs, 200),
    )


@pytest.mark.parametrize("min_bytes, limit", [(1, 10), (14, 50_000), (14, 2)])
def test_small_alphabet_matches_brute_force_with_and_without_skew(
    spark, monkeypatch, min_bytes, limit
):
    monkeypatch.setattr(suffix_dedup, "MAX_SEGMENTS_PER_CORE", limit)
    rng = random.Random(14)
    docs = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(60)
    ] + [(60, "c")]
    assert_rows_equal(
        remove_repeats(table(spark, docs), min_bytes),
        brute_force.reference_remove_repeats(docs, min_bytes),
    )


def test_skew_handling_is_exact_when_all_documents_share_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SEGMENTS_PER_CORE", 20)
    rng = random.Random(15)
    line = random_text(rng, 60)[:195]
    passage = random_text(rng, 70)
    docs = [
        (i, f"{random_text(rng, 30)} {line} {random_text(rng, 30)} {passage} {i}")
        for i in range(150)
    ]
    assert_rows_equal(
        remove_repeats(table(spark, docs)),
        brute_force.reference_remove_repeats(docs, 200),
    )


def test_empty_input_returns_no_rows(spark):
    assert to_records(remove_repeats(table(spark, []))) == []
