"""Toxicity classifier tests. All texts are synthetic, with nonsense words as placeholders for insults."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import replace_random_words, random_text, table
from tests.support import to_records
from tillquant.llm.kneser_ney import (
    NgramCounts,
    estimate_levels,
    hash_ngrams,
    probabilities,
    hash_word_pieces,
)
from tillquant.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = [
    stem + suffix for stem in ("grubnik", "snarfle") for suffix in ("", "s", "ish")
]
VOCABULARY = random_text(random.Random(6), 400).split()


def text(rng: random.Random, toxic: bool, num_words: int = 80) -> str:
    insults = rng.choices(INSULTS, k=num_words // 25)
    words = rng.choices(VOCABULARY, k=num_words) + insults * toxic
    return " ".join(rng.sample(words, len(words)))


def fit_bigram_model(texts: list[str], labels: list[bool]):
    token_hashes, doc_indices = hash_word_pieces(pa.array(texts))
    unigrams, bigrams = hash_ngrams(token_hashes, doc_indices, 2)
    counts = []
    for keys in (
        [(gram, 0, 0) for gram in unigrams],
        list(zip(bigrams, np.roll(unigrams, 1), unigrams)),
    ):
        doc_freq = Counter(
            (key, labels[doc_index]) for key, doc_index in set(zip(keys, doc_indices))
        )
        rows = [
            (*key, n, doc_freq[key, False], doc_freq[key, True])
            for key, n in Counter(keys).items()
            if key[0]
        ]
        counts.append(NgramCounts(*np.array(rows).T))
    return estimate_levels(counts, len(token_hashes))


def next_word_probabilities(levels, context: str, words: list[str]) -> np.ndarray:
    return probabilities(
        levels, *hash_word_pieces(pa.array([f"{context} {word}" for word in words]))
    )[:, 1::2]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    docs = [(i, text(rng, i % 5 == 0)) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(303)] + [(None, 1), (1, None), (5, 1)]
    docs += [*docs[:9], (300, None), (301, ""), (None, "x")]
    return fit_toxicity(table(spark, docs), table(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(8)
    docs = [
        (i, text(rng, i % 2 == 1, num_words))
        for i, num_words in enumerate([50, 50, 200, 200] * 40 + [150_000] * 2)
    ]
    scored_rows = to_records(score_toxicity(table(spark, docs), model))
    assert all(
        (row["toxicity"] >= 0.7) == (row["doc_id"] % 2 == 1) for row in scored_rows
    )


def test_edge_case_rows_are_preserved_and_scored_by_text_only(spark, model):
    insult = "you GRUBNIKESQUE snarfle…"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "plain"),
        (4, insult),
        (4, insult),
        (None, insult),
    ]
    input_df = table(spark, rows).withColumn("toxicity", lit("old"))
    scores = {
        (row["text"], row["toxicity"])
        for row in to_records(score_toxicity(input_df, model))
    }
    assert len(scores) == 5 and all(0 <= score <= 1 for _, score in scores)
    non_toxic_rows = to_records(drop_toxic(input_df, model))
    assert {row["text"] for row in non_toxic_rows} == {None, "", "?!", "plain"}
    assert all(row["toxicity"] == "old" for row in non_toxic_rows)
    assert to_records(score_toxicity(table(spark, []), model)) == []


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    rng = random.Random(23)
    benign_text = random_text(rng, 300)
    texts = [text(rng, i % 5 == 0) for i in range(200)]
    near_duplicates = [
        replace_random_words(rng, f"{benign_text} grubnik snarfle", 1)
        for _ in range(60)
    ]
    labels = [(i, int(i % 5 == 0 or i >= 200)) for i in range(260)]
    fitted_model = fit_toxicity(
        table(spark, list(enumerate(texts + near_duplicates))),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert (
        score_toxicity(table(spark, [(1, benign_text)]), fitted_model).first().toxicity
        < 0.7
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    docs_df = table(spark, [(1, "some words"), (2, "some more words")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row["toxicity"] for row in to_records(scored_df)] == [0.5, 0.5]


def test_both_class_models_are_normalized_for_any_context():
    rng = random.Random(9)
    words = ["a", "b", "c", "d", "bad"]
    labels = [i % 3 == 0 for i in range(60)]
    levels = fit_bigram_model(
        [" ".join(rng.choices(words[: 4 + toxic], k=12)) for toxic in labels], labels
    )
    for context in [*words, "unseen"]:
        assert next_word_probabilities(levels, context, words).sum(
            axis=1
        ) == pytest.approx([1, 1], abs=0.2)
    non_toxic_prob, toxic_prob = next_word_probabilities(levels, "a", ["bad"])
    assert toxic_prob > 20 * non_toxic_prob


def test_backoff_favours_words_with_high_continuation_count():
    texts = ["san diego"] * 30 + [f"{word} lens" for word in "abcdefghij"]
    levels = fit_bigram_model(texts, [i % 2 == 0 for i in range(40)])
    diego_prob, lens_prob = next_word_probabilities(
        levels, "unseen", ["diego", "lens"]
    )[0]
    assert lens_prob > 5 * diego_prob
