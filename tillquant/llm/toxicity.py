"""Toxicity scores from class-conditional Kneser-Ney models.

Spark counts the n-grams of labelled texts, and ``kneser_ney`` estimates a toxic and a non-toxic language model from the
counts. Each text gets a per-token log-likelihood ratio (LLR) between the two models. A logistic regression, fitted on
out-of-fold LLRs, calibrates that into a score.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    tanh,
    when,
    xxhash64,
    zeroifnull,
)

from tillquant.llm.batches import list_array, iter_text_batches, iter_text_slices
from tillquant.llm.kneser_ney import (
    NgramCounts,
    NgramLevel,
    estimate_levels,
    hash_ngrams,
    probabilities,
    hash_word_pieces,
)
from tillquant.llm.shingle_sets import hash_shingle_sets
from tillquant.operators.skew import spread
from tillquant.session import set_default_arrow_batch_size
from tillquant.sources.storage import scratch_scope
from tillquant.sources.tables import materialize

THRESHOLD = 0.7

_NUM_FOLDS = 4
_MIN_HASHES, _SHINGLE_WORDS = 3, 5
# Neutral pseudo-tokens added to each text's length, so that one unusual word cannot get a short text flagged as toxic.
_PRIOR_TOKEN_COUNT = 20
_NGRAM_KEYS = ("n", "gram", "context", "backoff")
_COUNT_COLUMNS = ("occurrences", "negative_documents", "positive_documents")


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the calibration curve ``sigmoid(slope * asinh(llr / scale) + intercept)``."""

    levels: Sequence[NgramLevel]
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    rows_per_class: int = 4_000,
    max_ngrams: int = 500_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) using the 0/1 ``labels`` (``doc_id``, ``toxic``).

    ``doc_id`` is a join key, not a feature. Rows with a null id, text or label are dropped, and duplicates count once.
    The classes are weighted equally in the score. If either class is empty, the model scores every text 0.5.

    Args:
        order: Maximum n-gram length.
        rows_per_class: Maximum number of training rows per class, sampled by a hash of the id.
        max_ngrams: Maximum model size. The model keeps the n-grams with the highest document frequency and backs off
            for the rest.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _drop_near_duplicates(_build_training_sample(docs, labels, rows_per_class)),
            "toxicity-sample",
        )
        counts = materialize(_count_ngrams(spread(sample), order), "toxicity-counts")
        tokens_per_fold = (
            counts.filter("n = 1")
            .agg(*(zeroifnull(F.sum(f"occurrences_{k}")) for k in range(_NUM_FOLDS)))
            .first()
        )
        top_ngrams = (
            counts.filter("documents > 1")
            .orderBy(desc("documents"), "n", "gram")
            .limit(max_ngrams)
        )
        ngrams = materialize(top_ngrams, "toxicity-ngrams")
        out_of_fold = (
            _out_of_fold_log_likelihood_ratios(
                sample, ngrams, list(tokens_per_fold), order
            )
            .toArrow()
            .sort_by("evidence")
        )
        levels = estimate_levels(
            _group_counts_by_order(
                ngrams.select(*_NGRAM_KEYS, *_sum_fold_counts()).toArrow(), order
            ),
            sum(tokens_per_fold),
        )
    return ToxicityModel(
        levels,
        *_fit_calibration(
            out_of_fold["evidence"].to_numpy(), out_of_fold["toxic"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``toxicity`` column with a score from 0 to 1, computed from ``text`` alone.

    All rows and other columns are preserved, including nulls and duplicates. Null texts and texts without words are
    scored with an LLR of zero. Texts are never truncated, and empty input produces empty output.
    """
    return docs.withColumn("toxicity", _toxicity_score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_toxicity`` scores below the threshold, with all their columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    set_default_arrow_batch_size(spark)
    broadcast_levels = spark.sparkContext.broadcast(
        [tuple(level) for level in model.levels]
    )

    @arrow_udf("double")
    def log_likelihood_ratio(texts: pa.Array) -> pa.Array:
        return pa.array(_log_likelihood_ratios(broadcast_levels.value, texts))

    llr = log_likelihood_ratio(make_valid_utf8("text"))
    return (
        1 + tanh((model.slope * asinh(llr / model.scale) + model.intercept) / 2)
    ) / 2


def _log_likelihood_ratios(levels: Sequence[NgramLevel], texts: pa.Array) -> np.ndarray:
    """Return each text's toxic minus non-toxic log-likelihood, per token."""
    llrs = np.zeros(len(texts))
    for chunk in iter_text_slices(texts):
        (tokens, rows), num_texts = (
            hash_word_pieces(texts[chunk]),
            chunk.stop - chunk.start,
        )
        non_toxic_probs, toxic_probs = probabilities(levels, tokens, rows)
        lengths = np.bincount(rows, minlength=num_texts) + _PRIOR_TOKEN_COUNT
        llrs[chunk] = (
            np.bincount(rows, np.log(toxic_probs / non_toxic_probs), num_texts)
            / lengths
        )
    return llrs


def _out_of_fold_log_likelihood_ratios(
    sample: DataFrame, ngrams: DataFrame, tokens_per_fold: Sequence[int], order: int
) -> DataFrame:
    """Return each sampled text's label and LLR under models fitted on the other folds. Each fold runs in one task."""

    def score_fold(
        fold_key: tuple[pa.Scalar], counts: pa.Table, texts: pa.Table
    ) -> pa.Table:
        levels = estimate_levels(
            _group_counts_by_order(counts, order),
            sum(tokens_per_fold) - tokens_per_fold[fold_key[0].as_py()],
        )
        return pa.table(
            {
                "evidence": _log_likelihood_ratios(
                    levels, texts["text"].combine_chunks()
                ),
                "toxic": texts["toxic"],
            }
        )

    training_counts = array(
        *(
            struct(lit(fold).alias("fold"), *_sum_fold_counts(left_out=fold))
            for fold in range(_NUM_FOLDS)
        )
    )
    counts = ngrams.select(*_NGRAM_KEYS, inline(training_counts)).groupBy("fold")
    texts = sample.withColumn("text", make_valid_utf8("text")).groupBy("fold")
    return counts.cogroup(texts).applyInArrow(
        score_fold, "evidence double, toxic boolean"
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample distinct texts with their label and fold. A text with conflicting labels counts as toxic."""
    distinct_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).distinct()
    matched_labels = distinct_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    non_toxic, toxic = (
        matched_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .filter("text IS NOT NULL")
    )
    deduped_by_id = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )
    distinct_texts = deduped_by_id.groupBy("text").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    return distinct_texts.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash value with a text that has a lower key.

    Otherwise, lightly edited copies of a text would inflate the document frequency of its rare words.
    """

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        signatures = []
        for chunk in iter_text_slices(texts):
            signatures += [
                shingles[:_MIN_HASHES]
                for shingles in hash_shingle_sets(texts[chunk], _SHINGLE_WORDS)
            ]
        return list_array(signatures)

    with_hashes = spread(sample).withColumns(
        {"key": xxhash64("text"), "hashes": min_hashes("text")}
    )
    with_hashes = materialize(with_hashes, "toxicity-min-hashes")
    postings = with_hashes.select("key", explode("hashes").alias("hash"))
    duplicates = postings.join(
        postings.groupBy("hash").agg(F.min("key").alias("first")), "hash"
    ).filter("key > first")
    return with_hashes.join(duplicates, "key", "left_anti").select(sample.columns)


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Compute per-fold ``_COUNT_COLUMNS`` for all unigrams, and for longer n-grams that occur in multiple documents."""
    schema = "fold int, toxic boolean, n int, gram bigint, context bigint, backoff bigint, occurrences bigint"
    doc_ngrams = sample.mapInArrow(partial(_ngrams_by_document, order=order), schema)
    values = (col("occurrences"), (~col("toxic")).cast("int"), col("toxic").cast("int"))
    fold_sums = (
        F.sum(when(col("fold") == fold, value).otherwise(0))
        .cast("int")
        .alias(f"{name}_{fold}")
        for name, value in zip(_COUNT_COLUMNS, values)
        for fold in range(_NUM_FOLDS)
    )
    counts = doc_ngrams.groupBy("n", "gram", "context", "backoff").agg(
        count("*").alias("documents"), *fold_sums
    )
    return counts.filter("n = 1 OR documents > 1")


def _ngrams_by_document(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        tokens, rows = hash_word_pieces(batch["text"])
        lower_order_ngrams = np.zeros(len(tokens), np.int64)
        for n, ngrams in enumerate(hash_ngrams(tokens, rows, order), start=1):
            _, first_indices, occurrences = np.unique(
                ngrams + 2 * rows, return_index=True, return_counts=True
            )
            columns = {
                **{
                    name: batch[name].take(rows[first_indices])
                    for name in ("fold", "toxic")
                },
                "n": np.full(len(first_indices), n, np.int32),
                "gram": ngrams[first_indices],
                "context": lower_order_ngrams[first_indices - 1],
                "backoff": lower_order_ngrams[first_indices],
                "occurrences": occurrences,
            }
            yield pa.record_batch(columns).filter(ngrams[first_indices] != 0)
            lower_order_ngrams = ngrams


def _sum_fold_counts(left_out: int | None = None) -> Iterator[Column]:
    """Yield each of ``_COUNT_COLUMNS`` summed over all folds except ``left_out``."""
    for name in _COUNT_COLUMNS:
        yield sum(
            col(f"{name}_{fold}") for fold in range(_NUM_FOLDS) if fold != left_out
        ).alias(name)


def _group_counts_by_order(counts: pa.Table, order: int) -> list[NgramCounts]:
    """Group counts by n-gram length, sorted by hash so that the model does not depend on input row order."""
    lengths, *columns = (
        counts[name].to_numpy() for name in (*_NGRAM_KEYS, *_COUNT_COLUMNS)
    )
    sort_indices = np.argsort(columns[0])
    return [
        NgramCounts(
            *(column[sort_indices[lengths[sort_indices] == n]] for column in columns)
        )
        for n in range(1, order + 1)
    ]


def _fit_calibration(
    llrs: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit a class-balanced logistic regression by Newton's method and return its scale, slope and intercept."""
    if is_toxic.all() or not is_toxic.any():
        return 1.0, 0.0, 0.0
    scale = max(float(np.median(np.abs(llrs[is_toxic]))), 1e-6)
    features = np.column_stack([np.arcsinh(llrs / scale), np.ones(len(llrs))])
    weights = np.where(is_toxic, 0.5 / is_toxic.mean(), 0.5 / (1 - is_toxic.mean()))
    # Weak L2 regularization keeps the slope finite when the classes are perfectly separable.
    coefficients = np.zeros(2)
    l2_penalty = 0.01 * np.eye(2)
    for _ in range(50):
        predictions = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (weights * (predictions - is_toxic))
            + l2_penalty @ coefficients
        )
        coefficients -= np.linalg.solve(
            (features.T * weights * predictions * (1 - predictions)) @ features
            + l2_penalty,
            gradient,
        )
    slope, intercept = coefficients.tolist()
    return (scale, slope, intercept) if slope > 0 else (1.0, 1.0, 0.0)
