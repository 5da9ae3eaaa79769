"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Spark draws a bounded sample of short windows to train the ``gru`` network. At inference, tasks split each text into
windows, predict language probabilities for every byte, and average them over the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from tillquant.functions.draws import uniform
from tillquant.llm import gru
from tillquant.llm.batches import expand_counts, get_text_buffers
from tillquant.operators.skew import collect_bounded
from tillquant.session import set_default_arrow_batch_size

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_TRAINING_WINDOW = 64
_INFERENCE_WINDOW = 128
_INFERENCE_BATCH_SIZE = 768


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and the language code of each output class."""

    languages: Sequence[str]
    weights: gru.Weights


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 16_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language identification model to ``docs`` (``text``, ``lang``).

    Rows with a null language or no letters are skipped, and duplicate texts count once. If no rows remain, the model
    has no languages.

    Args:
        max_windows: Maximum number of 64-byte windows in the training sample, split evenly across languages.
        hidden_size: Size of the hidden state in each direction. Inference cost grows proportionally.
        steps: Number of training batches.
    """
    sample = _sample_training_windows(docs, max_windows, seed)
    if not sample.num_rows:
        return LanguageModel((), {})
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = get_text_buffers(sample["window"].combine_chunks())
    inputs = _build_padded_batch(data, offsets[:-1], offsets[1:], _TRAINING_WINDOW)
    return LanguageModel(
        tuple(languages), gru.train(inputs, labels, hidden_size, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` column predicted from ``text`` alone, replacing any existing column of that name.

    The column is a struct of the most likely language ``code``, its probability as ``score``, and the ``probabilities``
    of all languages in model order. Ties resolve to the first language. The result is ``UNDETERMINED`` with score 0 if
    the text is null or has no letters, or if the model has no languages.

    All rows and columns are preserved, including nulls and duplicates. Texts are never truncated, and empty input
    returns no rows.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    codes = np.array([*model.languages, UNDETERMINED], object)

    @arrow_udf("code string, score double, probabilities array<double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = _pooled_probabilities(model, texts)
        # Empty texts have all-zero probabilities, so argmax selects the extra last column (UNDETERMINED).
        best_idx = np.column_stack([probs, ~probs.any(axis=1)]).argmax(axis=1)
        scores = probs.max(axis=1, initial=0)
        fields = [
            pa.array(codes[best_idx], pa.string()),
            pa.array(scores),
            pa.array(list(probs), pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "score", "probabilities"])

    return docs.withColumn(
        "language", predict_language(when(_has_letter(), col("text")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_windows(docs: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Sample roughly the same number of windows per language, at offsets determined by a hash of the text."""
    labelled = docs.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    texts_per_language = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    counts = dict(collect_bounded(texts_per_language, MAX_LANGUAGES, "languages"))
    if not counts:
        return pa.table({})
    rates = [max_windows / len(counts) / count for count in counts.values()]
    rate = map_from_arrays(lit(list(counts)), lit(rates))[col("lang")]
    n_windows = floor(rate + uniform(col("text"), seed)).alias("wanted")
    sampled = labelled.select(
        "lang",
        expr("binary(text) AS content"),
        xxhash64("text").alias("key"),
        n_windows,
    )
    sampled = sampled.withColumn(
        "draw", explode(when(col("wanted") > 0, sequence(lit(1), "wanted")))
    )
    n_offsets = greatest(length("content") - _TRAINING_WINDOW + 1, lit(1))
    start = pmod(xxhash64("key", "draw", lit(seed)), n_offsets).cast("int") + 1
    windows = sampled.select(
        "lang", substr("content", start, lit(_TRAINING_WINDOW)).alias("window")
    ).distinct()
    return windows.orderBy(xxhash64("window"), "lang").limit(max_windows).toArrow()


def _pooled_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities, mean-pooled over all its bytes."""
    data, offsets = get_text_buffers(texts)
    lengths = np.diff(offsets)
    sums = np.zeros((len(texts), len(model.languages)))
    row_idx, window_idx = expand_counts(-(-lengths // _INFERENCE_WINDOW))
    for batch_start in range(
        0, len(row_idx) if model.languages else 0, _INFERENCE_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        inputs = _build_padded_batch(
            data,
            offsets[row_idx[batch]] + window_idx[batch] * _INFERENCE_WINDOW,
            offsets[row_idx[batch] + 1],
            _INFERENCE_WINDOW,
        )
        byte_probs = gru.predict_position_probabilities(model.weights, inputs)
        byte_probs *= inputs != gru.PADDING
        np.add.at(sums, row_idx[batch], byte_probs.sum(axis=1).T)
    return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)


def _build_padded_batch(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    """Build a time-major batch with one window per start offset, padded from the matching end offset onwards."""
    positions = starts + np.arange(window)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )
