"""Two interpolated Kneser-Ney language models over word pieces, one per class, with shared backoff counts.

Independently estimated models would differ mostly by sampling noise, in rare n-grams seen in only one class. Instead,
discounts and continuation counts are pooled over both classes, and each count is then split between them. An n-gram's
observed class ratio is used only to the extent that enough documents support it. Otherwise the n-gram inherits the
ratio from its context and its backoff n-gram, and contributes nothing to the difference between the models.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillquant.llm.batches import get_text_buffers
from tillquant.llm.hashing import GOLDEN_GAMMA, mix64, hash_spans, find_word_spans

DISCOUNT = 0.75
# Longer words are split into a stem and a suffix so that inflected forms share statistics.
STEM_BYTES = 6

# Odds within a factor of 1.5 of the prior odds reflect text length or language more than class.
_MIN_LOG_LIFT = np.log(1.5)
# The G statistic, tested against those odds, at which an n-gram's own counts get 50% weight; about p = 0.001.
_PRIOR_STRENGTH = 11.0
_UNKNOWN_VOCAB_SIZE = 2.0**24


class NgramCounts(NamedTuple):
    """The retained n-grams of one order, with their occurrence counts and per-class document frequencies."""

    gram: np.ndarray
    context: np.ndarray
    backoff: np.ndarray
    occurrences: np.ndarray
    negative_documents: np.ndarray
    positive_documents: np.ndarray


class NgramLevel(NamedTuple):
    """Parameters of both models for one order. In each array, row 0 is the negative class and row 1 the positive.

    ``direct`` holds the discounted probability of each n-gram, and ``backoff_weight`` is indexed by context, an n-gram
    of the next lower order. The last column of both holds the default for n-grams that are not in the model.
    """

    grams: pd.Index
    direct: np.ndarray
    backoff_weight: np.ndarray


def hash_word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased stems and suffixes of all words, and the row index of each piece."""
    data, offsets = get_text_buffers(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "))
    )
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    starts, lengths = find_word_spans(in_word, offsets)
    piece_mask = np.column_stack([lengths > 0, lengths > STEM_BYTES])
    is_suffix = np.nonzero(piece_mask)[1].astype(np.uint64)
    starts = np.column_stack([starts, starts + STEM_BYTES])[piece_mask]
    lengths = np.column_stack([np.minimum(lengths, STEM_BYTES), lengths - STEM_BYTES])[
        piece_mask
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return hash_spans(data, starts, lengths) + is_suffix, row_indices


def hash_ngrams(
    pieces: np.ndarray, row_indices: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hash of the n-gram ending at each piece, or 0 if too few precede it."""
    ngrams = pieces
    yield ngrams.view(np.int64)
    for lag in range(1, order):
        ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_GAMMA + pieces)
        ngrams[:lag] = 0
        ngrams[lag:][row_indices[lag:] != row_indices[:-lag]] = 0
        yield ngrams.view(np.int64)


def estimate_levels(
    counts_by_order: Sequence[NgramCounts], n_pieces: int
) -> list[NgramLevel]:
    """Estimate both models from per-order counts. The share of ``n_pieces`` in pruned n-grams becomes backoff mass."""
    positive = counts_by_order[0].positive_documents.sum()
    negative = counts_by_order[0].negative_documents.sum()
    # The order below unigrams holds only the empty n-gram, whose hash is 0.
    lower_ngrams, lower_occurrences = pd.Index([0]), np.array([n_pieces])
    lower_log_odds = np.log([(positive + 1) / (negative + 1)])
    lower_log_lift = np.zeros(1)

    levels = []
    for counts, higher_counts in zip(counts_by_order, [*counts_by_order[1:], None]):
        is_valid = (
            (counts.occurrences > 0)
            & (lower_ngrams.get_indexer(counts.context) >= 0)
            & (lower_ngrams.get_indexer(counts.backoff) >= 0)
        )
        counts = NgramCounts(*(column[is_valid] for column in counts))
        ngrams, context_idx = pd.Index(counts.gram), lower_ngrams.get_indexer(
            counts.context
        )
        log_odds = _class_log_odds(
            counts,
            lower_log_odds[context_idx]
            + lower_log_lift[lower_ngrams.get_indexer(counts.backoff)],
        )

        discounted = _split_by_log_odds(
            _continuation_counts(counts, ngrams, higher_counts) - DISCOUNT, log_odds
        )
        leftover_mass = lower_occurrences - np.bincount(
            context_idx, counts.occurrences - DISCOUNT, len(lower_ngrams)
        )
        backoff_mass = _split_by_log_odds(
            np.maximum(leftover_mass, DISCOUNT), lower_log_odds
        )
        totals = backoff_mass + [
            np.bincount(context_idx, row, len(lower_ngrams)) for row in discounted
        ]
        direct = discounted / totals[:, context_idx]
        backoff_weight = backoff_mass / totals
        levels.append(
            NgramLevel(
                ngrams, _append_default(direct, 0), _append_default(backoff_weight, 1)
            )
        )
        lower_ngrams, lower_occurrences, lower_log_odds, lower_log_lift = (
            ngrams,
            counts.occurrences,
            log_odds,
            log_odds - lower_log_odds[context_idx],
        )
    return levels


def probabilities(
    levels: Sequence[NgramLevel], pieces: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the probability of each piece given the preceding ones, under the negative and positive models."""
    probs = np.float32(1 / _UNKNOWN_VOCAB_SIZE)
    context_idx = np.zeros(len(pieces), np.int64)
    is_text_start = np.diff(row_indices, prepend=-1) != 0
    for (vocab, direct, backoff_weight), ngrams in zip(
        levels, hash_ngrams(pieces, row_indices, len(levels))
    ):
        ngram_idx = vocab.get_indexer(ngrams)
        probs = (
            direct.take(ngram_idx, axis=1)
            + backoff_weight.take(context_idx, axis=1) * probs
        )
        context_idx = np.where(is_text_start, -1, np.roll(ngram_idx, 1))
    return probs


def _continuation_counts(
    counts: NgramCounts, ngrams: pd.Index, higher_counts: NgramCounts | None
) -> np.ndarray:
    """Count the distinct pieces that precede each n-gram. The highest order uses raw counts."""
    if higher_counts is None:
        return counts.occurrences
    backoff_idx = ngrams.get_indexer(higher_counts.backoff)
    repeats = np.bincount(
        backoff_idx[backoff_idx >= 0],
        np.maximum(higher_counts.occurrences[backoff_idx >= 0] - 1, 0),
        len(ngrams),
    )
    return counts.occurrences - repeats


def _class_log_odds(counts: NgramCounts, prior_log_odds: np.ndarray) -> np.ndarray:
    """Return the log odds used to split each n-gram's count between the positive and negative classes."""
    doc_counts = np.stack([counts.negative_documents, counts.positive_documents])
    negative, positive = doc_counts + _split_by_log_odds(1, prior_log_odds)
    log_lift = np.log(positive / negative) - prior_log_odds
    expected = _split_by_log_odds(
        doc_counts.sum(axis=0),
        prior_log_odds + np.clip(log_lift, -_MIN_LOG_LIFT, _MIN_LOG_LIFT),
    )
    g_statistic = 2 * (doc_counts * np.log(np.maximum(doc_counts, 1) / expected)).sum(
        axis=0
    )
    evidence_weight = _split_by_log_odds(1, (g_statistic - _PRIOR_STRENGTH) / 2)[1]
    return prior_log_odds + evidence_weight * log_lift


def _split_by_log_odds(amount: np.ndarray | float, log_odds: np.ndarray) -> np.ndarray:
    return amount / (1 + np.exp(np.clip([log_odds, -log_odds], -30, 30)))


def _append_default(values: np.ndarray, default: float) -> np.ndarray:
    return np.pad(values, [(0, 0), (0, 1)], constant_values=default).astype(np.float32)
