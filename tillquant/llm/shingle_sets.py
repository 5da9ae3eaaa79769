"""Shingle sets and candidate blocking for the Jaccard similarity join.

Unrelated texts are all at Jaccard distance 1 from each other and from every pivot, so the triangle inequality cannot
prune them. This module filters them out first using shingle counts, with no false negatives, so that the metric join
only processes sets that share rare shingles.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillquant.llm.batches import (
    list_array,
    find_run_starts,
    iter_text_batches,
    get_text_buffers,
)
from tillquant.llm.documents import KEY_COLUMNS, document_key
from tillquant.llm.hashing import GOLDEN_GAMMA, mix64, hash_spans, find_word_spans
from tillquant.operators.skew import broadcast_if_small
from tillquant.sources.tables import materialize

# Ratio of the probed fraction of the hash range to the largest fraction of unshared shingles a matching set can have.
_PROBE_MARGIN = Fraction(3, 2)


class JoinCandidates(NamedTuple):
    """Inputs to the metric join.

    Sets share a ``twin_key`` if they have the same size and differ only in shingles that no other set contains, such as
    pages generated from one template. Every other set is equidistant from all of them, so the group is collapsed into
    a single point for the join.

    Attributes:
        sets: ``set_id``, ``copies``, ``twin_key``, and ``twins_link``, which is true if sets with that key match each
            other.
        points: One row per ``twin_key``, with the ``set_id``, ``size`` and ``shingles`` of its first set, the total
            ``copies`` of its sets, and its sorted blocking keys in ``leaders``.
    """

    sets: DataFrame
    points: DataFrame


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words is a single shingle.
    """
    data, offsets = get_text_buffers(texts)
    starts, lengths = find_word_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    word_hashes = hash_spans(lowercased, starts, lengths)
    # Entry n holds the hashes of all (n + 1)-grams.
    ngram_hashes = [word_hashes]
    for n in range(1, width):
        ngram_hashes.append(
            mix64(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + word_hashes[n:])
        )
    for start, stop in pairwise(np.searchsorted(starts, offsets).tolist()):
        n = max(min(width, stop - start) - 1, 0)
        shingles = np.sort(ngram_hashes[n][start : stop - n].view(np.int64))
        yield shingles[find_run_starts(shingles)]


def compute_set_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's id and key with the ``size`` and 128-bit ``digest`` of its shingle set."""
    column_fns = {
        "size bigint": lambda sets: pa.array(map(len, sets), pa.int64()),
        "digest binary": _compute_digests,
    }
    return materialize(
        _map_shingle_sets(
            docs.select("doc_id", *document_key(docs), "text"), width, column_fns
        ),
        "set-profiles",
    )


def distinct_sets(
    docs: DataFrame, signatures: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct non-empty shingle set.

    Each row has the number of ``copies``, the ``first`` document by id, and a ``set_id`` assigned in that order. A set
    is ``isolated`` if so many of its probed shingles occur in no other set that it cannot reach the threshold. The
    probed shingles are computed in a separate scan, as storing them would take half as much disk as the corpus.
    """
    max_probe_hash = int(min(_PROBE_MARGIN * (1 - threshold), 1) * (2**64 - 1)) - 2**63

    def select_probe_shingles(sets: list[np.ndarray]) -> pa.Array:
        return list_array([shingles[shingles <= max_probe_hash] for shingles in sets])

    set_hash = xxhash64("digest").alias("owner")
    unshared_counts = (
        _map_shingle_sets(
            docs.select("text"),
            width,
            {
                "digest binary": _compute_digests,
                "probe array<bigint>": select_probe_shingles,
            },
        )
        .select(set_hash, "probe")
        .select("owner", explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter("owner = other")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    first_doc = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", *KEY_COLUMNS))
    sets = (
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), first_doc.alias("first"))
    )
    is_isolated = col("size") - zeroifnull("private") < _min_overlap(threshold)
    # These ids are nondeterministic, so they are materialized before anything reads them.
    set_id = monotonically_increasing_id().alias("set_id")
    with_counts = (
        sets.select("*", set_hash)
        .join(unshared_counts, "owner", "left")
        .orderBy("first")
    )
    return materialize(
        with_counts.select(set_id, *sets.columns, is_isolated.alias("isolated")),
        "distinct-sets",
    )


def find_join_candidates(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> JoinCandidates:
    """Return the sets that may have a match, and the points that represent them in the join."""
    shingled_sets = materialize(
        _with_shingles(docs, sets.filter("NOT isolated"), width), "set-shingles"
    )
    candidates = materialize(
        _with_prefix_shingles(shingled_sets, threshold), "set-leaders"
    )
    grouped = candidates.groupBy("twin_key", "leaders")
    representatives = grouped.agg(
        F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")
    )
    return JoinCandidates(
        candidates,
        materialize(
            shingled_sets.drop("copies").join(representatives, "set_id"), "points"
        ),
    )


def _with_prefix_shingles(shingled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute blocking keys (``leaders``) by prefix filtering, and drop the sets that have none.

    Any two matching sets share a key: with shingles ordered rarest first, both sets have at least their minimum overlap
    remaining from their first common shingle onwards. A shingle's key is the lowest ``set_id`` that contains it.
    """
    set_columns = ["set_id", "size", "copies"]
    postings = shingled_sets.select(*set_columns, explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("leader")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("holders"), desc("leader"))
    )
    blocking_keys = sort_array(
        collect_set(when(col("onwards") >= _min_overlap(threshold), col("leader")))
    )
    intersection_size = F.sum("count")
    union_size = 2 * col("size") - F.sum("count")
    return (
        postings.join(
            materialize(shingle_stats.filter("holders > 1"), "shared-shingles"),
            "shingle",
        )
        .groupBy(*set_columns, "holders", "leader")
        .agg(count("*").alias("count"), bit_xor("shingle").alias("hash"))
        .withColumn("onwards", suffix_size)
        .groupBy(set_columns)
        .agg(
            blocking_keys.alias("leaders"),
            struct(
                "size", F.min("leader").alias("leader"), bit_xor("hash").alias("hash")
            ).alias("twin_key"),
            (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            ).alias("twins_link"),
        )
        .filter(size("leaders") > 0)
    )


def _with_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    set_keys = broadcast_if_small(
        sets.select(
            "set_id", "size", "copies", *(f"first.{name}" for name in KEY_COLUMNS)
        )
    )
    texts = (
        docs.select(*document_key(docs), "text")
        .join(set_keys, KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
        .dropDuplicates(["set_id"])
    )
    return _map_shingle_sets(texts, width, {"shingles array<bigint>": list_array})


def _map_shingle_sets(
    df: DataFrame,
    width: int,
    column_fns: Mapping[str, Callable[[list[np.ndarray]], pa.Array]],
) -> DataFrame:
    """Replace ``text`` with columns derived from its shingle set. ``column_fns`` maps column DDL to a batch function."""
    passthrough_types = dict(df.drop("text").dtypes)

    def compute_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = list(hash_shingle_sets(batch["text"], width))
            derived_columns = {
                ddl.split()[0]: fn(sets) for ddl, fn in column_fns.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_types} | derived_columns
            )

    return df.mapInArrow(
        compute_columns,
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in passthrough_types.items()),
                *column_fns,
            ]
        ),
    )


def _compute_digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return ceil(col("size") * threshold.numerator / threshold.denominator)
