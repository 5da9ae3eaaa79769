"""Mix sources to target weights by weighted sampling without replacement, using only DataFrame operations.

Each source fills its target with full epochs first. For the remainder, each document gets an exponential sampling key
scaled by its quality (Efraimidis and Spirakis, 2006), and documents are selected in key order until their cumulative
word count reaches the remainder. This yields one cutoff key per source, so applying the mix does not shuffle the texts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillquant.functions.draws import uniform
from tillquant.operators.running import running_sum, with_running_aggregates
from tillquant.operators.skew import broadcast_if_small, join_null_safe
from tillquant.sources.tables import materialize

MIN_QUALITY, MAX_QUALITY = 1e-6, 1e6

# Keys are sorted in equal-width blocks on a log scale. With this many blocks per doubling, a block holds at most
# 0.1% of its source, regardless of the quality distribution.
_BLOCKS_PER_DOUBLING = 256


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality(docs: DataFrame) -> Column:
    """Return a sampling weight that is near 1 for prose and drops quickly with the fraction of digits and symbols."""
    non_letter_count = regexp_count(docs["text"], lit(r"[^\p{L}\p{M}\s]"))
    return F.pow(1 - try_divide(non_letter_count, length(docs["text"])), 4)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Mapping of source name to weight, where unlisted sources get 0. Alternatively, a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        budget: Word count of the mix as a multiple of the corpus word count.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        quality: Returns each document's sampling weight. Null, NaN and values below ``MIN_QUALITY`` are set to that.
        seed: Seed for the random draws, which otherwise depend only on a document's id and text.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    quality: Callable[[DataFrame], Column] = prose_quality
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight, budget or number of epochs may be negative"
            )


def mix_report(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per row of ``docs`` (``doc_id``, ``text``, ``source``) with its contribution to the mix.

    The output columns are ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the number of
    words ``taken``, ``source`` and the number of ``copies``. Documents are never truncated, so a source can miss its
    target by up to half a document.

    A null source is treated as a separate source, and null ids are allowed. Null and blank texts have size 0 and no
    copies. Rows with the same id and text all count towards the sizes; they share a sampling key, so they are selected
    or skipped together. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = materialize(
        _with_size_and_sampling_key(docs, config, docs["doc_id"]), "mix-draws"
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(keyed_docs, _build_source_plan(keyed_docs, config)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated by its number of ``copies`` in ``mix_report``.

    Copies are numbered from 1 in ``epoch``, which replaces any existing column of that name.
    """
    plan = _build_source_plan(
        materialize(_with_size_and_sampling_key(docs, config), "mix-draws"), config
    )
    docs_with_copies = _with_copy_counts(
        _with_size_and_sampling_key(docs, config, struct("*").alias("document")), plan
    )
    epochs = explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    exploded = docs_with_copies.select("document", epochs.alias("epoch"))
    return exploded.select(
        col("document").withField("epoch", col("epoch")).alias("copy")
    ).select("copy.*")


def _with_size_and_sampling_key(
    docs: DataFrame, config: MixConfig, *passthrough_columns: Column
) -> DataFrame:
    quality = nanvl(config.quality(docs).cast("double"), lit(MIN_QUALITY))
    weight = least(greatest(quality, lit(MIN_QUALITY)), lit(MAX_QUALITY))
    key = -log1p(-uniform(struct("doc_id", "text"), config.seed)) / weight
    return docs.select(
        *passthrough_columns,
        "source",
        word_count(col("text")).alias("size"),
        key.alias("key")
    )


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = zeroifnull((col("key") <= col("cutoff")).cast("long"))
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return join_null_safe(keyed_docs, broadcast_if_small(plan), ["source"]).withColumn(
        "copies", copies
    )


def _build_source_plan(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full epochs, and the cutoff key for its final partial epoch."""
    targets = _compute_source_targets(keyed_docs, config)
    block = floor(log2("key") * _BLOCKS_PER_DOUBLING)
    sizes_by_key = keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    running_totals = with_running_aggregates(
        sizes_by_key, {"words": running_sum(col("size"))}, ["key"], ["source"], block
    )
    cutoffs = (
        join_null_safe(running_totals, broadcast_if_small(targets), ["source"])
        .filter("words - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return materialize(join_null_safe(targets, cutoffs, ["source"], "left"), "mix-plan")


def _compute_source_targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_source_weight(sizes, config.weights), "mix-sources")
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    target = when(
        weight > 0,
        least(cap, weight * _solve_words_per_weight(sources, cap, config.budget)),
    ).otherwise(0.0)
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _with_source_weight(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_running_aggregates(
        sizes, {"place": running_sum(lit(1))}, [asc_nulls_last("source")]
    )
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select(*sizes.columns, round_robin_weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight at which the capped allocations sum to the budget.

    Uses water-filling: each iteration redistributes the excess from the sources capped in the previous one.
    """
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (budget * total_words - capped_words) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level
