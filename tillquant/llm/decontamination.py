"""Benchmark decontamination with a prefix-filtered set similarity join, using only DataFrame operations.

Each benchmark item is split into sliding windows of words, and each window is represented as a set of word shingles
with their offsets. If a document span contains ``needed`` of a window's ``n`` shingles, it contains at least one of any
``n - needed + 1`` of them (Chaudhuri, Ganti and Kaushik, 2006). Only that many shingles, the rarest in the corpus, are
therefore joined with it. Length and position filters prune more candidates, and the rest are verified on the words.

The corpus is shingled twice: once to count shingle frequencies and once to generate candidates. Only the words around a
candidate are shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillquant.llm.documents import KEY_COLUMNS, document_key, filter_by_key
from tillquant.llm.spans import covered_length, merge_spans, span
from tillquant.sources.tables import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. The separators are enumerated because Java's regex
# engine uses a lookup table for such a list, whereas ranges cost a chain of calls for every character of the corpus.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Caps the prefilter bitmap at 2 ** 22 rows of 64 bits, regardless of benchmark size.
_BITMAP_INDEX_BITS = 22


@dataclass(frozen=True)
class ContaminationRule:
    """Parameters for matching benchmark passages and flagging a document as contaminated.

    Attributes:
        window_words: Window length in words. A shorter item forms a single window of its own length.
        shingle_words: Shingle length in words. A shorter window forms a single shingle.
        containment: Minimum fraction of a window's shingles that must occur at the same offsets in a document span of
            equal length. A value of 1 requires an exact match; lower values allow word substitutions.
        hit_share: Minimum fraction of a document's words inside matching spans for it to be flagged as contaminated.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_share: float = 0.05

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into a window, and containment must be above 0 and at most 1"
            )


def words(text: Column) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only. Null yields an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (the sorted ids of items
    with a matching window in the document) and ``hit_spans`` (the maximal runs of matched words).

    Null and empty texts have no words, so such documents are clean and such items match nothing. An item with a null id
    still produces hits but is omitted from ``item_ids``. Duplicate items count once; duplicate documents and documents
    with a null id are reported like any other. Texts are never truncated, other columns are ignored, and either input
    may be empty.
    """
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select("doc_id", *document_key(docs), n_words.alias("n_words"))
    return word_counts.join(
        _compute_overlaps(docs, benchmark, rule), KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("hit_spans", array()).alias("hit_spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` flags as contaminated, preserving all columns."""
    return filter_by_key(
        docs,
        _compute_overlaps(docs, benchmark, rule).filter("contaminated"),
        keep=False,
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row of overlap statistics per document key with at least one hit."""
    item_windows = materialize(_item_windows(benchmark, rule), "benchmark-windows")
    windows = item_windows.select(
        "window", least(size("window"), lit(rule.shingle_words)).alias("width")
    )
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        rule.shingle_words
    ]
    shingles = _document_shingles(docs, widths, rule)
    prefixes = materialize(
        _rarest_prefixes(windows.distinct(), shingles, rule), "benchmark-prefixes"
    )

    # Both sides of these joins are plain shuffles, so Spark can split partitions skewed by a very common passage.
    hits = _verify_candidates(
        _prefilter_by_bitmap(shingles, prefixes).join(prefixes, "shingle")
    ).join(item_windows, "window")
    hits_by_doc = hits.groupBy(*KEY_COLUMNS, "n_words").agg(
        merge_spans(
            collect_set(span(col("start"), col("start") + size("window")))
        ).alias("hit_spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    overlaps = hits_by_doc.withColumn("n_hit", covered_length(col("hit_spans")))
    is_contaminated = col("n_hit") >= _ceil_fraction(col("n_words"), rule.hit_share)
    return overlaps.withColumn("contaminated", is_contaminated).drop("n_words")


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    items = benchmark.select("item_id", words(col("text")).alias("words"))
    starts = items.withColumn(
        "start", _explode_window_starts("words", rule.window_words)
    )
    windows = starts.select(
        "item_id", F.slice("words", col("start") + 1, rule.window_words).alias("window")
    )
    return windows.filter(size("window") > 0).distinct()


def _document_shingles(
    docs: DataFrame, widths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Return each shingle with its position and ``context``: the words, from ``origin`` on, that a window can cover."""
    position = col("position")
    context_start = greatest(position - (rule.window_words - 1), lit(0))
    return (
        docs.select(*document_key(docs), words(col("text")).alias("words"))
        .withColumn("width", explode(lit(list(widths))))
        .withColumn("position", _explode_window_starts("words", col("width")))
        .select(
            *KEY_COLUMNS,
            size("words").alias("n_words"),
            position,
            xxhash64(F.slice("words", position + 1, "width")).alias("shingle"),
            context_start.alias("origin"),
            F.slice("words", context_start + 1, 2 * rule.window_words - 1).alias(
                "context"
            ),
        )
    )


def _rarest_prefixes(
    windows: DataFrame, corpus_shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's prefix: just enough of its rarest shingles that every match must contain one."""
    shingles = windows.withColumn(
        "offset", _explode_window_starts("window", col("width"))
    )
    shingles = shingles.withColumn(
        "shingle", xxhash64(F.slice("window", col("offset") + 1, "width"))
    )
    # Count benchmark occurrences too; otherwise a template phrase would become the prefix of thousands of windows.
    occurrences = _prefilter_by_bitmap(
        corpus_shingles.select("shingle"), shingles
    ).unionByName(shingles.select("shingle"))
    n_shingles = size("window") - col("width") + 1
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy("count", "shingle", "offset")
    )
    return (
        shingles.join(
            materialize(occurrences.groupBy("shingle").count(), "shingle-counts"),
            "shingle",
        )
        .withColumns(
            {
                "needed": _ceil_fraction(n_shingles, rule.containment),
                "rarity": rarity_rank,
            }
        )
        .filter(col("rarity") <= n_shingles - col("needed") + 1)
        .select("shingle", "offset", "window", "width", "needed")
    )


def _prefilter_by_bitmap(df: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Drop nearly all rows whose shingle is not a target, using a bounded broadcast bitmap to avoid shuffling ``df``."""
    slot = shiftrightunsigned("shingle", 64 - _BITMAP_INDEX_BITS)
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = target_shingles.groupBy(slot.alias("slot")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = df.withColumn("slot", slot).join(broadcast(bitmap), "slot")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop("slot", "bits")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window, aligned at ``start``, fits in the document and meets the containment threshold."""
    start, length = col("start"), size("window")
    doc_words = F.slice("context", start - col("origin") + 1, length)

    def shingle_matches_at(offset: Column) -> Column:
        return F.slice(doc_words, offset, "width") == F.slice("window", offset, "width")

    n_matching = size(
        F.filter(sequence(lit(1), length - col("width") + 1), shingle_matches_at)
    )
    within_bounds = (length <= col("n_words")) & start.between(
        0, col("n_words") - length
    )
    is_match = when(
        within_bounds, (doc_words == col("window")) | (n_matching >= col("needed"))
    )
    return candidates.withColumn("start", col("position") - col("offset")).filter(
        is_match
    )


def _explode_window_starts(array_col: str, length: Column | int) -> Column:
    """Explode the 0-based start indices of all windows of ``length`` elements. A shorter array yields only 0."""
    return explode(sequence(lit(0), greatest(size(array_col) - length, lit(0))))


def _ceil_fraction(count: Column, fraction: float) -> Column:
    rational = Fraction(fraction).limit_denominator(1_000_000)
    return ceil(count.cast("long") * rational.numerator / rational.denominator)
