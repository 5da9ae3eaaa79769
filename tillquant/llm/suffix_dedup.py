"""Exact substring deduplication using distributed sparse suffix arrays.

1. Texts are split into segments around content-defined anchors (``segments``). A core that occurs only once cannot be
   part of a repeat, so counting core hashes rules out most of the corpus.
2. The remaining segments are shuffled by core. Each task sorts the suffixes at its anchors (``suffix_sort``) and finds
   repeats from their longest common prefixes.
3. A core shared by too many segments, as in boilerplate, is a hot key and is not sorted in a single task. Its segments
   are repeatedly split into subsegments with longer cores, until the groups are small enough or the cores are full
   windows that can simply be counted.

Hashes are only used to group candidates. Every removed byte is verified against its duplicate.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    substr,
    transform,
    xxhash64,
)

from tillquant.llm.batches import (
    expand_counts,
    map_group_batches,
    lengths_to_offsets,
    find_run_starts,
    iter_text_batches,
    get_text_buffers,
)
from tillquant.llm.documents import KEY_COLUMNS, KEY_SCHEMA, document_key
from tillquant.llm.hashing import hash_spans
from tillquant.llm.segments import (
    Segments,
    core_lengths,
    split_into_segments,
    refine_segments,
    repeated_spans,
)
from tillquant.llm.spans import covered_length, span_gaps, merge_spans, span
from tillquant.operators.skew import broadcast_if_small
from tillquant.session import set_default_arrow_batch_size
from tillquant.sources.storage import new_scratch_path, scratch_scope
from tillquant.sources.tables import materialize, write_table

# Maximum number of segments with the same core that a task sorts. Each uses about 2 kB of memory during the sort.
MAX_SEGMENTS_PER_CORE = 50_000

# A row with null content is a span that is already known to repeat.
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, end int, lead int, content binary"
_SPAN = [*KEY_COLUMNS, "start", "end"]


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated substrings from ``docs`` (``doc_id``, ``text``), returning one row per input row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another position, in
    the same or any other document. All occurrences are removed. They may overlap, but never cross document boundaries.
    The output columns are ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed_spans``, and ``kept``, which is
    binary because a span can end inside a multi-byte character.

    Null text is treated as empty, and null ids are allowed. Duplicate rows count as repeats of each other. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    set_default_arrow_batch_size(docs.sparkSession)
    content = coalesce("text", lit("")).cast("binary")
    texts = docs.select("doc_id", *document_key(docs), content.alias("content"))
    with_repeats = texts.join(
        _find_repeats_by_document(texts.drop("doc_id"), min_bytes), KEY_COLUMNS, "left"
    )
    removed_spans = coalesce("runs", array())
    n_bytes = length("content")
    retained_parts = transform(
        span_gaps(removed_spans, n_bytes),
        lambda gap: substr("content", gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return with_repeats.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        covered_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed_spans"),
        concat_ws("", retained_parts).cast("binary").alias("kept"),
    )


def _find_repeats_by_document(texts: DataFrame, window: int) -> DataFrame:
    result_path = new_scratch_path(texts.sparkSession, "repeats")
    with scratch_scope(texts.sparkSession):
        with_unique_anchors = texts.join(
            _find_unique_anchors(texts, window), KEY_COLUMNS, "left"
        )
        segments = with_unique_anchors.mapInArrow(
            partial(_extract_shared_segments, window=window), _SEGMENT_SCHEMA
        )
        spans = reduce(DataFrame.union, _spans_by_core_length(segments, window))
        merged_spans = merge_spans(collect_set(span(col("start"), col("end"))))
        return write_table(
            spans.groupBy(KEY_COLUMNS).agg(merged_spans.alias("runs")), result_path
        )


def _find_unique_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each document, the positions of the anchors whose core occurs at no other anchor."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window),
        f"{KEY_SCHEMA}, position int, core bigint",
    )
    location_aggs = (F.min(name).alias(name) for name in [*KEY_COLUMNS, "position"])
    unique_anchors = (
        anchors.groupBy("core")
        .agg(count("*").alias("count"), *location_aggs)
        .filter("count = 1")
    )
    return materialize(
        unique_anchors.groupBy(KEY_COLUMNS).agg(
            collect_list("position").alias("unique")
        ),
        "unique-anchors",
    )


def _spans_by_core_length(segments: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield DataFrames of repeated spans for each core length, passing segments with hot keys on to the next level."""
    for level, core in enumerate(core_lengths(window)):
        if level:
            segments = segments.mapInArrow(
                partial(_refine_segment_batches, window=window, core=core),
                _SEGMENT_SCHEMA,
            )
        segments = materialize(segments, "segments")
        yield segments.filter("lead IS NULL").select(_SPAN)

        # Full windows are also grouped by content, so that a hot key is a true repeat rather than a hash collision.
        core_bytes = substr("content", col("lead") + 1, lit(core))
        keyed = segments.filter("lead IS NOT NULL").withColumn(
            "core", xxhash64(core_bytes)
        )
        group_keys = ["core", "content"] if core == window else ["core"]
        hot_keys = materialize(
            keyed.groupBy(group_keys)
            .count()
            .filter(col("count") > MAX_SEGMENTS_PER_CORE),
            "crowded-cores",
        )
        has_hot_keys = not hot_keys.isEmpty()
        sortable = (
            keyed.join(broadcast_if_small(hot_keys), group_keys, "left_anti")
            if has_hot_keys
            else keyed
        )
        find_repeats = partial(_find_repeats_by_suffix_sort, window=window)
        yield materialize(
            map_group_batches(
                sortable, "core", find_repeats, f"{KEY_SCHEMA}, start int, end int"
            ),
            "repeated-spans",
        )
        if not has_hot_keys:
            return
        segments = keyed.join(
            broadcast_if_small(hot_keys), group_keys, "left_semi"
        ).select(segments.columns)
    yield segments.select(_SPAN)


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, "content"):
        data, offsets = get_text_buffers(batch["content"])
        for segments in split_into_segments(data, offsets, window):
            core_hashes = hash_spans(
                data,
                segments.anchor,
                np.full(len(segments.anchor), core_lengths(window)[0]),
            )
            rows = _with_numeric_columns(
                batch.select(KEY_COLUMNS).take(segments.row),
                position=segments.anchor - offsets[segments.row],
            )
            yield rows.append_column("core", pa.array(core_hashes.view(np.int64)))


def _extract_shared_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, "content"):
        data, offsets = get_text_buffers(batch["content"])
        row_indices = expand_counts(
            batch["unique"].value_lengths().fill_null(0).to_numpy()
        )[0]
        is_unique = np.zeros(len(data), bool)
        is_unique[offsets[row_indices] + batch["unique"].flatten().to_numpy()] = True
        for segments in split_into_segments(data, offsets, window):
            yield from _deduplicate_segments(
                _build_segment_batch(
                    batch, data, segments.only(~is_unique[segments.anchor]), -offsets
                )
            )


def _refine_segment_batches(
    batches: Iterable[pa.RecordBatch], window: int, core: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, distinct = _deduplicate_segments(batch)
        yield spans
        data, offsets = get_text_buffers(distinct["content"])
        refined = refine_segments(offsets, distinct["lead"].to_numpy(), window, core)
        yield from _deduplicate_segments(
            _build_segment_batch(
                distinct, data, refined, distinct["start"].to_numpy() - offsets[:-1]
            )
        )


def _find_repeats_by_suffix_sort(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    group_sizes = np.diff(find_run_starts(batch["core"].to_numpy()), append=len(batch))
    starts, ends = repeated_spans(
        *get_text_buffers(batch["content"]),
        batch["lead"].to_numpy(),
        group_sizes,
        window,
    )
    segment_starts = batch["start"].to_numpy()
    yield _with_numeric_columns(
        batch.select(KEY_COLUMNS),
        start=segment_starts + starts,
        end=segment_starts + ends,
    ).filter(ends > starts)


def _build_segment_batch(
    source: pa.RecordBatch, data: np.ndarray, segments: Segments, shifts: np.ndarray
) -> pa.RecordBatch:
    """Convert segments to a record batch. Per source row, ``shifts`` maps ``data`` positions to document positions."""
    shift, buffer = shifts[segments.row], data.data
    # Copy the bytes: Arrow never releases a memoryview passed to it, which would leak the whole batch.
    content = [
        bytes(buffer[start:end])
        for start, end in zip(segments.start.tolist(), segments.end.tolist())
    ]
    keys = source.select(KEY_COLUMNS).take(segments.row)
    rows = _with_numeric_columns(
        keys,
        start=segments.start + shift,
        end=segments.end + shift,
        lead=segments.anchor - segments.start,
    )
    return rows.append_column("content", pa.array(content, pa.binary()))


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Pre-aggregate a batch, returning the spans of exact duplicate segments and one segment per distinct content."""
    codes = pc.dictionary_encode(segments["content"]).indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicates = segments.select(_SPAN).filter(counts[codes] > 1)

    id_keys, text_keys, starts, ends = (duplicates[name].to_numpy() for name in _SPAN)
    extends_previous = (
        (np.diff(id_keys) == 0)
        & (np.diff(text_keys) == 0)
        & (np.diff(starts) > 0)
        & (starts[1:] <= ends[:-1])
    )
    run_indices = find_run_starts(
        lengths_to_offsets(~extends_previous)[: len(duplicates)]
    )
    run_ends = np.maximum.reduceat(ends, run_indices)
    spans = _with_numeric_columns(
        duplicates.select(KEY_COLUMNS).take(run_indices),
        start=starts[run_indices],
        end=run_ends,
    )
    for name in ("lead", "content"):
        spans = spans.append_column(name, pa.nulls(len(spans), segments[name].type))
    return spans, segments.take(first_indices)


def _with_numeric_columns(
    rows: pa.RecordBatch, **columns: np.ndarray
) -> pa.RecordBatch:
    int_columns = {
        name: pa.array(values, pa.int32()) for name, values in columns.items()
    }
    return pa.record_batch(
        {**dict(zip(rows.column_names, rows.columns)), **int_columns}
    )
