"""Format conversations as token ids with a loss mask, and audit the output by decoding it."""

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillquant.llm.chat_template import ChatCodec, ChatTemplate, Turn
from tillquant.session import set_default_arrow_batch_size

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TURNS_PER_SECTION = 1_024
CHARACTERS_PER_PART = 2**20

_VALUES_PER_BATCH = 2**20


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenise ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into training sequences.

    The output columns are ``conv_id``, ``section``, ``part``, ``input_ids``, ``loss_mask`` and the ``formatted`` text.
    A typical conversation produces one row. To bound task and row size for very long conversations, turn numbers are
    bucketed into sections of ``TURNS_PER_SECTION``, and each section is split into parts of about
    ``CHARACTERS_PER_PART``. Turns are never split or dropped.

    A null role or text is treated as empty, and a null ``conv_id`` is a valid grouping key. Turns with a null turn
    number come last, in their own section. Turns with the same number, including duplicate rows, are all kept and
    ordered by role and text. Extra columns are ignored, and empty input produces no rows.

    Args:
        vocabulary_path: Path to a ``.tiktoken`` file, which is broadcast to the executors. Defaults to
            ``VOCABULARY_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    normalised_df = turns.select(
        "conv_id",
        floor(col("turn") / TURNS_PER_SECTION).alias("section"),
        "turn",
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sorted_df = (
        normalised_df.repartition("conv_id", "section")
        .sortWithinPartitions(normalised_df.columns)
        .drop("turn")
    )
    schema = "section bigint, part int, input_ids array<int>, loss_mask array<boolean>, formatted string"
    return _map_partitions_with_codec(
        sorted_df,
        partial(_encode_conversations, limit=CHARACTERS_PER_PART),
        schema,
        template,
        vocabulary_path,
    )


def audit_conversations(
    sequences: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Decode the output of ``format_conversations`` and return one row of digests per conversation.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns. ``loss_sha256`` hashes
    the ``loss_chars`` unescaped code points selected by the loss mask. ``formatted_chars`` is the length including
    markers and escapes. Parts are decoded before the shuffle, so only their text is shuffled and then hashed
    incrementally in order.
    """
    parts = sequences.select("conv_id", "section", "part", "input_ids", "loss_mask")
    schema = "section bigint, part int, n_turns bigint, transcript string, loss_text string, formatted_chars bigint"
    decoded_df = _map_partitions_with_codec(
        parts, _decode_sequences, schema, template, vocabulary_path
    )
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    schema = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    output_schema = _schema_with_conversation_id(sorted_df, schema)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _compute_digests(_rows(batches)), output_schema
        ),
        output_schema,
    )


def _encode_conversations(
    codec: ChatCodec, rows: Iterable[tuple], limit: int
) -> Iterator[tuple]:
    for (conv_id, section), turns in groupby(rows, itemgetter(0, 1)):
        for part_index, part in enumerate(
            _split_into_parts(((role, text) for *_, role, text in turns), limit)
        ):
            ids, mask = codec.assemble(part)
            yield conv_id, section, part_index, ids, mask, codec.render(ids)


def _split_into_parts(turns: Iterable[Turn], limit: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for role, text in turns:
        if size >= limit:
            yield part
            part, size = [], 0
        part.append((role, text))
        size += len(role) + len(text) + 1
    yield part


def _decode_sequences(codec: ChatCodec, rows: Iterable[tuple]) -> Iterator[tuple]:
    for *keys, ids, mask in rows:
        turns = codec.turns(ids)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield *keys, len(turns), transcript, codec.masked_text(ids, mask), len(
            codec.render(ids)
        )


def _compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, turn_count, transcript, loss_text, char_count in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += turn_count
            loss_chars += len(loss_text)
            formatted_chars += char_count
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_partitions_with_codec(
    df: DataFrame,
    func: Callable[[ChatCodec, Iterable[tuple]], Iterable[tuple]],
    schema: str,
    template: ChatTemplate,
    vocabulary_path: str | None,
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, building the codec only for non-empty partitions."""
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to the folder with {VOCABULARY_FILE}"
        )
    set_default_arrow_batch_size(df.sparkSession)
    path = Path(vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    vocabulary = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    output_schema = _schema_with_conversation_id(df, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if first_row := next(rows, None):
            yield from _to_record_batches(
                func(ChatCodec(template, vocabulary.value), chain([first_row], rows)),
                output_schema,
            )

    return df.mapInArrow(process_partition, output_schema)


def _schema_with_conversation_id(df: DataFrame, schema: str) -> StructType:
    return StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple, converting list values to NumPy arrays."""

    def convert_scalar(value: pa.Scalar):
        return (
            value.values.to_numpy(zero_copy_only=False)
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    for batch in batches:
        yield from zip(*(map(convert_scalar, column) for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of bounded size."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, np.ndarray)))
        if size >= _VALUES_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*batch))), to_arrow_schema(schema))
            batch, size = [], 0
    if batch:
        yield pa.record_batch(list(map(list, zip(*batch))), to_arrow_schema(schema))
