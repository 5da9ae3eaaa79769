"""CSV and JSON Lines I/O for exchanging data with other tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillquant.feeds import Feed
from tillquant.session import repartition_if_underparallelized
from tillquant.sources.messages import decode_events
from tillquant.sources.storage import StoragePath

# RFC 4180 with a header row. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV part files, each with a header, or with a single CSV file.

    With ``single_file``, rows are still computed in parallel but are written by one task.
    """
    if not single_file:
        df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)
        return
    target = StoragePath(df.sparkSession, path)
    with target.parent.temporary_folder() as temp_dir:
        df.repartition(1).write.csv(str(temp_dir), mode="append", **_CSV_OPTIONS)
        (part_file,) = (name for name in temp_dir.names() if name.startswith("part-"))
        (temp_dir / part_file).move_to(target, replace=True)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV written by ``write_csv``. The header must match ``schema``; if omitted, the schema is inferred."""
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=True,
        # Empty fields parse as null with any nullValue. The default would also turn quoted empty strings into null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )


def read_jsonl(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read JSON Lines into one row per non-blank line, with the raw ``line``, ``readable`` and the feed's columns."""
    lines = repartition_if_underparallelized(spark.read.text(path)).select(
        col("value").alias("line")
    )
    return decode_events(lines.filter(col("line").rlike(r"\S")), feed, value="line")
