"""Helpers for building small synthetic corpora and comparing results as lists of rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import to_records
from tillquant.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bits content copies count digest document end first id_hash key n_words position root score set_id shingle size "
    "slot start text_hash token toxic weight window words"
).split()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` of its words replaced by random words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def table(spark, rows: list, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    struct = StructType.fromDDL(schema)
    names = struct.fieldNames()
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(names, row)) for row in rows], to_arrow_schema(struct)
        )
    )
    return df.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in names}
    )


def read_input_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows_equal(actual: DataFrame, expected: list[dict]) -> None:
    assert sorted(to_records(actual), key=repr) == sorted(expected, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
