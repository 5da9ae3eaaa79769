"""Build a training mix from raw documents: ``python corpus_pipeline.py --data DATA --output FOLDER``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. Each stage processes text without truncation, preserves extra columns regardless of their names, and
returns empty output for empty input. Each stage documents how it handles nulls, ties and duplicate rows.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillquant.llm.decontamination import drop_contaminated
from tillquant.llm.documents import repartition_small_scan, read_corpus_table
from tillquant.llm.jaccard_join import drop_near_duplicates
from tillquant.llm.mixing import mix_documents
from tillquant.llm.queries import train_toxicity_model
from tillquant.llm.secret_scan import redact_secrets
from tillquant.llm.toxicity import drop_toxic
from tillquant.session import build_session
from tillquant.sources.storage import StoragePath, new_scratch_path, scratch_scope
from tillquant.sources.tables import table_path, write_intermediate_table

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    All rows are kept unless the labels contain both classes. Only the text is scored, so duplicate rows get the same
    result and nulls in other columns have no effect. Null and empty texts carry no evidence of toxicity. A score equal
    to the threshold counts as toxic.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows without words are always kept.

    Exact duplicates are reduced to one row. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Only the text is checked, so duplicate rows get the same result and nulls in other columns have no effect. Null and
    empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with nulls. Overlapping secrets share one placeholder, empty text
    stays empty, and null text stays null with a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per sampled copy of each document, numbered in an ``epoch`` column that is added or overwritten.

    A null source is treated as a separate source, and a null id as a valid id. Null and blank texts are dropped. Rows
    with the same id and text tie during sampling and are selected or skipped together.
    """
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    Args:
        folder: Output directory with one table per stage, each published only once fully written. Rerunning with the
            same directory skips completed stages. Defaults to a new directory in the cluster's shared storage.
    """
    output_dir = StoragePath(spark, folder or new_scratch_path(spark, "pipeline"))
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_scope(spark), (output_dir / name).published() as staging_path:
                write_intermediate_table(
                    stage(spark, repartition_small_scan(docs), sf_dir),
                    str(staging_path),
                )
        docs = spark.read.parquet(str(output_dir / name))
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows in %s", name, docs.count(), output_dir / name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and mix documents."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's table; the same one resumes a run",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(
        SparkSession.getActiveSession() or build_session(args.master),
        args.data,
        args.output,
    )


if __name__ == "__main__":
    main()
