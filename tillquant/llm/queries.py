"""Predefined queries that take ``(spark, data_dir)`` and run each operator on a full table with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from tillquant.llm.chat import format_conversations
from tillquant.llm.decontamination import contamination_report
from tillquant.llm.documents import read_corpus_table
from tillquant.llm.html_text import extract_text
from tillquant.llm.jaccard_join import similarity_classes
from tillquant.llm.language import fit_language_model, identify_languages
from tillquant.llm.mixing import mix_report
from tillquant.llm.suffix_dedup import remove_repeats
from tillquant.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tillquant.llm.vector_search import quantize, top_inner_products
from tillquant.sources.tables import table_path


def held_out() -> Column:
    """Return whether a row is in the holdout set, the third of all ids excluded from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    docs, labels = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~held_out()))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from the benchmark, and flag contaminated documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with source weights 5, 2, 1 and at most two epochs."""
    return mix_report(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, from a model trained without the holdout set."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (col("toxicity") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, using 4-word shingles and a Jaccard threshold of 0.85."""
    return similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each conversation as token ids, with a loss mask over the assistant turns."""
    return format_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("language.code").alias("lang_pred"),
        "language.score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving block, list and table layout."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a hash of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
