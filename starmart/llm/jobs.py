"""Jobs that run the operators on a directory of corpus tables with production parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    greatest,
    sha2,
    size,
    sort_array,
)

from starmart.llm.decontamination import find_overlaps
from starmart.llm.embeddings import cluster_near_duplicate_vectors
from starmart.llm.jaccard import cluster_by_jaccard
from starmart.llm.licenses.scan import scan_licenses
from starmart.llm.pieces.coding import encode
from starmart.llm.pieces.model import load_model
from starmart.llm.privacy.surrogates import pseudonymize
from starmart.llm.substrings import remove_duplicate_passages
from starmart.llm.toxicity.scoring import (
    REJECTION_THRESHOLD,
    is_held_out,
    score_toxicity,
    train_toxicity_model,
)

SECRET_CONF = "spark.starmart.surrogates.secret"
_DEFAULT_PUBLIC_SECRET = "starmart"

logger = logging.getLogger(__name__)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read `SECRET_CONF` from the session, falling back to a public default that is only safe for testing."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can test a guess against the surrogates.",
            SECRET_CONF,
        )
    return secret or _DEFAULT_PUBLIC_SECRET


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license name matches (the baseline) and license template matches.

    `score` is 1 for an exact name match, otherwise the highest containment of a matching template, or 0 if none.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "blocks.label")).alias("labels"),
        greatest(
            (size("phrases") > 0).cast("double"), array_max("blocks.containment")
        ).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out third of the labels."""
    documents = read_corpus(spark, data_dir, "documents")
    scores = score_toxicity(
        documents,
        train_toxicity_model(documents, read_training_labels(spark, data_dir)),
    )
    predicted = (col("score") >= REJECTION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode(read_corpus(spark, data_dir, "documents"), load_model(model_path))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by surrogate values."""
    return pseudonymize(
        read_corpus(spark, data_dir, "documents"), get_surrogate_secret(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    overlaps = find_overlaps(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
        10,
    )
    item_ids = sort_array(
        array_compact(array_distinct(col("matches.item_id").cast("array<string>")))
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_corpus(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at cosine similarity >= 0.98."""
    return cluster_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of at least 35 words, and hash the remaining text."""
    cleaned = remove_duplicate_passages(
        read_corpus(spark, data_dir, "documents"), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


JOBS = {
    job.__name__: job
    for job in (
        license_report,
        toxicity_scores,
        tokenized_documents,
        pseudonymized_documents,
        benchmark_contamination,
        near_duplicate_documents,
        near_duplicate_embeddings,
        repeated_passages,
    )
}
