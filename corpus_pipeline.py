"""Pipeline that converts raw documents into training tokens.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
regardless of their names. Every stage processes the full text and returns empty output for empty input.
Null or empty texts pass through all stages and produce no tokens. Rows are filtered on text alone, with one
exception: near-duplicate removal keeps one row per id, plus all rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import decontaminate
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.jobs import read_corpus, get_surrogate_secret, read_training_labels
from starmart.llm.pieces.coding import encode
from starmart.llm.pieces.model import load_model
from starmart.llm.privacy.surrogates import pseudonymize
from starmart.llm.toxicity.scoring import drop_toxic, train_toxicity_model
from starmart.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the documents and drop those classified as toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"), min_words=10)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values."""
    return pseudonymize(docs, get_surrogate_secret(spark), counted=False)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that the tokens decode to the original text."""
    return encode(docs, load_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", with_surrogates),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
