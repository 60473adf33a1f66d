"""Small synthetic corpora and brute-force reference implementations for operator tests."""

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMNS = "id key salt group groups size start end words matches score n_words spans mentions token_ids a.b".split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_text_df(spark, enumerate(texts), num_partitions)


def make_text_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    num_partitions: int = 2,
    key: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame from (ID, text) rows and add all `CONFLICTING_COLUMNS`."""
    schema = pa.schema({key: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_components(
    items: Mapping[int, Hashable], is_linked: Callable[..., bool]
) -> dict[int, tuple[int, int]]:
    """Map each ID to (minimum ID in its connected component, degree) by comparing all pairs."""
    edges = [(a, b) for a, b in combinations(items, 2) if is_linked(items[a], items[b])]
    component = {node: node for node in items}
    degree = dict.fromkeys(items, 0)
    for a, b in edges:
        degree[a] += 1
        degree[b] += 1
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return {node: (component[node], degree[node]) for node in items}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow operators."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    assert not re.search("Python|Pandas|Arrow", plan.getvalue())
