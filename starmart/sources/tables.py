"""Parquet input readers. Each table is the file or folder `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from starmart.concurrency import map_concurrently
from starmart.sources.files import Location
from starmart.sources.schemas import STAR, Table


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_star(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read sales, customers and products, in that order."""
    return read_tables(spark, data_dir, *STAR)


def read_validated_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table after validating its stored schema, since a missing column would read as nulls."""
    validate_schema(spark.read.parquet(table_path(data_dir, table)), table)
    return read_table(spark, data_dir, table)


def read_validated_star(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return map_concurrently(
        spark, lambda table: read_validated_table(spark, data_dir, table), STAR
    )


def validate_schema(df: DataFrame, table: Table) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    if not Location(spark, table_path(data_dir, table)).exists():
        raise FileNotFoundError(table_path(data_dir, table))
    # The file source requires a folder or a glob; the braces make this a glob so single-file tables work too.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def tables_fingerprint(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    return fingerprint(spark, (table_path(data_dir, table) for table in tables))


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a fingerprint that changes when a file under the paths is added, removed or rewritten.

    Only file metadata is read, not the contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([str(path) for path in paths])
    )
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
