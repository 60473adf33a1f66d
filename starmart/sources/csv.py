"""Raw CSV ingestion: file discovery, line numbering and schema validation.

Spark's CSV reader repairs stray quotes, accepts numbers such as `1e3`, and cannot report why a
line failed. A load must reject such lines with a reason, so they are read as text and validated with
built-in string functions.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from starmart.functions.columns import any_of, first_match, alias_columns
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import running_sum, with_ordered_windows
from starmart.sources.files import Location
from starmart.sources.schemas import SourceTable, Table
from starmart.sources.scratch import materialize
from starmart.sources.tables import table_path

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"
FILE_PATTERN = "*.{[cC][sS][vV],[cC][sS][vV].gz}"
# Metadata columns that identify a file version without opening the file.
FILE_VERSION_COLUMNS = ["file_name", "file_size", "modified_at"]

# A field is either quoted, with "" as an escaped quote, or contains no quotes; spaces may surround it.
# Possessive quantifiers prevent backtracking, so a line of any length is validated in one pass.
_FIELD_PATTERN = r' *+(?:"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each `line` into the table's typed columns, adding its `outcome` and first rejection `reason`.

    Blank lines and headers are skipped. The reasons are `quote`, `field_count`, `type`, `length`
    and, for dimensions, `missing_key`. The typed values are meaningful on accepted lines only.
    """
    line, fields = col("line"), col("_fields")
    text_columns = {name: f"_text_{name}" for name in table.columns}
    split_fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_QUOTING_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    data_types = {field.name: field.dataType for field in table.schema}
    well_formed = line.rlike(
        rf"\A{','.join(map(_pattern_for_type, data_types.values()))}\z"
    )
    parsed = (
        lines.withColumns({"_fields": split_fields, "_well_formed": well_formed})
        .withColumn("_values", when(col("_well_formed"), fields))
        .withColumns(
            {
                text_col: trim(get("_values", position))
                for position, text_col in enumerate(text_columns.values())
            }
        )
        .withColumns(
            {
                text_col: _unquote(col(text_col), data_types[name])
                for name, text_col in text_columns.items()
            }
        )
        .withColumns(
            {
                name: col(text_col).try_cast(data_types[name])
                for name, text_col in text_columns.items()
            }
        )
    )
    cast_failed = any_of(
        col(text_col).isNotNull() & col(name).isNull()
        for name, text_col in text_columns.items()
    )
    rejection_rules = [
        (fields.isNull(), "quote"),
        (size(fields) != len(text_columns), "field_count"),
        (~col("_well_formed") | cast_failed, "type"),
        (table.has_long_text(), "length"),
        (
            any_of(col(key).isNull() for key in table.key if table.is_dimension),
            "missing_key",
        ),
    ]
    is_skipped = (trim(line) == "") | (line == ",".join(table.columns))
    outcome = first_match(
        [(is_skipped, SKIPPED), (col("reason").isNotNull(), REJECTED)], ACCEPTED
    )
    validated = parsed.select(
        *lines.columns,
        *table.columns,
        when(~is_skipped, first_match(rejection_rules)).alias("reason"),
    )
    return validated.withColumn("outcome", outcome)


def _unquote(text: Column, kind: DataType) -> Column:
    """Strip a field's enclosing quotes, returning null if it is empty. Only strings can contain escaped quotes."""
    if isinstance(kind, StringType):
        unquoted = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
    else:
        unquoted = btrim(text, lit('"'))
    return (
        when(text.isin("", '""'), None)
        .when(text.startswith('"'), unquoted)
        .otherwise(text)
    )


def _pattern_for_type(kind: DataType) -> str:
    """Return the regex that a field of this type must match. A cast alone is too permissive."""
    if isinstance(kind, StringType):
        return _FIELD_PATTERN
    if isinstance(kind, DateType):
        value_pattern = r"(?!0000)\d{4}-\d\d-\d\d"
    elif isinstance(kind, DecimalType):
        value_pattern = rf"-?\d++(?:\.\d{{1,{kind.scale}}})?"
    else:
        value_pattern = r"-?\d++"
    return rf' *+(?:{value_pattern}|"(?:{value_pattern})?")?+ *+'


def find_csv_folder(
    spark: SparkSession, source_dir: str, extract: SourceTable, alone: bool = True
) -> str | None:
    """Return the folder containing an extract's CSV files, or None if its lines are stored as a Parquet table.

    Use the subfolder named after the extract. If it is missing and the extract is read `alone`, use `source_dir`.
    """
    if Location(spark, table_path(source_dir, extract)).exists():
        return None
    subfolder = f"{source_dir}/{extract.name}"
    return (
        source_dir if alone and not Location(spark, subfolder).exists() else subfolder
    )


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a folder's CSV files as text lines, with their `FILE_VERSION_COLUMNS` and file block offset."""
    files = reader.option("pathGlobFilter", FILE_PATTERN).text(str(folder))
    return files.select(
        *_file_columns(),
        *alias_columns({"block": "_metadata.file_block_start", "line": "value"}),
    )


def list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return the `FILE_VERSION_COLUMNS` of a folder's non-empty CSV files without reading their contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (
        reader.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", FILE_PATTERN)
        .load(str(folder))
    )
    return files.select(*_file_columns()).filter(col("file_size") > 0)


def _file_columns() -> list[Column]:
    # The file name is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return alias_columns(
        dict(
            zip(
                FILE_VERSION_COLUMNS,
                [file_name, "_metadata.file_size", "_metadata.file_modification_time"],
            )
        )
    )


def number_lines(raw_lines: DataFrame, last_line_id: int = 0) -> DataFrame:
    """Add a per-file `line_number` and a consecutive `line_id` to the output of `read_text_lines`.

    IDs are ordered by file name and line number. One task reads each block's lines in order, so only
    the blocks need to be sorted.
    """
    lines = materialize(raw_lines.withColumn("position", monotonically_increasing_id()))
    block_key = ["file_name", "block"]
    blocks = lines.groupBy(*block_key).agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    blocks = blocks.withColumn(
        "last_number",
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("block")),
    )
    blocks = materialize(
        with_ordered_windows(blocks, block_key, lines_so_far=running_sum("lines"))
    )
    offset_from_end = col("last_position") - col("position")
    return skew_safe_join(lines, blocks, block_key).select(
        (last_line_id + col("lines_so_far") - offset_from_end).alias("line_id"),
        *FILE_VERSION_COLUMNS,
        (col("last_number") - offset_from_end).alias("line_number"),
        "line",
    )
