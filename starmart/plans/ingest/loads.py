"""Idempotent CSV loads that are safe to interrupt at any point.

A load commits four tables atomically: the typed rows under the star schema table's name, plus
`<extract>_quarantine` (rejected lines with file, text and reason), `<extract>_audit` (counts per
file) and `<extract>_loaded` (the ids of all processed lines, used for deduplication).

A load from a folder also maintains `<extract>_files`: each file's size, modification time, line count
and checksum. A file whose size or modification time has changed is read again. If it still starts with
the previously loaded lines, only the appended lines are loaded; otherwise the load fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from starmart.functions.numbers import money_sum, coalesce_zero
from starmart.operators.frames import union_all
from starmart.operators.groups import latest_per_key
from starmart.operators.joins import skew_safe_join
from starmart.sources.csv import (
    ACCEPTED,
    FILE_VERSION_COLUMNS,
    REJECTED,
    SKIPPED,
    find_csv_folder,
    list_files,
    number_lines,
    parse_lines,
    read_text_lines,
)
from starmart.sources.schemas import (
    CUSTOMERS_CSV,
    EXTRACTS,
    PRODUCTS_CSV,
    SALES_CSV,
    SourceTable,
)
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Append, Store, Upsert, Write
from starmart.sources.tables import fingerprint, read_table, table_path

LINE_COUNTS = {f"{outcome}_lines": outcome for outcome in (SKIPPED, ACCEPTED, REJECTED)}
# Maximum number of files listed in an error message.
_MAX_REPORTED_FILES = 20


class RewrittenFiles(ValueError):
    """Raised when previously loaded lines were modified or removed in their source files."""


def audit_table_name(extract: SourceTable) -> str:
    return f"{extract.name}_audit"


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome, last line id and, for sales, accepted revenue."""
    outcome = col("outcome")
    metrics = [
        count_if(outcome == value).alias(name) for name, value in LINE_COUNTS.items()
    ]
    if "sales_amount" in parsed_df.columns:
        metrics.append(
            money_sum(when(outcome == ACCEPTED, col("sales_amount"))).alias("revenue")
        )
    return parsed_df.groupBy("file_name").agg(
        *metrics, F.max("line_id").alias("last_line_id")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    # Use explode instead of a filter: predicate pushdown would repeat the parsing for every validation check.
    reason = explode(when(col("reason").isNotNull(), array("reason")))
    return parsed_df.select("line_id", "file_name", "line", reason.alias("reason"))


def find_pending_files(
    store: Store, extract: SourceTable, folder: str, arrived: DataFrame | None = None
) -> DataFrame:
    """Return the folder's new or modified files. If `arrived` is given, new files must be listed in it."""
    files = list_files(store.spark.read, folder)
    loaded_files = (
        store.read(f"{extract.name}_files")
        if f"{extract.name}_files" in store
        else files.limit(0)
    )
    if arrived is not None:
        files = files.join(
            loaded_files.select("file_name").union(arrived.select("file_name")),
            "file_name",
            "left_semi",
        )
    return materialize(files.join(loaded_files, FILE_VERSION_COLUMNS, "left_anti"))


def load_files(
    store: Store, extract: SourceTable, folder: str, files: DataFrame
) -> list[Write]:
    """Build the writes that load new lines from `files`, as returned by `find_pending_files`.

    Files modified before the oldest of these are not opened.
    """
    (min_modified_at,) = files.agg(unix_micros(F.min("modified_at"))).first()
    raw_lines = read_text_lines(store.spark.read, folder).filter(
        unix_micros("modified_at") >= lit(min_modified_at)
    )
    files_table = f"{extract.name}_files"
    last_line_id = None
    if audit_table_name(extract) in store:
        (last_line_id,) = (
            store.read(audit_table_name(extract)).agg(F.max("last_line_id")).first()
        )
    lines = number_lines(
        raw_lines.join(files, "file_name", "left_semi"), last_line_id or 0
    )
    versions = _compute_checksums(lines, *FILE_VERSION_COLUMNS)
    if files_table in store:
        lines = _get_appended_lines(
            lines, materialize(store.matching(files_table, files, ["file_name"]))
        )
    return [
        *load_lines(store, extract, lines.select(*extract.columns)),
        Upsert(files_table, versions, ["file_name"]),
    ]


def _compute_checksums(lines: DataFrame, *group_cols: str) -> DataFrame:
    checksum = bit_xor(xxhash64("line_number", "line"))
    return lines.groupBy(*group_cols).agg(
        count("*").alias("lines"), checksum.alias("checksum")
    )


def _get_appended_lines(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the lines appended to each file, after verifying that previously loaded lines are unchanged."""
    loaded_files = loaded_files.select("file_name", "lines", "checksum")
    lines = skew_safe_join(lines, loaded_files, "file_name", "left")
    is_new = col("line_number") > coalesce_zero("lines")
    rewritten_files = loaded_files.exceptAll(
        _compute_checksums(lines.filter(~is_new), "file_name")
    )
    if names := [
        row.file_name
        for row in rewritten_files.orderBy("file_name").take(_MAX_REPORTED_FILES)
    ]:
        raise RewrittenFiles(
            f"Loaded lines have changed in {', '.join(names)}. Restore or withdraw such files."
        )
    return lines.filter(is_new)


def load_lines(store: Store, extract: SourceTable, lines: DataFrame) -> list[Write]:
    """Build the writes for lines not yet loaded. Dimensions are upserted, keeping the highest line id per key."""
    target = extract.target
    loaded_ids_table = f"{extract.name}_loaded"
    store.pin(f"{target.name}_source", "CSV extracts")
    if loaded_ids_table in store:
        new_ids = materialize(
            store.unseen(loaded_ids_table, lines.select("line_id"), ["line_id"])
        )
        lines = lines.join(new_ids, "line_id", "left_semi")
    parsed_df = parse_lines(lines, target).withColumn(
        "line", when(col("outcome") == REJECTED, col("line"))
    )
    parsed_df = materialize(parsed_df, store.spark)

    accepted_df = parsed_df.filter(col("outcome") == ACCEPTED)
    if target.is_dimension:
        updates_df = accepted_df.select(*target.columns, "line_id")
        candidates_df = updates_df.unionByName(
            store.matching(target.name, updates_df, target.key)
        )
        target_write = Upsert(
            target.name,
            latest_per_key(candidates_df, target.key, ["line_id"]),
            target.key,
        )
    else:
        target_write = Append(
            target.name, accepted_df.select("line_id", *target.columns)
        )
    return [
        target_write,
        Append(f"{extract.name}_quarantine", get_rejected_lines(parsed_df)),
        Append(loaded_ids_table, parsed_df.select("line_id"), ["line_id"]),
        Upsert(
            audit_table_name(extract),
            _build_cumulative_audit(store, extract, parsed_df),
            ["file_name"],
        ),
    ]


def _build_cumulative_audit(
    store: Store, extract: SourceTable, parsed_df: DataFrame
) -> DataFrame:
    audit_df = audit_files(parsed_df)
    if audit_table_name(extract) not in store:
        return audit_df
    sums = (
        F.sum(name).alias(name)
        for name in audit_df.columns
        if name not in ("file_name", "last_line_id")
    )
    combined_df = audit_df.unionByName(
        store.matching(audit_table_name(extract), parsed_df, ["file_name"])
    )
    return combined_df.groupBy("file_name").agg(
        *sums, F.max("last_line_id").alias("last_line_id")
    )


@scratch_scope()
def ingest(
    store: Store, source: str, extract: SourceTable, alone: bool = True
) -> DataFrame:
    """Load an extract from a table of lines or a folder of CSV files, and return the typed table.

    The load is skipped if the source files are unchanged since the last load.
    """
    spark = store.spark
    folder = find_csv_folder(spark, source, extract, alone)
    source_fingerprint = fingerprint(spark, [folder or table_path(source, extract)])
    if store.marks.get(extract.name) != source_fingerprint:
        if folder:
            writes = load_files(
                store, extract, folder, find_pending_files(store, extract, folder)
            )
        else:
            writes = load_lines(store, extract, read_table(spark, source, extract))
        store.commit(writes, {extract.name: source_fingerprint})
    return store.read(extract.target.name)


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load sales CSV extracts into a typed table of order lines and quarantine invalid lines."""
    return ingest(Store(spark, out_dir), data_dir, SALES_CSV)


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customer CSV extracts into a typed dimension and quarantine invalid lines."""
    return ingest(Store(spark, out_dir), data_dir, CUSTOMERS_CSV)


def ingest_products_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load product CSV extracts into a typed dimension and quarantine invalid lines."""
    return ingest(Store(spark, out_dir), data_dir, PRODUCTS_CSV)


def dq_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every CSV line that a load would reject, with its reason, so it can be fixed upstream."""
    rejects = (
        get_rejected_lines(_parse_extract(spark, data_dir, extract))
        for extract in EXTRACTS
    )
    return union_all(map(_with_table_name, rejects, EXTRACTS))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of all three extracts and count skipped, accepted and rejected lines per file."""
    audits = (
        _with_table_name(audit_files(_parse_extract(spark, data_dir, extract)), extract)
        for extract in EXTRACTS
    )
    return union_all(
        audit.select("table_name", "file_name", *LINE_COUNTS) for audit in audits
    )


def _parse_extract(
    spark: SparkSession, data_dir: str, extract: SourceTable
) -> DataFrame:
    folder = find_csv_folder(spark, data_dir, extract, alone=False)
    lines = (
        number_lines(read_text_lines(spark.read, folder))
        if folder
        else read_table(spark, data_dir, extract)
    )
    return parse_lines(lines, extract.target)


def _with_table_name(rows: DataFrame, extract: SourceTable) -> DataFrame:
    return rows.select(lit(extract.name).alias("table_name"), "*")
