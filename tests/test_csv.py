"""Tests for CSV ingestion. The input lines are synthetic, and most are deliberately malformed."""

import gzip
import os
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from starmart.plans.ingest.loads import (
    RewrittenFiles,
    csv_ingest,
    dq_csv_rejects,
    ingest_customers_csv,
    ingest_sales_csv,
)
from starmart.plans.publishing.wide_tables import csv_to_wide_tables
from starmart.sources.csv import parse_lines
from starmart.sources.schemas import EXTRACTS, SALES
from starmart.sources.store import Store
from starmart.streaming.ingest import stream_csv_ingest
from tests.compare import assert_matches_reference, run_reference_sql, values
from tests.odd_shop import make_edge_case_tables
from tests.shop import make_csv_lines

HEADER = ",".join(SALES.columns)


def make_sales_line(**overrides: str) -> str:
    defaults = dict(
        zip(
            SALES.columns,
            [
                "SO1",
                "1",
                "2",
                "2025-01-10",
                "2025-01-12",
                "2025-01-22",
                "25",
                "1",
                "25",
            ],
        )
    )
    return ",".join({**defaults, **overrides}.values())


def parse(spark, lines, *columns):
    return values(
        parse_lines(spark.createDataFrame(zip(lines), "line string"), SALES),
        "line",
        *columns,
    )


def write_files(directory: Path, lines: list[dict]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    text_by_file = defaultdict(str)
    for line in lines:
        text_by_file[line["file_name"]] += line["line"] + "\r\n"
    for name, text in text_by_file.items():
        (directory / name).write_bytes(text.encode())


def test_malformed_lines_get_expected_reject_reason(spark):
    expected_reasons = {
        make_sales_line(order_number='"SO1'): "quote",
        make_sales_line(order_number='S"O'): "quote",
        make_sales_line(order_number='"SO"1', price="1,2"): "quote",
        make_sales_line(price="25,"): "field_count",
        "SO1,1": "field_count",
        make_sales_line(quantity="2147483648"): "type",
        make_sales_line(quantity="+1"): "type",
        make_sales_line(quantity="1.0"): "type",
        make_sales_line(quantity="٣"): "type",
        make_sales_line(quantity="\t1"): "type",
        make_sales_line(quantity='" 1"'): "type",
        make_sales_line(product_key="9223372036854775808"): "type",
        make_sales_line(price="1e3"): "type",
        make_sales_line(price="1e-999999999"): "type",
        make_sales_line(price="1.005"): "type",
        make_sales_line(price="1" + "0" * 16): "type",
        make_sales_line(order_date="2025-02-29"): "type",
        make_sales_line(order_date="2025-1-5", order_number="x" * 21): "type",
        make_sales_line(order_number="x" * 21): "length",
        make_sales_line(order_number='"' + 'x""' * 50_000 + '"'): "length",
    }
    assert parse(spark, expected_reasons, "reason") == expected_reasons


def test_accepted_lines_are_unquoted_and_typed(spark):
    expected = {
        make_sales_line(order_number=' "a,""b"" " ', price=" -0.5 "): (
            'a,"b" ',
            Decimal("-0.5"),
            date(2025, 1, 10),
        ),
        make_sales_line(order_number='""', price="007", order_date='"2024-02-29"'): (
            None,
            7,
            date(2024, 2, 29),
        ),
        make_sales_line(order_number="\U0001f6f6" * 20, price="", order_date=" "): (
            "\U0001f6f6" * 20,
            None,
            None,
        ),
    }
    actual = parse(spark, expected, "outcome", "order_number", "price", "order_date")
    assert actual == {line: ("accepted", *fields) for line, fields in expected.items()}


def test_headers_and_blank_lines_are_skipped(spark):
    assert set(parse(spark, [HEADER, "", "   "], "outcome").values()) == {"skipped"}


def test_each_file_is_ingested_once(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    write_files(
        landing_dir,
        make_csv_lines(
            [HEADER, make_sales_line(), make_sales_line(), "broken", ""], "day 1+.csv"
        ),
    )
    assert ingest_sales_csv(spark, str(landing_dir), out_dir).count() == 2
    assert ingest_sales_csv(spark, str(landing_dir), out_dir).count() == 2
    (landing_dir / "day 2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_sales_line(order_number='SO2')}\n".encode())
    )
    loaded_df = ingest_sales_csv(spark, str(landing_dir), out_dir)
    assert values(loaded_df, "line_id", "order_number") == {
        2: "SO1",
        3: "SO1",
        7: "SO2",
    }
    assert Store(spark, out_dir).read("sales_csv_quarantine").collect() == [
        (4, "day 1+.csv", "broken", "field_count")
    ]


def test_ingested_files_are_not_reread(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(name, content, mtime):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (mtime, mtime))
        return ingest_sales_csv(spark, str(landing_dir), out_dir).count()

    line = make_sales_line().encode()
    assert write_and_ingest("first.csv.gz", gzip.compress(line), mtime=1000) == 1
    assert (
        write_and_ingest("first.csv.gz", b"?" * len(gzip.compress(line)), mtime=1000)
        == 1
    )
    assert write_and_ingest("second.csv", line, mtime=3000) == 2
    assert write_and_ingest("backdated.csv", line, mtime=2000) == 3


@pytest.mark.parametrize("job", [ingest_sales_csv, stream_csv_ingest])
def test_ingests_appended_lines_and_rejects_rewritten_files(
    spark, tmp_path, out_dir, job
):
    landing_dir = tmp_path / "landing"

    def write_and_ingest(*orders):
        write_files(
            landing_dir,
            make_csv_lines(
                [make_sales_line(order_number=order) for order in orders], "DAY.CSV"
            ),
        )
        job(spark, str(landing_dir), out_dir)
        return [
            row.order_number
            for row in Store(spark, out_dir)
            .read("fact_sales")
            .orderBy("line_id")
            .collect()
        ]

    assert write_and_ingest("A") == ["A"]
    assert write_and_ingest("A", "B", "A") == ["A", "B", "A"]
    with pytest.raises(RewrittenFiles, match="DAY.CSV"):
        write_and_ingest("A", "A", "B", "C")
    assert write_and_ingest("A", "B", "A") == ["A", "B", "A"]


@pytest.mark.parametrize("report", [csv_ingest, dq_csv_rejects])
def test_reports_match_for_csv_files_and_raw_line_tables(
    spark, odd_dir, tmp_path, report
):
    for extract in EXTRACTS:
        write_files(tmp_path / extract.name, make_edge_case_tables()[extract.name])
    assert_matches_reference(report(spark, str(tmp_path)), odd_dir, report.__name__)


def test_empty_directory_returns_empty_table(spark, tmp_path):
    assert ingest_sales_csv(spark, str(tmp_path)).isEmpty()


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    write_files(
        tmp_path,
        make_csv_lines(
            make_sales_line(quantity=str(line_id)) for line_id in range(1, 201)
        ),
    )
    actual = values(ingest_sales_csv(session, str(tmp_path)), "line_id", "quantity")
    assert actual == {line_id: line_id for line_id in range(1, 201)}


def test_dimension_upsert_keeps_highest_line_id_regardless_of_load_order(
    spark, shop, out_dir
):
    def write_and_ingest(first_id, *lines):
        data_dir = shop.add(customers_csv=make_csv_lines(lines, first_id=first_id))
        return values(
            ingest_customers_csv(spark, data_dir, out_dir), "customer_key", "first_name"
        )

    assert write_and_ingest(10, "1,,,Ann,,,,,,", "1,,,Anna,,,,,,", "2,,,Bo,,,,,,") == {
        1: "Anna",
        2: "Bo",
    }
    assert write_and_ingest(1, "1,,,Old,,,,,,", ",,,Keyless,,,,,,") == {
        1: "Anna",
        2: "Bo",
    }
    assert write_and_ingest(20, "2,,,Bob,,,,,,", "1,,,Rejected,,,,,never,") == {
        1: "Anna",
        2: "Bob",
    }
    quarantine_df = Store(spark, out_dir).read("customers_csv_quarantine")
    assert values(quarantine_df, "line_id", "reason") == {2: "missing_key", 21: "type"}


def test_csv_to_wide_tables_resumes_after_failure(
    spark, odd_dir, tmp_path, out_dir, faults
):
    tables = make_edge_case_tables()
    source_dir = tmp_path / "extracts"
    for extract in EXTRACTS:
        write_files(source_dir / extract.name, tables[extract.name])
    with faults.stop(out_dir, at_commit=3):
        csv_to_wide_tables(spark, str(source_dir), out_dir)
    partial_store = Store(spark, out_dir)

    assert_matches_reference(
        csv_to_wide_tables(spark, str(source_dir), out_dir),
        odd_dir,
        "csv_to_wide_tables",
    )
    store = Store(spark, out_dir)
    assert store.fingerprint(partial_store.tables) == partial_store.fingerprint(
        partial_store.tables
    )
    for extract in EXTRACTS:
        assert_matches_reference(
            store.read(extract.target.name), odd_dir, f"ingest_{extract.name}"
        )
    quarantined_count = sum(
        store.read(f"{extract.name}_quarantine").count() for extract in EXTRACTS
    )
    assert quarantined_count == run_reference_sql(odd_dir, "dq_csv_rejects").num_rows


def test_streaming_ingest_is_exactly_once(spark, odd_dir, tmp_path, out_dir, faults):
    landing_dir = tmp_path / "landing"
    write_files(landing_dir, make_edge_case_tables()["sales_csv"])
    with faults.stop(out_dir, at_commit=1, takes_effect=True):
        stream_csv_ingest(spark, str(landing_dir), out_dir, files_per_batch=1)
    assert_matches_reference(
        stream_csv_ingest(spark, str(landing_dir), out_dir),
        odd_dir,
        "stream_csv_ingest",
    )
    actual = values(Store(spark, out_dir).read("fact_sales"), "line_id", "order_number")
    assert len(actual) == run_reference_sql(odd_dir, "ingest_sales_csv").num_rows
