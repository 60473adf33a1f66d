"""Tests for replica fixity audits, using synthetic archives with deliberate corruption."""

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

from pyspark.sql.functions import col, explode, lit

from starmart.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_leaves,
    read_record_digests,
    record_digests,
)

RECORD_SCHEMA = "file string, offset long, record binary"


def compute_digests(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["hash", "length", "digest", "replica"], lit("extra")
    )
    return record_digests(
        spark.createDataFrame(rows, RECORD_SCHEMA).withColumns(conflicting_columns)
    )


def make_warc_record(record_id, body):
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{record_id}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def test_audit_findings_match_brute_force(crowded):
    rng = random.Random(17)
    locations = [
        (f"{rng.randrange(5)}.warc", rng.randrange(2 ** rng.choice([12, 20, 36])))
        for _ in range(400)
    ]
    replicas = {
        name: {location: repr(location).encode() for location in locations}
        for name in "abc"
    }
    for location in rng.choices(locations[:40] + [("new.warc", 0)], k=70):
        replicas[rng.choice("abc")][location] = rng.choice(
            [None, rng.randbytes(3), b"\0" * 500_000]
        )

    expected = set()
    for location in set().union(*replicas.values()):
        record_by_replica = {
            name: records.get(location) for name, records in replicas.items()
        }
        [(majority_record, votes)] = Counter(record_by_replica.values()).most_common(1)
        for name, record in record_by_replica.items():
            if votes == 1 or record != majority_record:
                kind = (
                    "missing"
                    if record is None
                    else "unexpected" if majority_record is None else "altered"
                )
                expected.add(
                    (
                        *location,
                        name,
                        "disputed" if votes == 1 else kind,
                        record and len(record),
                    )
                )

    rows_by_replica = {
        name: [(*location, data) for location, data in records.items() if data]
        for name, records in replicas.items()
    }
    findings_df = audit_replicas(
        {name: compute_digests(crowded, rows) for name, rows in rows_by_replica.items()}
    )
    assert sorted(row[:5] for row in findings_df.collect()) == sorted(expected)
    assert {row[3] for row in expected} == {
        "altered",
        "missing",
        "unexpected",
        "disputed",
    }


def test_locates_bit_flip_and_truncation_in_files(spark, tmp_path):
    rng = random.Random(18)
    records = [
        make_warc_record(record_id, rng.randbytes(rng.randrange(3000)))
        for record_id in range(120)
    ]
    offsets = [0, *accumulate(map(len, records))]
    archive = b"".join(records)
    corrupted = bytearray(archive)
    corrupted[offsets[78] - 6] ^= 1
    for name, data in {
        "a": archive,
        "b": corrupted,
        "c": archive[: offsets[119]],
    }.items():
        (tmp_path / name / "crawl 1").mkdir(parents=True)
        (tmp_path / name / "crawl 1" / "x+y.warc").write_bytes(data)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    replicas = {
        name: read_record_digests(session, str(tmp_path / name)) for name in "abc"
    }

    actual_digests = sorted(row[1:4] for row in replicas["a"].collect())
    assert actual_digests == [
        (offset, len(record), sha256(record).hexdigest())
        for offset, record in zip(offsets, records)
    ]
    assert sorted(audit_replicas(replicas).collect()) == [
        (
            "crawl 1/x+y.warc",
            offsets[77],
            "b",
            "altered",
            len(records[77]),
            "<urn:77>",
            ["a", "c"],
        ),
        (
            "crawl 1/x+y.warc",
            offsets[119],
            "c",
            "missing",
            None,
            "<urn:119>",
            ["a", "b"],
        ),
    ]


def test_skips_subtrees_with_matching_hashes(spark):
    digests_df = compute_digests(spark, [("f", 0, b"x"), ("f", 9, b"y")]).withColumn(
        "replica", explode(lit(["a", "b"]))
    )
    leaves_df, *upper_levels = build_merkle_trees(digests_df)
    assert find_mismatched_leaves(
        [leaves_df.withColumn("hash", col("replica").cast("binary")), *upper_levels], 2
    ).isEmpty()


def test_handles_nulls_duplicates_and_empty_replicas(spark):
    valid_df = compute_digests(spark, [("f", 0, b"")])
    empty_df = compute_digests(spark, [])
    edge_case_df = compute_digests(
        spark, [("f", 0, None), ("f", 0, None), (None, 5, b"x"), ("f", None, b"x")]
    )
    findings_df = audit_replicas({"a": valid_df, "b": edge_case_df, "c": empty_df})
    assert findings_df.collect() == [("f", 0, "c", "missing", None, None, ["a", "b"])]
    assert audit_replicas({"a": empty_df, "b": empty_df}).collect() == []
