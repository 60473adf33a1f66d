"""Integration tests that run the corpus jobs on the sample tables."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from starmart.cli import main
from starmart.llm import jobs
from starmart.llm.pieces.model import load_model
from tests.compare import assert_matches_reference, values

JOBS_WITH_SQL = [
    jobs.benchmark_contamination,
    jobs.near_duplicate_documents,
    jobs.repeated_passages,
]


@pytest.fixture(scope="module")
def data_dir(supplied):
    return str(supplied / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_reference(job(spark, data_dir), data_dir, job.__name__)


def test_license_report_is_superset_of_named_licenses(spark, data_dir, texts):
    report_df = jobs.license_report(spark, data_dir)
    assert_matches_reference(
        report_df.drop("labels", "score"), data_dir, "named_licenses"
    )
    for row in report_df.collect():
        labels = set(row.labels.split(",")) - {""}
        assert labels >= set(row.base_labels.split(",")) - {""}
        assert 0.9 <= row.score <= 1 if labels else row.score == 0
        assert "proprietary" in labels or "All rights reserved" not in texts[row.doc_id]


def test_predicts_toxicity_for_held_out_documents(spark, supplied):
    data_dir = str(supplied / "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(jobs.read_corpus(spark, data_dir, "labels"), "doc_id")
    outcomes = [(row.toxic, row.predicted) for row in labeled_df.collect()]
    assert outcomes.count((1, 1)) > 9 * max(
        outcomes.count((0, 1)), outcomes.count((1, 0))
    )


def test_cli_saves_tokens_matching_sentencepiece(spark, data_dir, texts, out_dir):
    main(["tokenized_documents", data_dir, "--save", out_dir], jobs.JOBS)
    reference_tokenizer = SentencePieceProcessor(model_proto=load_model().serialized)
    expected = {
        doc_id: (reference_tokenizer.encode(text), True)
        for doc_id, text in texts.items()
    }
    assert (
        values(spark.read.parquet(out_dir), "doc_id", "token_ids", "round_trip")
        == expected
    )


def test_pseudonymizes_all_email_addresses_in_sample(spark, data_dir, texts):
    pseudonymized = values(
        jobs.pseudonymized_documents(spark, data_dir), "doc_id", "text"
    )
    assert pseudonymized.keys() == texts.keys() and any(
        "example.com" in text for text in texts.values()
    )
    for doc_id, text in texts.items():
        assert "example.com" not in pseudonymized[doc_id]
        assert pseudonymized[doc_id] == text or any(map(str.isdigit, text))
