"""End-to-end tests for the corpus pipeline. All toxic content and PII are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starmart.llm.pieces.model import load_model
from starmart.sources.scratch import materialize
from tests.compare import values
from tests.llm.corpus import apply_random_edits, random_words, make_text_df

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_tables(data_dir, texts, toxic_ids, benchmark_text):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id in range(60)
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(19)
    toxic_ids = set(range(0, 120, 8))
    doc_words = {
        doc_id: random_words(rng, 150, 800)
        + ["stupid", "idiot", "scum"] * (doc_id in toxic_ids)
        for doc_id in range(120)
    }
    benchmark_words = random_words(rng, 30)
    doc_words |= {
        200: doc_words[1],
        201: apply_random_edits(rng, doc_words[2], 1),
        202: random_words(rng, 99) + benchmark_words[5:15],
        203: benchmark_words[:9],
    }
    texts = {doc_id: " ".join(words) for doc_id, words in doc_words.items()}
    texts |= {204: "Ask Christopher Oakmarsh at co@example.org", 205: None, 206: ""}
    data_dir = write_tables(tmp_path, texts, toxic_ids, " ".join(benchmark_words))

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {200, 201}, {202}, set()]
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert (
            set(values(docs_df, "doc_id", "text"))
            == set(values(input_df, "doc_id", "text")) - dropped_ids
        )
    output_texts = values(docs_df, "doc_id", "text")
    assert [
        doc_id for doc_id, text in output_texts.items() if text != texts[doc_id]
    ] == [204]
    assert (
        values(docs_df, "doc_id", "n_chars")[204] == len(output_texts[204])
        and "Oakmarsh" not in output_texts[204]
    )

    reference_tokenizer = SentencePieceProcessor(model_proto=load_model().serialized)
    tokens = values(corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids")
    assert tokens == {
        doc_id: reference_tokenizer.encode(text or "")
        for doc_id, text in output_texts.items()
    }


def test_all_stages_handle_nulls_duplicates_and_long_documents(spark, tmp_path):
    data_dir = write_tables(tmp_path, {}, set(), "an item")
    long_text = " ".join(random_words(random.Random(20), 100_000))
    docs_df = make_text_df(
        spark,
        [
            (None, None),
            (None, "no id"),
            (1, "twice"),
            (1, "twice"),
            (2, "TWICE"),
            (3, long_text),
        ],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert sorted((row.doc_id or 0, row.round_trip) for row in docs_df.collect()) == [
        (doc_id, True) for doc_id in (0, 0, 1, 3)
    ]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {}, set(), "an item")
        ).collect()
        == []
    )
