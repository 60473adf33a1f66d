import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm.pieces.coding import Decoder, Encoder, decode, encode
from starmart.llm.pieces.model import load_model, parse_model
from starmart.llm.pieces.viterbi import Segmenter
from tests.compare import values
from tests.llm.corpus import make_documents, make_text_df

TEXTS = [
    "",
    " ",
    "Hello,  wor\tld!\n12 ﬁ",
    " " * 41 + "x",
    "a" * 300_001,
    "<s>東京 🦜</s>",
    "naïve\x00façade " * 9000,
]


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(scores, model_type=1):
    """Build a serialized model with the given pieces, identity normalization and no byte fallback."""
    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    serialized_pieces = (
        encode_proto_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    )
    return b"".join(
        encode_proto_field(1, piece) for piece in serialized_pieces
    ) + encode_proto_field(2, bytes([0x18, model_type]))


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model)


def test_encoded_documents_match_sentencepiece_and_round_trip(spark, model, library):
    encoded_df = encode(make_documents(spark, TEXTS), model)
    expected = {
        doc_id: (ids, len(ids), True)
        for doc_id, ids in enumerate(library.encode(TEXTS))
    }
    assert (
        values(encoded_df, "doc_id", "token_ids", "n_tokens", "round_trip") == expected
    )
    assert values(decode(encoded_df, model), "doc_id", "text") == dict(enumerate(TEXTS))


def test_preserves_row_boundaries_across_shard_slices(spark, model, library):
    texts = [
        f"{doc_id} and {doc_id + 1}, " * 300 + "▁" * (doc_id % 2)
        for doc_id in range(200)
    ]
    encoded_df = encode(make_documents(spark, texts).coalesce(1), model)
    expected = {
        doc_id: (ids, len(ids), doc_id % 2 == 0)
        for doc_id, ids in enumerate(library.encode(texts))
    }
    assert (
        values(encoded_df, "doc_id", "token_ids", "n_tokens", "round_trip") == expected
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁aeinrst.-=\n"), min_size=1, max_size=6))
def test_encoder_matches_sentencepiece_on_arbitrary_text(coders, library, texts):
    assert coders[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(coders, library, id_lists):
    assert coders[1].decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, id_lists))


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(14)
    random_pieces = (
        rng.choice(["▁", ""]) + "".join(rng.choices("abc", k=rng.randrange(1, 5)))
        for _ in range(60)
    )
    pieces = {"▁", *"abc", *random_pieces}
    serialized = make_unigram_model(
        {piece: -rng.randrange(8, 80) / 8 for piece in sorted(pieces)}
    )
    texts = [
        "".join(rng.choices("aaabbbccc  xé", k=rng.randrange(40))) for _ in range(400)
    ]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert (
        Encoder(parse_model(serialized)).encode(pa.array(texts)).to_pylist() == expected
    )


def test_segmenter_processes_each_trie_node_once(monkeypatch, model):
    calls = []
    original_method = Segmenter._merged_path
    monkeypatch.setattr(
        Segmenter,
        "_merged_path",
        lambda *args: calls.append(1) or original_method(*args),
    )
    words = sorted([" inter", " internal", " international", " into", " out"])
    list(Segmenter(model).segment(words))
    assert len(calls) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_handles_null_duplicate_invalid_and_empty_input(spark, model):
    rows = encode(
        make_text_df(spark, [(None, None), (1, "a▁b"), (1, "a▁b")]), model
    ).collect()
    actual = sorted((row.doc_id or 0, row.n_tokens, row.round_trip) for row in rows)
    assert actual == [(0, 0, True), *[(1, 2, False)] * 2]
    tokens_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, -1, 32000)) AS t(doc_id, token_ids)"
    )
    assert values(decode(tokens_df, model), "doc_id", "text") == {1: "", 2: " ⁇ " * 3}
    assert decode(encode(make_documents(spark, []), model), model).collect() == []


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_model(make_unigram_model({"a": -1}, model_type=4))
