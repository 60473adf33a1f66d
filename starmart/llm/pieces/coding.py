"""Encode text to token ids and decode it back, without a shuffle.

Each task pre-tokenizes a shard into words with boundary markers, segments each distinct word once, and
reassembles the documents. The SentencePiece library is used only to read the vocabulary and normalize text.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from starmart.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_by_weight,
    to_ragged,
    run_start_mask,
)
from starmart.llm.common.frames import map_batches, iter_shards
from starmart.llm.common.words import slice_strings
from starmart.llm.pieces.model import WORD_BOUNDARY_MARKER, PieceModel
from starmart.llm.pieces.viterbi import Segmenter

# Larger shards reduce how often the same word is segmented again in another shard.
_SHARD_BYTES = 6 << 20
_TOKENS_PER_BATCH = 1 << 20
# Shards are assembled and verified in slices of this many words or tokens to keep temporary arrays small.
_SLICE_SIZE = 1 << 17
# Maps each surrogateescape code point (one per undecodable byte) to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize as SentencePiece does, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip` per row.

    `round_trip` indicates whether decoding restores the original text; normalization or a literal word
    boundary marker can prevent this. Null texts are treated as empty and have no tokens. Texts are never
    truncated, and null or duplicate ids pass through.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for shard in iter_shards(batches, _SHARD_BYTES):
            tokens = encoder.encode(shard["text"])
            token_counts = tokens.value_lengths().cast(pa.int64())
            for rows in split_by_weight(token_counts.to_numpy(), _SLICE_SIZE):
                round_trip = pc.equal(decoder.decode(tokens[rows]), shard["text"][rows])
                columns = [
                    shard["doc_id"][rows],
                    tokens[rows],
                    token_counts[rows],
                    round_trip,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "token_ids", "n_tokens", "round_trip"]
                )

    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    texts = documents.select(col("doc_id").cast("long"), text.alias("text"))
    return map_batches(
        texts,
        encode_partition,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode as the model's unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for rows in split_by_weight(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                _TOKENS_PER_BATCH,
            ):
                texts = decoder.decode(batch["token_ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    token_arrays = tokens.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<long>")
    )
    return token_arrays.mapInArrow(decode_partition, "doc_id long, text string")


class Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._segmenter = Segmenter(model)
        # Split at each character boundary whose adjacent byte pair occurs in no piece. This covers word boundary
        # markers and most digits, newlines and punctuation, so the resulting words deduplicate well.
        self._starts_word = np.ones((256, 256), bool)
        self._starts_word[:, 0x80:0xC0] = False
        for byte_pair in set(
            chain.from_iterable(pairwise(piece.encode()) for piece in model.ids)
        ):
            self._starts_word[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._marked_words(texts)
        order = pc.sort_indices(words.dictionary)
        segments = self._segmenter.segment(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        segments = pa.array(segments, pa.list_(pa.int32()), size=len(order))
        segments, indices = (
            segments.take(np.argsort(order.to_numpy())),
            words.indices.to_numpy(),
        )
        slices = np.array_split(indices, len(indices) // _SLICE_SIZE + 1)
        ids = np.concatenate(
            [
                segments.take(slice_indices).flatten().to_numpy()
                for slice_indices in slices
            ]
        )
        offsets = lengths_to_offsets(segments.value_lengths().to_numpy()[indices])[
            word_offsets
        ]
        if not self._model.byte_ids:
            # Collapse consecutive unknown characters into a single token.
            keep_mask = (
                (ids != self._model.unknown_id)
                | run_start_mask(ids)
                | run_start_mask(offsets_to_row_indices(offsets))
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and pre-tokenize the texts, returning their words as a ragged array (values, offsets)."""
        normalized = [
            self._normalize(text).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        offsets = lengths_to_offsets(list(map(len, normalized)))
        byte_values = np.frombuffer(data, np.uint8)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._starts_word.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_word_start[offsets] = True
        split_points = np.flatnonzero(is_word_start)
        return slice_strings(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, offsets
        )


class Decoder:
    def __init__(self, model: PieceModel):
        self._model = model
        # The second half of `_surfaces` holds the surface forms used at the start of a text.
        strip_prefix_ids = set(model.ids.values()) if model.drops_first_mark else ()
        initial_surfaces = [
            text.removeprefix(b" ") if token_id in strip_prefix_ids else text
            for token_id, text in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(text) for text in model.surfaces])

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        vocab_size = len(self._model.surfaces)
        unknown_id = self._model.unknown_id
        ids, offsets = to_ragged(tokens)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id).astype(
            np.int32
        )
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        raw_bytes = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        )
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                text.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for text in raw_bytes.to_pylist()
            )
