"""Load the vocabulary and settings needed for encoding and decoding from a SentencePiece model file."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _MARK_AS_SUFFIX, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = (
    3,
    3,
    24,
    3,
    4,
)
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary.

    `ids` and `scores` contain only normal pieces, with the word boundary marker replaced by a space.
    """

    serialized: bytes
    is_bpe: bool
    ids: dict[str, int]
    scores: dict[str, float]
    unknown_id: int
    # The token id of each byte value; empty if the model has no byte fallback.
    byte_ids: list[int]
    # The surface form of each token id, and whether decoding strips a text's leading word boundary marker.
    surfaces: list[bytes]
    drops_first_mark: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from `path`, defaulting to `DEFAULT_MODEL_FILE` under `$TOKENIZER_DIR`."""
    return parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model.

    Raises `ValueError` for word or character models, user-defined or unused pieces, and suffix boundary markers.
    """
    sections = list(_iter_protobuf_fields(serialized))
    trainer_spec = dict(
        _iter_protobuf_fields(
            b"".join(body for field, body in sections if field == _TRAINER)
        )
    )
    normalizer_spec = dict(
        _iter_protobuf_fields(
            b"".join(body for field, body in sections if field == _NORMALIZER)
        )
    )
    piece_types = [
        dict(_iter_protobuf_fields(body)).get(_PIECE_TYPE, _NORMAL)
        for field, body in sections
        if field == _PIECE
    ]
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    unsupported_types = set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
    if (
        model_type not in (_UNIGRAM, _BPE)
        or unsupported_types
        or trainer_spec.get(_MARK_AS_SUFFIX)
    ):
        raise ValueError(
            "Only unigram and BPE models with marked word starts and no custom pieces are supported."
        )

    processor = SentencePieceProcessor(model_proto=serialized)
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece_type in enumerate(piece_types):
        piece = processor.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
        if piece_type == _NORMAL:
            ids[piece], scores[piece] = token_id, processor.get_score(token_id)
            surfaces.append(piece.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(piece.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1]] = token_id
        else:
            surfaces.append(processor.decode([token_id]).encode())
    drops_first_mark = bool(
        normalizer_spec.get(_ADD_DUMMY_PREFIX, True)
        or normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)
    )
    ordered_byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
    return PieceModel(
        serialized,
        model_type == _BPE,
        ids,
        scores,
        processor.unk_id(),
        ordered_byte_ids,
        surfaces,
        drops_first_mark,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Needed because the SentencePiece library does not expose a model's settings.
    """
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[offset : offset + size]
            offset += size
