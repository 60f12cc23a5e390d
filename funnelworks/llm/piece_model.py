"""Load the vocabulary and settings for encoding and decoding from a SentencePiece model file."""

from collections.abc import Iterator

from sentencepiece import SentencePieceProcessor

# The character that represents a space in model files.
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADD_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """A unigram or BPE vocabulary. Pieces and normalized texts use plain spaces.

    Other model types, user-defined pieces and whitespace-as-suffix models raise ``ValueError``.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER_SPEC, b"")))
        normalizer_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER_SPEC, b""))
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )
        self.merges_pairs = model_type == _BPE
        self.unknown_id = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.adds_space = bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True))
        piece_types = [
            dict(_iter_protobuf_fields(v)).get(_PIECE_TYPE, _NORMAL)
            for key, v in fields
            if key == _PIECES
        ]
        self.surfaces = [self._add(*piece) for piece in enumerate(piece_types)]
        self.longest = max(map(len, self.ids), default=1)
        self.splits_at_words = not any(" " in piece.lstrip(" ") for piece in self.ids)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules to prepare ``text`` for segmentation."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def _add(self, piece_id: int, piece_type: int) -> bytes:
        """Register a piece in the lookup tables and return its decoded bytes."""
        piece = self._processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if piece_type == _NORMAL:
            self.ids[piece], self.scores[piece] = piece_id, self._processor.get_score(
                piece_id
            )
            return piece.encode()
        if piece_type == _BYTE:
            byte = int(piece.strip("<>"), 16)
            self.byte_ids[byte] = piece_id
            return bytes([byte])
        if piece_type in (_UNKNOWN, _CONTROL):
            return self._processor.decode([piece_id]).encode()
        raise ValueError(
            f"the piece {piece!r} is user-defined or unused, which is not supported"
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
