"""Parse a SentencePiece model file and rebuild it from tokenizers library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers from the public sentencepiece_model.proto, grouped by message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a model file."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model. Raises ``ValueError`` for anything else."""
        fields = list(_parse_fields(content))
        trainer, normalizer = (
            dict(
                _parse_fields(
                    b"".join(value for number, value in fields if number == spec)
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = [_parse_piece(value) for number, value in fields if number == _PIECES]
        model_type = trainer.get(_MODEL_KIND, _UNIGRAM)
        if not pieces or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("Not a unigram or BPE SentencePiece model")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        return cls(
            pieces=pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer applied before spaces are escaped, or None if it is a no-op."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that already has its dummy prefix."""
        tokenizer = Tokenizer(
            self._unigram() if self.is_unigram else self._byte_pairs()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        user_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceType.BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self.unknown_surface.encode()
            case _:
                return piece.text.replace(SPACE_MARKER, " ").encode()

    def _unigram(self) -> models.Unigram:
        # Escaped text contains no spaces, so a leading space stops these pieces from matching.
        excluded_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        scores = [
            (f" {text}" if kind in excluded_types else text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(scores, self._unknown_id(), self.byte_fallback)

    def _byte_pairs(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
        SentencePiece breaks ties by merging the leftmost pair, which keeps extending the most
        recently merged piece. Ranking longer left sides first has the same effect.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        merges = [
            (text[:split_index], text[split_index:])
            for text in scores
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_parse_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
            yield number, value
            continue
        if wire_type == _SIZED:
            length, offset = _read_varint(message, offset)
        else:
            length = {_FIXED_64: 8, _FIXED_32: 4}.get(wire_type)
        if length is None or offset + length > len(message):
            raise ValueError("The model file is no complete protocol buffer")
        yield number, message[offset : offset + length]
        offset += length


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("The model file is no complete protocol buffer")
