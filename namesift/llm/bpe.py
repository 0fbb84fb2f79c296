"""Byte-level BPE tokenisation with an existing vocabulary, backed by SentencePiece.

A rank file lists byte strings in merge order. SentencePiece merges the adjacent pair whose joined
piece scores highest, leftmost first, so scoring each piece with its negated rank reproduces that
order. SentencePiece operates on characters, so each byte is mapped to a unique character. The model
is serialised directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column
from namesift.llm.texts import map_texts, prefix_sums

# Splits text into pre-tokens: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate size limit of each task's pre-token cache, and the estimated overhead per entry.
MEMO_BYTES = 48 * 2**20
_ENTRY_BYTES = 150

# Byte b maps to the character U+0100 + b; SentencePiece treats none of these specially.
_BYTE_CHARACTERS = "".join(map(chr, range(0x100, 0x200)))

# Enum values from SentencePiece's protobuf schema.
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


@dataclass(frozen=True)
class BytePairTokenizer:
    """A serialised SentencePiece model, whose token ids are the ranks, and its split pattern.

    The methods return one value per row, including duplicate rows, and read only their input
    column; an empty DataFrame yields no rows. Null text is treated as empty and produces no ids.
    Text is never truncated, and special token strings are encoded as ordinary text.
    """

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a file with a Base64 token and its rank on each line. Only the driver reads it."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in lines
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} must count from 0 without gaps")
        return cls(serialise_model([token for _, token in ranked_tokens]), pattern)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids."""
        return map_texts(
            text, partial(_Encoder, self.model, self.pattern), "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to bytes. Returns null for a null array or id, and raises an
        error for an out-of-vocabulary id."""
        decode_table = _build_decode_table(
            sentencepiece.SentencePieceProcessor(model_proto=self.model)
        )

        def decode_batch(batch: pa.Array) -> pa.Array:
            return _decode(batch, decode_table)

        return F.arrow_udf(decode_batch, "binary")(as_column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass. Returns a struct of two binary fields: `packed_ids`, the
        ids as little-endian unsigned 32-bit integers, and `decoded`, the bytes they decode to.
        """
        fn_factory = partial(_make_round_trip_fn, self.model, self.pattern)
        return map_texts(text, fn_factory, "packed_ids binary, decoded binary")


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise tokens in rank order as a SentencePiece BPE model. Every byte must be a token.

    The integer keys are field numbers from SentencePiece's protobuf schema.
    """
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError(
            "a byte-level vocabulary must have a token for each of the 256 bytes"
        )
    # A piece cannot be empty, so an empty token gets a placeholder that mapped text never contains.
    pieces = [
        _encode_protobuf_message(
            {1: _bytes_to_chars(token) or f"<empty {rank}>", 2: -float(rank)}
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message({1: "<unk>", 3: _UNKNOWN_PIECE}))
    trainer_spec = _encode_protobuf_message(
        {3: _BPE_MODEL, 4: len(pieces), 40: len(tokens)}
    )
    # No character map, no dummy prefix, and whitespace is neither removed nor escaped.
    normaliser_spec = _encode_protobuf_message(
        {1: "identity", 3: False, 4: False, 5: False}
    )
    vocabulary = b"".join(_encode_protobuf_message({1: piece}) for piece in pieces)
    return vocabulary + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})


class _Encoder:
    """Encodes batches of text, calling SentencePiece only for pre-tokens that are not cached."""

    def __init__(self, model: bytes, pattern: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = partial(regex.compile(pattern).findall, concurrent=False)
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pretoken_lists = [
            self.split(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        if self.memo_bytes > MEMO_BYTES:
            self.memo, self.memo_bytes = {}, 0
        if cache_misses := list(
            set(chain.from_iterable(pretoken_lists)).difference(self.memo)
        ):
            self._memorise(cache_misses)
        rows = [
            b"".join(map(self.memo.__getitem__, pretokens))
            for pretokens in pretoken_lists
        ]
        ids = np.frombuffer(b"".join(rows), np.int32)
        offsets = prefix_sums(np.array([len(row) for row in rows])) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _memorise(self, pretokens: list[str]) -> None:
        pieces = [_bytes_to_chars(pretoken.encode()) for pretoken in pretokens]
        encoded = self.processor.encode(pieces, num_threads=1)
        unk_id = self.processor.unk_id()
        # A pre-token that is in the vocabulary is one token even if no merges produce it.
        packed = [
            array("i", ids if piece_id == unk_id else [piece_id]).tobytes()
            for piece_id, ids in zip(
                self.processor.piece_to_id(pieces), encoded, strict=True
            )
        ]
        self.memo.update(zip(pretokens, packed, strict=True))
        self.memo_bytes += sum(map(len, chain(pieces, packed))) + _ENTRY_BYTES * len(
            packed
        )


def _make_round_trip_fn(
    model: bytes, pattern: str
) -> Callable[[pa.Array], pa.StructArray]:
    encoder = _Encoder(model, pattern)
    decode_table = _build_decode_table(encoder.processor)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        columns = pa.array(packed, pa.binary()), _decode(ids, decode_table)
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    return encode_and_decode


def _build_decode_table(processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """Build an id-to-bytes lookup table by inverting the byte mapping on the model's pieces."""
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
    }
    return pa.array(
        codecs.charmap_encode(piece, "ignore", char_to_byte)[0] for piece in pieces
    )


def _decode(ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    offsets = pa.array(
        prefix_sums(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    tokens = pa.ListArray.from_arrays(
        offsets, decode_table.take(ids.flatten()), mask=ids.is_null()
    )
    return pc.binary_join(tokens, b"")


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_CHARACTERS)[0]


def _encode_protobuf_message(fields: dict[int, bytes | str | float | int]) -> bytes:
    """Encode fields, keyed by field number, in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        elif isinstance(value, int):
            parts += _encode_varint(field_number << 3), _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            )
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
