"""SentencePiece models run by the ``tokenizers`` library.

The model file (a protocol buffer) is parsed here and its parts are rebuilt:
normaliser, white-space marker, piece scores or merges, and byte fallback.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, normalizers

from changelake.llm.text import map_batches

MARK = "▁"  # stands for a space inside pieces
TEXT_BYTES = 500_000  # of texts split into words at once, which take many times their bytes
CALL_UNITS = 4_000  # words that one call encodes; each takes about a kilobyte meanwhile
CACHED_UNITS = 250_000  # encoded words that a task remembers before it starts afresh

#: Piece types and model types of the file format
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else 8 if kind == 1 else 4
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """The parts of a SentencePiece model that encoding and decoding need."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    char_map: bytes
    add_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        import struct

        pieces, trainer, normaliser = [], {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        return cls(
            pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
            bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)),
        )

    @cached_property
    def unknown(self) -> int:
        return next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)

    @cached_property
    def char_normaliser(self) -> normalizers.Normalizer | None:
        return normalizers.Precompiled(self.char_map) if self.char_map else None

    def normalise(self, text: str) -> str:
        """The text as pieces spell it: mapped characters, ``MARK`` for spaces, and a leading mark."""
        if self.char_normaliser:
            text = self.char_normaliser.normalize_str(text)
        if self.trim_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.add_prefix:
            text = " " + text
        return text.replace(" ", MARK)

    def tokenizer(self) -> Tokenizer:
        """Encodes text that ``normalise`` returned."""
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        else:
            usable = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
            merges = []
            for piece, place in usable.items():
                splits = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
                found = [(usable[a], usable[b], a, b) for a, b in splits if a in usable and b in usable]
                merges += [(-self.pieces[place][1], place, *f) for f in sorted(found)]
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(
                vocabulary, [m[-2:] for m in sorted(merges)], unk_token=self.pieces[self.unknown][0],
                fuse_unk=True, byte_fallback=self.byte_fallback, cache_capacity=0,
            )
        tokenizer = Tokenizer(model)
        tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED and p.strip(MARK)])
        return tokenizer

    @cached_property
    def splits_at_marks(self) -> bool:
        """Whether no piece holds a mark after another character, so that words encode independently."""
        return not any(MARK in p.lstrip(MARK) for p, _, _ in self.pieces)

    def units(self, text: str) -> list[str]:
        """Parts of a normalised text that encode independently: marks with the word that follows."""
        if not self.splits_at_marks:
            return [text] if text else []
        if MARK * 2 in text:
            return re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", text)
        first, *words = text.split(MARK)
        return [first] * bool(first) + [MARK + word for word in words]

    @cached_property
    def spelled(self) -> list[bytes]:
        """Bytes that each piece stands for."""
        plain = {CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode(), BYTE: lambda p: bytes([int(p[3:5], 16)])}
        return [plain.get(kind, lambda p: p.replace(MARK, " ").encode())(p) for p, _, kind in self.pieces]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids, without the leading space that encoding adds."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.add_prefix and text[:1] == " " else text


def encode_texts(documents: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of each text, decoded again: ``doc_id``, ``tokens``, ``n_tokens``, ``parity``, ``decode_parity``, ``restored``.

    ``parity`` tells whether the SentencePiece library gives the same ids for the whole text,
    ``decode_parity`` whether it decodes them to the same text as ``PieceModel.decode``, and
    ``restored`` whether that is the text itself.  Words that occur again are encoded once, on
    one thread a task, as Spark's tasks keep all cores busy.  A null or empty text has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import sentencepiece

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pieces = PieceModel.parse(shared.value)
        tokenizer, peer = pieces.tokenizer(), sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        known: dict[str, bytes] = {}
        for batch in batches:
            raw = [t or "" for t in batch["text"]]
            texts = [pieces.units(pieces.normalise(t)) for t in raw]
            if len(known) > CACHED_UNITS:
                known.clear()
            new = list(set().union(*texts).difference(known))
            for i in range(0, len(new), CALL_UNITS):
                part = new[i : i + CALL_UNITS]
                for unit, got in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                    known[unit] = array("i", got.ids).tobytes()
            joined = [b"".join(map(known.__getitem__, units)) for units in texts]
            counts = np.array([len(x) // 4 for x in joined], np.int64)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(joined), np.int32)))
            out = {"doc_id": batch["id"], "tokens": tokens, "n_tokens": counts, "parity": [], "decode_parity": [], "restored": []}
            for content, data in zip(raw, joined, strict=True):
                ids = np.frombuffer(data, np.int32).tolist()
                decoded = pieces.decode(ids)
                out["parity"].append(peer.encode(content) == ids)
                out["decode_parity"].append(peer.decode(ids) == decoded)
                out["restored"].append(decoded == content)
            yield out

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "doc_id long, tokens array<int>, n_tokens long, parity boolean, decode_parity boolean, restored boolean"
    return map_batches(rows, run, schema, TEXT_BYTES)


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """Text of each row's ``tokens``: ``doc_id`` and ``text``; null tokens give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        pieces = PieceModel.parse(shared.value)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": [None if t is None else pieces.decode(t) for t in batch["tokens"]]}

    return map_batches(encoded.select("doc_id", "tokens"), run, "doc_id long, text string")
