"""SentencePiece models run by the ``tokenizers`` library.

A SentencePiece file is a protobuf message. This module reads the few fields it
needs from the wire format, rebuilds the same tokenizer (normaliser, white-space
marker, scores or merges, byte fallback) and encodes and decodes whole columns.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tractwise.llm.frames import without
from tractwise.llm.token_counts import by_size
from tractwise.llm.word_cache import WordCache

MARK = "▁"
#: Piece types of the format.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Words whose ids a worker remembers, words encoded at a time, and characters of text cut into words together.
WORDS = 500_000
SLICE = 4096
RUN = 1_000_000


def fields(message: bytes) -> Iterator[tuple[int, object]]:
    """(field number, value) pairs of a protobuf message: ints, floats or bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind == 5:
            yield key >> 3, struct.unpack_from("<f", message, at)[0]
            at += 4
        elif kind == 1:
            yield key >> 3, struct.unpack_from("<d", message, at)[0]
            at += 8
        elif kind == 2:
            size = varint()
            yield key >> 3, message[at : at + size]
            at += size
        else:
            raise ValueError(f"wire type {kind} is not used by this format")


def read_model(data: bytes) -> dict:
    """Pieces as (text, score, type), the model type and the normaliser's settings."""
    pieces, kind = [], UNIGRAM
    rules = {"charsmap": b"", "dummy_prefix": True, "squeeze": True, "escape": True}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
            kind = trainer.get(3, UNIGRAM)
            unknown = trainer.get(44, b" \xe2\x81\x87 ").decode()
        elif number == 3:
            spec = dict(fields(value))
            rules = {
                "charsmap": spec.get(2, b""),
                "dummy_prefix": bool(spec.get(3, 1)),
                "squeeze": bool(spec.get(4, 1)),
                "escape": bool(spec.get(5, 1)),
            }
    return {"pieces": pieces, "kind": kind, "unknown": unknown, **rules}


class Pieces:
    """What each id of a model stands for; enough to turn ids into text."""

    def __init__(self, path: str):
        with open(os.path.expandvars(path), "rb") as f:
            self.model = read_model(f.read())
        self.prefix = self.model["dummy_prefix"]
        self.bytes = [self._bytes(*p, self.model["unknown"]) for p in self.model["pieces"]]

    @staticmethod
    def _bytes(piece: str, _: float, kind: int, unknown: str) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return {UNKNOWN: unknown.encode(), CONTROL: b""}.get(kind, piece.replace(MARK, " ").encode())


class Codec(Pieces):
    """One SentencePiece model, rebuilt for the ``tokenizers`` library.

    ``verify`` holds every newly seen word against the ``sentencepiece`` library
    and raises if their ids differ.
    """

    def __init__(self, path: str, verify: bool = True):
        from tokenizers import Tokenizer, models, normalizers

        super().__init__(path)
        model, pieces = self.model, self.model["pieces"]
        ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        self.unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        has_bytes = any(p[2] == BYTE for p in pieces)
        if model["kind"] == BPE:
            self.tokenizer = Tokenizer(
                models.BPE(ids, merges(pieces, ids), unk_token=pieces[self.unknown][0], fuse_unk=True, byte_fallback=has_bytes)
            )
        elif model["kind"] == UNIGRAM:
            scores = [(piece, score) for piece, score, _ in pieces]
            self.tokenizer = Tokenizer(models.Unigram(scores, self.unknown, has_bytes))
        else:
            raise ValueError("only BPE and unigram models are supported")
        steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
        if model["squeeze"]:
            steps += [normalizers.Strip(), normalizers.Replace(_spaces(), " ")]
        if model["dummy_prefix"]:
            steps.append(normalizers.Prepend(MARK))
        if model["escape"]:
            steps.append(normalizers.Replace(" ", MARK))
        self.tokenizer.normalizer = normalizers.Sequence(steps)
        self.check = None
        if verify:
            import sentencepiece

            self.check = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(path))
        # Where no piece joins a character to a marker behind it, words can be encoded apart.
        apart = not any(MARK in p.lstrip(MARK) for p, _, kind in pieces if kind in (NORMAL, USER))
        self.words = WordCache(self.packed, WORDS) if apart and self.prefix and model["escape"] and not steps[:-2] else None

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, encoded by the library on all threads it may use."""
        found = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.check is not None:
            for text, ids, expected in zip(texts, found, self.check.encode(texts, num_threads=1)):
                if ids.tolist() != expected:
                    raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:80]!r}")
        return found

    def packed(self, texts: list[str]) -> list[bytes]:
        """The same ids as bytes, which take a fraction of an array's memory. The library's
        results are much larger than the ids, so few exist at a time."""
        return [ids.tobytes() for a in range(0, len(texts), SLICE) for ids in self.whole(texts[a : a + SLICE])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin and end tokens.

        Words between single spaces are encoded apart, once each. A text that holds the
        white-space marker itself, or white space elsewhere, is encoded as a whole.
        """
        if self.words is None:
            return self.whole(texts)
        plain = [MARK not in t and "  " not in t and t[:1] != " " and t[-1:] != " " for t in texts]
        cut = [t.split(" ") if t and ok else [] for t, ok in zip(texts, plain)]
        self.words.learn(cut)
        rest = iter(self.whole([t for t, ok in zip(texts, plain) if not ok]))
        return [
            np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) if ok else next(rest) for words, ok in zip(cut, plain)
        ]


@lru_cache(maxsize=1)
def codec_for(model: str, verify: bool) -> Codec:
    """The codec of this worker process; its known words serve one task after the other."""
    return Codec(model, verify)


def _spaces():
    from tokenizers import Regex

    return Regex(" {2,}")


def merges(pieces: list[tuple], ids: dict[str, int]) -> list[tuple[str, str]]:
    """The merges of a BPE model: every way to build a piece of two pieces, best score first."""
    usable = {p for p, _, kind in pieces if kind in (NORMAL, USER)}
    found = [
        (-score, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:])
        for piece, score, kind in pieces
        if kind == NORMAL
        for k in range(1, len(piece))
        if piece[:k] in usable and piece[k:] in usable
    ]
    return [(a, b) for *_, a, b in sorted(found)]


def encode_texts(docs: DataFrame, model: str, text: str = "text", column: str = "ids", verify: bool = True) -> DataFrame:
    """Add the ids of every whole text as ``column`` (array of int).

    Null and empty texts have no ids. An input column of that name is replaced;
    rows are independent, so repeated rows and empty tables need no care.
    """

    @arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The library's threads: as many as Spark gives this worker.
        os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "1"))
        codec = codec_for(model, verify)
        for batch in batches:
            parts, sizes = [np.zeros(0, np.int32)], [0]
            for run in by_size((text.as_py() for text in batch), RUN):
                ids = codec.encode(run)
                sizes += map(len, ids)
                parts.append(np.concatenate(ids))
            yield pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(parts))

    return without(docs, [column]).withColumn(column, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, model: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add the text of every id array as ``column``; null ids give a null text.

    Native functions look the pieces up in one constant array. Bytes that are no valid
    UTF-8 become U+FFFD. The model file is read where this is called.
    """
    pieces = Pieces(model)
    known = F.split(F.lit(",".join(piece.hex() for piece in pieces.bytes)), ",")
    data = F.unhex(F.array_join(F.transform(F.col(ids), lambda i: F.get(known, i)), ""))
    text = F.make_valid_utf8(data.cast("string"))
    if pieces.prefix:
        text = F.regexp_replace(text, r"\A ", "")
    return without(docs, [column]).withColumn(column, text)
