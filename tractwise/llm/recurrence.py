"""Finding which fingerprints of a corpus occur more than once.

Documents lie in blocks of a few megabytes. Each block sends every distinct
fingerprint once, sorted and packed into arrays, to the bucket that owns it;
the buckets compare the blocks and answer each one with the fingerprints that
matter. So a passage in a third of all documents costs one entry per block,
and no step holds more than a block or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.frames import total_bytes

BLOCK = "__block"
MESSAGE = "bucket int, block long, keys binary, notes binary, head binary"
ANSWER = "block long, keys binary, notes binary"
NAMES = ["bucket", "block", "keys", "notes", "head"]


def pack(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as byte planes of their steps, which compress well."""
    steps = np.diff(values, prepend=np.zeros(1, values.dtype))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """The documents dealt into blocks by a hash of their key, and the number of blocks."""
    blocks = total_bytes(docs, text) // block_bytes + 1
    block = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(blocks))
    return docs.withColumn(BLOCK, block).repartition(BLOCK), blocks


def messages(block: int, keys: np.ndarray, notes: np.ndarray, bucket: np.ndarray, head: np.ndarray | None = None) -> pa.Table:
    """One row per bucket from ascending distinct ``keys``; a note (32 bits) goes with each.

    With a ``head`` of ascending integers, a note is a place in it and stands for
    the integer there. Each row takes along only the part of the head that it uses, so
    all rows together grow with the keys, however many buckets there are.
    """
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order], append=-1)) + 1
    rows = {name: [] for name in NAMES}
    for a, b in zip([0, *ends[:-1]], ends):
        part = order[a:b]
        rows["bucket"].append(int(bucket[part[0]]))
        rows["block"].append(block)
        rows["keys"].append(pack(keys[part]))
        used, place = (notes[:0], notes[part]) if head is None else np.unique(notes[part], return_inverse=True)
        rows["notes"].append(planes(place))
        rows["head"].append(b"" if head is None else pack(head[used].astype(np.int64)))
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(rows[n], k) for n, k in zip(NAMES, kinds)], names=NAMES)


def planes(notes: np.ndarray) -> bytes:
    return np.ascontiguousarray(notes.astype("<u4")).view(np.uint8).reshape(-1, 4).T.tobytes()


def notes_of(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def by_range(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of evenly spread fingerprints."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def compare(asked: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring each bucket's messages together and answer the blocks.

    ``judge(first, notes, rows)`` gets the entries of a bucket ordered by key:
    where each key's entries start, their notes and the number of the message
    each came from. It returns a mask of the entries to answer and their notes.
    """

    def bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [unpack(x.as_py()) for x in table["keys"]]
        rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        heads = [unpack(x.as_py()).view(np.int64) for x in table["head"]]
        notes = [notes_of(x.as_py()).astype(np.int64) for x in table["notes"]]
        notes = np.concatenate([head[n] if len(head) else n for head, n in zip(heads, notes)])[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        chosen, said = judge(first, notes, rows)
        keys, rows, said = keys[chosen], rows[chosen], said[chosen]
        order = np.argsort(rows, kind="stable")
        keys, rows, said = keys[order], rows[order], said[order]
        blocks = table["block"].to_pylist()
        out = []
        for a in np.flatnonzero(np.diff(rows, prepend=-1)):
            b = np.searchsorted(rows, rows[a], "right")
            out.append((blocks[rows[a]], pack(keys[a:b]), planes(said[a:b])))
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=NAMES[1:4])

    return asked.groupBy("bucket").applyInArrow(bucket, ANSWER)


def counted(first: np.ndarray, notes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answer every key whose notes add up to 2 or more, with that sum."""
    totals = np.add.reduceat(notes.astype(np.int64), first)
    spread = np.repeat(np.minimum(totals, 2**32 - 1), np.diff(first, append=len(notes)))
    return spread >= 2, spread


CODES = "block long, bucket int, codes binary"


def count_codes(asked: DataFrame) -> DataFrame:
    """How often each fingerprint occurs in all blocks, by notes that hold counts.

    The answer to a message is one byte per fingerprint in the order sent: 0 for one that
    occurs once, else 1 for 2, and so on in steps that grow with the count. It takes a
    fraction of the fingerprints' own size.
    """

    def bucket(table: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py()) for x in table["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        notes = np.concatenate([notes_of(x.as_py()) for x in table["notes"]]).astype(np.int64)[order]
        totals = np.add.reduceat(notes, first)
        steps = np.where(totals > 1, np.minimum(255, 4 * np.log2(np.maximum(totals, 2)) - 3), 0).astype(np.uint8)
        codes = np.empty(len(keys), np.uint8)
        codes[order] = np.repeat(steps, np.diff(first, append=len(keys)))
        parts = [c.tobytes() for c in np.split(codes, ends[:-1])]
        return pa.table([table["block"], table["bucket"], pa.array(parts, pa.binary())], names=["block", "bucket", "codes"])

    return asked.groupBy("bucket").applyInArrow(bucket, CODES)


def codes_of(answers: pa.Table) -> np.ndarray:
    """The codes of a block's ascending fingerprints, if buckets hold ranges of them."""
    return np.frombuffer(b"".join(x.as_py() for x in answers.sort_by("bucket")["codes"]), np.uint8)


def answered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers from all buckets: ascending keys and their notes."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    keys = np.concatenate([unpack(x.as_py()) for x in table["keys"]])
    notes = np.concatenate([notes_of(x.as_py()) for x in table["notes"]])
    order = np.argsort(keys, kind="stable")
    return keys[order], notes[order]


def member(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are in the ascending ``known``, and where."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, at


def runs(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about ``size`` bytes each."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def texts_of(table: pa.Table, text: str) -> list[bytes]:
    """UTF-8 bytes of a text column; null as empty."""
    return [x or b"" for x in table[text].cast(pa.binary()).to_pylist()]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one array with a line end behind each, and where each starts (and the end)."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts
