"""Removal of long byte strings that occur more than once, by fingerprints.

The fingerprint (rank) of a position at length 2n is made from the pair of its
ranks at n, here and n bytes further on, so equal strings have equal ranks in
every process and different ones differ but for a chance of 2**-64 per pair. At
two lengths all positions still in play are sorted and compared across the
corpus, and unique ones drop out. The first comparison needs one position for many: a string of
the full length contains the same lowest-ranked shorter string wherever it
stands, so only those lowest-ranked positions take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from tractwise.llm import fingerprints
from tractwise.llm.frames import without
from tractwise.llm.recurrence import BLOCK, MESSAGE, answered, by_range, codes_of, compare, count_codes, counted, in_blocks, joined, member, messages, texts_of

ADDED = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
SEGMENT = 1 << 20


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes, the starts of whole strings among them, and their place in the block's bytes.

    Long texts are cut into overlapping segments, in which every string starts once.
    """
    data, starts = joined(texts)
    ends = np.repeat(starts[1:] - 1, np.diff(starts))
    for a in range(0, len(data), SEGMENT):
        own = np.flatnonzero(np.arange(a, min(a + SEGMENT, len(data))) + length <= ends[a : a + SEGMENT])
        if len(own):
            yield data[a : a + SEGMENT + length - 1], own, a


def doubled(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of the strings that the string at i and the one ``offset`` further on cover.

    The shift keeps the sum from being linear: parts that change places change the rank.
    """
    pairs = ranks[:-offset] * np.uint64(0xD6E8FEB86659FD93) + ranks[offset:]
    return pairs ^ (pairs >> np.uint64(32))


def ranks_at(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all strings of ``length`` bytes, by pairs of ranks at growing offsets."""
    ranks, n = fingerprints.BYTES[data], 1
    while n < length and len(ranks):
        step = min(n, length - n)
        ranks, n = doubled(ranks, step) if len(ranks) > step else ranks[:0], n + step
    return ranks


def lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` positions, the place of its lowest rank."""
    bits = np.uint64(int(len(ranks)).bit_length())
    low = (ranks >> bits << bits) | np.arange(len(ranks), dtype=np.uint64)
    n = 1
    while n < width:
        step = min(n, width - n)
        low, n = np.minimum(low[:-step], low[step:]), n + step
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def remove_repeated_bytes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that also starts anywhere else.

    Strings do not cross documents, may overlap, and are judged on the input. Adds
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept_bytes (binary, as a
    cut may fall inside a character). A null text has no bytes. Repeated rows are
    documents of their own, so each is removed for the other. Columns named like
    added ones are replaced.
    """
    docs = without(docs, [*ADDED, BLOCK, "__text"]).withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    blocked, buckets = in_blocks(docs, key, "__text", block_bytes)
    short = length * 16 // 25
    width = length - short + 1

    def ask(block: int, ranks: list[np.ndarray]) -> pa.Table:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *ranks]), return_counts=True)
        return messages(block, keys, counts, by_range(keys, buckets))

    def in_play(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and ranks of the strings whose lowest-ranked short one is ``known`` to occur again."""
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for data, own, a in segments(texts, length) if len(known) else ():
            half = ranks_at(data, short)
            ranks = fingerprints.mixed(half)
            chosen, which = np.unique(lowest(ranks, width)[own], return_inverse=True)
            left = own[member(ranks[chosen], known)[0][which]]
            if len(left):
                places.append(left + a)
                found.append(fingerprints.mixed(doubled(half, length - short)[left]))
        return np.concatenate(places), np.concatenate(found)

    def first_ranks(group: tuple, table: pa.Table) -> pa.Table:
        found = []
        for data, own, _ in segments(texts_of(table, "__text"), length):
            ranks = fingerprints.mixed(ranks_at(data, short))
            found.append(ranks[np.unique(lowest(ranks, width)[own])])
        return ask(group[0].as_py(), found)

    def full_ranks(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return ask(group[0].as_py(), [in_play(texts_of(table, "__text"), answered(answers)[0])[1]])

    columns = [c for c in docs.columns if c != "__text"]
    schema = StructType([docs.schema[c] for c in columns])
    for name in ADDED[:3]:
        schema = schema.add(name, LongType())
    schema = schema.add("kept_bytes", BinaryType())

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, second = texts_of(table, "__text"), pc.is_valid(answers["codes"])
        places, ranks = in_play(texts, answered(answers.filter(pc.invert(second)))[0])
        often = codes_of(answers.filter(second))[np.unique(ranks, return_inverse=True)[1]]
        repeated = places[often > 0]
        data, starts = joined(texts)
        step = np.zeros(len(data) + 1, np.int8)
        step[repeated] += 1
        step[repeated + length] -= 1
        gone = np.concatenate([[False], np.cumsum(step[:-1], dtype=np.int32) > 0])
        removed = np.cumsum(gone)
        opened = np.cumsum(np.concatenate([[False], gone[1:] & ~gone[:-1]]))
        rows = {name: [] for name in ADDED}
        for t, a, b in zip(texts, starts[:-1], starts[1:] - 1):
            n = int(removed[b] - removed[a])
            rows["n_bytes"].append(len(t))
            rows["n_removed"].append(n)
            rows["n_spans"].append(int(opened[b] - opened[a]))
            rows["kept_bytes"].append(data[a:b][~gone[a + 1 : b + 1]].tobytes() if n else t)
        added = [pa.array(rows[n], pa.int64()) for n in ADDED[:3]] + [pa.array(rows["kept_bytes"], pa.binary())]
        return pa.table([*(table[c] for c in columns), *added], names=[*columns, *ADDED])

    short_answers = compare(blocked.groupBy(BLOCK).applyInArrow(first_ranks, MESSAGE), counted)
    left = blocked.groupBy(BLOCK).cogroup(short_answers.groupBy("block")).applyInArrow(full_ranks, MESSAGE)
    both = short_answers.unionByName(count_codes(left), allowMissingColumns=True)
    return blocked.groupBy(BLOCK).cogroup(both.groupBy("block")).applyInArrow(cut, schema)
