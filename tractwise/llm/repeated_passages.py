"""Removal of word passages that stand earlier in the corpus.

Every run of ``length`` words is a suffix of its document, cut at that depth. The
suffixes are split into groups by their first words: by one word, and where too many
suffixes start alike, by two, four and so on, until each group fits in memory. All
suffixes with one prefix form one subtree of the corpus's suffix tree, so a passage's
occurrences always meet. Of a subtree only the nodes at depth ``length`` decide
anything: one with two or more leaves is a repeat, and longer repeats are chains of
such nodes. The way down to a node is kept as a fingerprint of its words. Of a
node's leaves the first in the corpus stays; the words below the others go.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tractwise.llm import fingerprints
from tractwise.llm.frames import without
from tractwise.llm.recurrence import BLOCK, MESSAGE, answered, by_range, compare, in_blocks, joined, member, messages, runs, texts_of
from tractwise.session import checkpoint

ADDED = ["n_words", "n_removed", "kept_text"]
#: Share of the documents by which crowded prefixes are found; it only affects balance.
SAMPLE = 1 / 64


def prefixes(words: np.ndarray, starts: np.ndarray, length: int, crowded: np.ndarray) -> np.ndarray:
    """Fingerprint of each suffix's prefix: its first word, or twice as many words while that is ``crowded``."""
    found = fingerprints.mixed(words[starts])
    left, n = np.arange(len(starts)), 1
    while n < length:
        left, n = left[member(found[left], crowded)[0]], min(2 * n, length)
        if not len(left):
            break
        found[left] = fingerprints.windows(words, n)[starts[left]]
    return found


def suffixes(texts: list[bytes], length: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the texts' suffixes with ``length`` words: path, prefix, place among all words; and words per text.

    Without ``crowded`` prefixes no prefix is looked for.
    """
    paths, firsts, places, counts, before = [], [], [], [], 0
    for a, b in runs(texts):
        data, starts = joined(texts[a:b])
        at, _, words = fingerprints.words(data)
        doc = np.searchsorted(starts, at, "right") - 1
        counts.append(np.bincount(doc, minlength=b - a))
        n = max(0, len(words) - length + 1)
        own = np.flatnonzero(doc[:n] == doc[length - 1 : length - 1 + n])
        paths.append(fingerprints.windows(words, length)[own])
        if crowded is not None:
            firsts.append(prefixes(words, own, length, crowded))
        places.append(own + before)
        before += len(words)
    none = np.zeros(0, np.int64)
    return (
        np.concatenate(paths or [none.astype(np.uint64)]),
        np.concatenate(firsts or [none.astype(np.uint64)]),
        np.concatenate(places or [none]),
        np.concatenate(counts or [none]),
    )


def crowded_prefixes(texts: DataFrame, length: int, groups: int) -> np.ndarray:
    """The prefixes that hold more than half a group's share of all suffixes, ascending.

    Each turn counts the suffixes of all prefixes, of which those found crowded before
    are lengthened. There are at most two of them per group and turn.
    """
    crowded, n, most = np.zeros(0, np.uint64), 1, None
    while groups > 1 and n < length:

        def count(batches, crowded=crowded):
            for batch in batches:
                found = suffixes(texts_of(pa.Table.from_batches([batch]), "__text"), length, crowded)[1]
                keys, sizes = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sizes)], ["prefix", "n"])

        counts = texts.mapInArrow(count, "prefix long, n long")
        if most is None:
            most = (counts.agg(F.sum("n")).first()[0] or 0) / (2 * groups)
        large = counts.groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") > max(1, most)).select("prefix").collect()
        more = np.setdiff1d(np.array([r.prefix for r in large], np.int64).view(np.uint64), crowded)
        if not len(more):
            break
        crowded, n = np.union1d(crowded, more), 2 * n
    return crowded


def later_leaves(first: np.ndarray, documents: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each node's leaves, one per block, all but the one in the first document."""
    lowest = np.repeat(np.minimum.reduceat(documents, first), np.diff(first, append=len(documents)))
    return documents > lowest, np.zeros(len(documents), np.int64)


def in_order(table: pa.Table, key: str) -> pa.Table:
    """A block's documents by key; null keys come first, equal ones by their text."""
    ids = table[key].cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
    return table.append_column("__id", ids).sort_by([("__id", "ascending"), ("__text", "ascending")])


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word inside a ``length``-word passage that also starts earlier.

    Earlier means in a document with a smaller ``key`` (an integer), or before it
    in the same one; passages are judged on the input, not on what is left. Adds
    n_words, n_removed and kept_text, the kept words joined by single spaces.
    Null texts have no words and a kept_text of "". Rows that repeat a key count as
    documents of their own, ordered by text. Columns named like added ones are replaced.
    """
    docs = without(docs, [*ADDED, BLOCK, "__id", "__text"]).withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    blocked, blocks = in_blocks(docs, key, "__text", block_bytes)

    sample = docs.select("__text").sample(SAMPLE, seed=5)
    crowded = crowded_prefixes(checkpoint(sample) if blocks > 1 else sample, length, blocks)

    def grow(key_values: tuple, table: pa.Table) -> pa.Table:
        table = in_order(table, key)
        paths, firsts, places, counts = suffixes(texts_of(table, "__text"), length, crowded)
        paths, at = np.unique(paths, return_index=True)
        document = np.searchsorted(np.cumsum(counts), places[at], "right")
        head, place = np.unique(table["__id"].to_numpy(), return_inverse=True)
        return messages(key_values[0].as_py(), paths, place[document], by_range(firsts[at], blocks), head)

    columns = [c for c in docs.columns if c != "__text"]
    schema = StructType([docs.schema[c] for c in columns])
    schema = schema.add("n_words", LongType()).add("n_removed", LongType()).add("kept_text", StringType())

    def prune(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table, key)
        texts = texts_of(table, "__text")
        paths, _, places, counts = suffixes(texts, length)
        gone, _ = member(paths, answered(answers)[0])
        again = np.ones(len(paths), bool)
        again[np.unique(paths, return_index=True)[1]] = False
        ends = np.cumsum(counts)
        step = np.zeros(int(counts.sum()) + 1, np.int64)
        np.add.at(step, places[gone | again], 1)
        np.add.at(step, places[gone | again] + length, -1)
        keep = np.cumsum(step)[:-1] == 0
        kept = [b" ".join(itertools.compress(t.split(), keep[e - n : e].tolist())).decode() for t, n, e in zip(texts, counts, ends)]
        left = np.diff(np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])])
        added = [pa.array(counts.astype(np.int64)), pa.array((counts - left).astype(np.int64)), pa.array(kept, pa.string())]
        return pa.table([*(table[c] for c in columns), *added], names=[*columns, *ADDED])

    answers = compare(blocked.groupBy(BLOCK).applyInArrow(grow, MESSAGE), later_leaves)
    return blocked.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(prune, schema)
