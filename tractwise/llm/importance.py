"""Choosing documents that resemble a target collection, by importance resampling.

Words and runs of words are hashed into buckets. A bucket's gain says how much more of
the target than of the corpus falls into it, and a document's weight is the mean gain
of its features. Sums run on bit planes: plane k of a document holds bit k of its
count in every bucket, and the gains have planes for each sign. The common bits of two
planes count a power of two each, so the sums are exact whole numbers. Noise by the
Gumbel law turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.ascii_words import DIGITS, LETTERS, word_table, words
from tractwise.session import checkpoint

BUCKETS = 10_000
TABLE = word_table(LETTERS + DIGITS)


def bucket_counts(text: bytes, longest: int = 2, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and how many runs of 1 to ``longest`` words fall into each bucket."""
    counts, total, before = np.zeros(buckets, np.int64), 0, []
    for part in words(text, TABLE):
        total += len(part)
        part = before + part
        runs = list(map(crc32, part))
        for size in range(1, longest + 1):
            if size > 1:  # a checksum goes on from the shorter run's
                runs = list(map(crc32, part[size - 1 :], map(crc32, itertools.repeat(b" "), runs)))
            new = np.array(runs[max(0, len(before) - size + 1) :], np.int64)
            counts += np.bincount(new % buckets, minlength=buckets)
        before = part[len(part) - longest + 1 :] if longest > 1 else []
    return total, counts


def planes(values: np.ndarray) -> np.ndarray:
    """Bit k of all values as row k, packed into 64-bit words."""
    bits = int(values.max(initial=0)).bit_length()
    packed = np.zeros((bits, -(-len(values) // 64) * 8), np.uint8)
    packed[:, : -(-len(values) // 8)] = np.packbits((values >> np.arange(bits)[:, None]) & 1 == 1, axis=1)
    return packed.view(np.uint64)


class Gains:
    """Whole-number gains of all buckets as bit planes, for either sign."""

    def __init__(self, gains: np.ndarray):
        above, below = planes(np.maximum(gains, 0)), planes(np.maximum(-gains, 0))
        self.planes = np.concatenate([above, below])
        self.values = np.concatenate([1 << np.arange(len(above)), -(1 << np.arange(len(below)))]).astype(np.int64)

    def total(self, counts: np.ndarray) -> int:
        """The sum of count times gain over all buckets."""
        own = planes(counts)
        common = np.bitwise_count(own[:, None] & self.planes).sum(2, dtype=np.int64)
        return int((1 << np.arange(len(own))) @ common @ self.values)


def histogram(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of a whole text column by bucket; its size does not depend on the input's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += bucket_counts(text.as_py(), longest, buckets)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one more feature in each."""
    n, m = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * n / ((s + 1.0) * m))) for s, t in zip(corpus.tolist(), target.tolist())])


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, key: str = "doc_id", text: str = "text", target_text: str = "text",
    min_words: int = 20, seed: int = 7, longest: int = 2, buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, those like ``target`` first.

    Returns for every row doc_id, n_words, n_features, weight (0 without features), score and
    rank: 1, 2, 3 and so on for those drawn, else null. Equal scores go by key; rows that
    repeat a key have the same noise and separate ranks. Null texts have no words, a null
    key has noise like an empty one and comes first. Other columns are not looked at.
    """
    body = lambda frame, column: F.coalesce(frame[column].cast("string"), F.lit("")).cast("binary").alias("text")
    texts = docs.select(docs[key].alias("doc_id"), body(docs, text))
    gains = Gains(gains_of(histogram(texts.select("text"), longest, buckets), histogram(target.select(body(target, target_text)), longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n, counts = bucket_counts(value.as_py(), longest, buckets)
                features = int(counts.sum())
                rows.append((n, features, gains.total(counts) // features if features else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = checkpoint(weighed.withColumn("score", score).withColumn("fit", F.col("n_words") >= min_words))

    # Scores are whole numbers in a narrow range: a small table of counts places each of them,
    # and only rows of one score are put in order.
    sizes = scored.where("fit").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("score", F.lit(True).alias("fit"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"))
    drawn = scored.where("fit").count() * percent // 100
    inside = Window.partitionBy("fit", "score").orderBy("doc_id", "n_features", "weight")
    placed = scored.withColumn("place", F.row_number().over(inside)).join(sizes, ["fit", "score"], "left")
    rank = F.col("before") + F.col("place")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
