"""Toxic passages as maximum-scoring segments of a text.

Every word has a log-odds score: how much likelier it is in toxic documents than
in others, with Dirichlet priors from the whole labelled corpus. One linear scan
finds all disjoint segments of maximal score. By extreme-value theory the best
segment of a clean text of n words scores about log(n), so its score less log(n)
says how surprising the text is; labelled documents fix the scale. Stray words of
a long text are segments of their own and do not add up.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tractwise.llm.frames import without
from tractwise.llm.word_cache import WordCache
from tractwise.session import checkpoint

WORD = re.compile(r"[^\W\d_]+")
#: The score that stands for a text without any suspicious word.
NOTHING = -5.0
#: Labelled documents that a lexicon is learned from.
SAMPLE = 20_000
#: Words whose scores a process remembers.
KNOWN = 200_000
#: Distinct words that a task counts before it hands them on.
FLUSH = 200_000


def words_in(text: str) -> list[str]:
    return WORD.findall(text.lower())


def tokens_of(word: str) -> list[str]:
    """A word, and its beginnings of 4 to 7 letters, marked: insults take many endings."""
    return [word, *(word[:k] + "*" for k in range(4, min(len(word), 8)))]


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[float, int, int]]:
    """All maximal segments as (score, first word, last word) in one pass.

    ``places`` and ``scores`` hold the positive words; each word between two of
    them costs ``other`` (negative). A segment is kept with the sum before and
    behind it, and joins the nearest one on its left that it can improve. Each also
    knows the nearest one on its left that starts lower, so that no search goes
    through the same segments again.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum behind, first, last, nearest lower one
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total += other * (place - at)
        before, first = total, place
        total, at = total + score, place + 1
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((before, total, first, place, k))
                break
            before, _, first, _, lower = found[k]
            del found[k:]
            k = lower
    return [(b - a, first, last) for a, b, first, last, _ in found]


class Lexicon:
    """Scores of the words that point to toxic text, and the calibration of their sums."""

    def __init__(self, scores: dict[str, float], other: float, middle: float = 0.0, scale: float = 1.0):
        self.scores, self.other, self.middle, self.scale = scores, other, middle, scale
        self.known = WordCache(lambda words: [max((scores[t] for t in tokens_of(w) if t in scores), default=None) for w in words], KNOWN)

    def __reduce__(self):
        return Lexicon, (self.scores, self.other, self.middle, self.scale)

    def suspicious(self, text: str) -> tuple[list[int], list[float], int]:
        """Places and scores of the lexicon's words in a text, and the number of all words."""
        words = words_in(text)
        self.known.learn([words])
        got = list(map(self.known.__getitem__, words))
        places = [i for i, s in enumerate(got) if s is not None] if any(got) else []
        return places, [got[i] for i in places], len(words)

    def passages(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        places, scores, n = self.suspicious(text)
        return segments(places, scores, self.other), n

    def surprise(self, text: str) -> float:
        """What the best passage scores beyond the best that chance gives a text of this length."""
        found, n = self.passages(text)
        return max((s for s, _, _ in found), default=NOTHING) - math.log(n + 2)

    def probability(self, text: str) -> float:
        x = (self.surprise(text) - self.middle) / self.scale
        # The chance that no clean passage scores as much, with 0.5 at the middle.
        return math.exp(-math.log(2) * math.exp(-min(max(x, -30.0), 30.0)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = SAMPLE) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of their key.

    The bound holds for the fit alone. It lets the chosen keys go to every task, so
    that the documents are scanned once and only chosen texts are moved. Labels
    other than 0 and 1 and null keys are ignored.
    """
    sound = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label)
    chosen = sound.orderBy(F.xxhash64(key), key, label).limit(most)
    return checkpoint(docs.select(key, text).join(F.broadcast(chosen), key).select(text, label))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", prior: float = 100.0, least_z: float = 3.5, most: int = 50_000) -> Lexicon:
    """Learn a lexicon from rows with a text and a label of 0 or 1; others are ignored.

    Words are counted once per document; of near copies a few are counted. The prior
    gives each class ``prior`` documents like the whole corpus. Kept are the words
    whose log-odds lie ``least_z`` standard errors above 0, at most the ``most``
    surest: the size bound of the model. Without both classes no text is toxic.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(text).alias("t"), F.col(label).cast("int").alias("y"))
    # Near copies mostly share their lowest sentence hash: each family counts a few times, not thousands.
    sentences = F.filter(F.split("t", r"[.\n]\s*"), lambda x: x != "")
    family = F.coalesce(F.array_min(F.transform(sentences, lambda x: F.xxhash64(x))), F.lit(0))
    distinct = rows.withColumn("family", family).dropDuplicates(["y", "family"]).select("t", "y")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())

        def rows_of() -> pa.RecordBatch:
            words = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_pydict({"w": words, "n0": [seen[0][w] for w in words], "n1": [seen[1][w] for w in words]}, pa.schema([("w", pa.string()), ("n0", pa.int64()), ("n1", pa.int64())]))

        for batch in batches:
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[y].update({"", *itertools.chain.from_iterable(map(tokens_of, set(words_in(t))))})
                if len(seen[0]) + len(seen[1]) > FLUSH:
                    yield rows_of()
                    seen = (Counter(), Counter())
        yield rows_of()

    counts = distinct.mapInArrow(count, "w string, n0 long, n1 long").groupBy("w").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counts = counts.where("n1 >= 3 or w = ''").persist()
    total = counts.where("w = ''").first()
    if total is None or not total.n0 or not total.n1:
        counts.unpersist()
        return Lexicon({}, -1.0)
    share = (F.col("n0") + F.col("n1")) / (total.n0 + total.n1)
    odds = lambda n, size: F.log((n + prior * share) / (size + prior + 1 - n - prior * share))
    scored = counts.where("w <> ''").withColumn("s", odds(F.col("n1"), total.n1) - odds(F.col("n0"), total.n0))
    scored = scored.withColumn("z", F.col("s") / F.sqrt(1 / (F.col("n1") + prior * share) + 1 / (F.col("n0") + prior * share)))
    surest = scored.where((F.col("z") >= least_z) & (F.col("s") >= 2)).orderBy(F.desc("z"), "w").limit(most)
    scores = {r.w: r.s for r in surest.select("w", "s").collect()}
    counts.unpersist()
    return calibrated(Lexicon(scores, score_of_others(Lexicon(scores, -1.0), rows)), rows)


def score_of_others(lexicon: Lexicon, rows: DataFrame) -> float:
    """The log-odds of a word outside the lexicon, which is a little rarer in toxic texts.

    With it, suspicious words as dense as in toxic texts form one passage, and stray ones do not.
    """

    @pandas_udf("struct<known: long, words: long>")
    def sizes(texts: pd.Series) -> pd.DataFrame:
        found = [lexicon.suspicious(t) for t in texts]
        return pd.DataFrame({"known": [len(places) for places, _, _ in found], "words": [n for _, _, n in found]}, dtype="int64")

    table = rows.select(sizes("t").alias("s"), "y").groupBy("y").agg(F.sum("s.known").alias("known"), F.sum("s.words").alias("words")).collect()
    others = {r.y: (r.words - r.known + 1) / (r.words + 2) for r in table}
    return min(math.log(others[1] / others[0]), -0.001)


def calibrated(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Set the middle where the two classes' surprise is told apart best.

    Surprise is counted in steps of a quarter, so the counts stay small.
    """

    @pandas_udf("int")
    def step(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([int(min(400, max(-400, math.floor(4 * lexicon.surprise(t))))) for t in batch], dtype="int32")

    table = rows.select(step("t").alias("x"), "y").groupBy("x").agg(F.sum("y").alias("n1"), F.sum(1 - F.col("y")).alias("n0")).collect()
    clean, toxic = np.zeros(802), np.zeros(802)
    for r in table:
        clean[r.x + 400], toxic[r.x + 400] = r.n0, r.n1
    errors = (np.concatenate([[0], np.cumsum(toxic)]) / max(1, toxic.sum())) + (clean.sum() - np.concatenate([[0], np.cumsum(clean)])) / max(1, clean.sum())
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    middle = (best.min() + best.max()) / 2
    return Lexicon(lexicon.scores, lexicon.other, max((middle - 400) / 4, NOTHING), 1.0)  # no passage, not toxic


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability that a text is toxic as ``column`` (0 to 1, a double).

    Null and empty texts are scored as texts without toxic words. Rows are
    independent; an input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.probability(t) for t in batch], dtype="float64")

    return without(docs, [column]).withColumn(column, scored(F.coalesce(F.col(text), F.lit(""))))


def toxic_passages(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every significant toxic passage: its document, first and last word, and score."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @pandas_udf("array<struct<first: long, last: long, score: double>>")
    def found(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            passages, n = shared.value.passages(t)
            out.append([{"first": a, "last": b, "score": s} for s, a, b in passages if s > math.log(n + 2)])
        return pd.Series(out, dtype=object)

    passages = F.explode(found(F.coalesce(F.col(text), F.lit("")))).alias("p")
    return docs.select(F.col(key), passages).select(key, "p.first", "p.last", "p.score")
