"""How the sources of a corpus differ in their words, per language.

Every term's share is compared between sources, and between a source and its whole
language. Terms that occur equally often in both are one cell: the measure is taken
once per cell, cells are ranked by it, and only those at the top are spelled out into
terms. Sources are compared on blocks of terms by whole arrays. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.ascii_words import LETTERS, word_table, words
from tractwise.session import checkpoint

TABLE = word_table(LETTERS)
#: Shares are whole numbers of this part.
PARTS = 10**9
#: Distinct terms that a task counts before it hands them on.
FLUSH = 400_000
#: Cells of a block of terms by sources.
BLOCK = 1 << 20


def share(count: Column, total: Column) -> Column:
    """A term's share of a group, smoothed by one more occurrence of every term."""
    exact = F.lit(PARTS).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", exact, total.cast("decimal(19,0)")) + 1


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same on arrays, by long division so that no product leaves 64 bits."""
    part, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        part = part * 1000 + more
    return part + 1


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) from (lang, source, text), already summed up per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in often.items():
                within = documents[lang, source]
                columns = [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())]
                columns.append(pa.array([within[t] for t in terms], pa.int64()))
                group = [pa.repeat(pa.scalar(g, pa.string()), len(terms)) for g in (lang, source)]
                yield pa.RecordBatch.from_arrays([*group, *columns], ["lang", "source", "term", "n", "documents"])

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen, own = set(), often[lang, source]
                held -= len(own)
                for part in words(text, TABLE):
                    own.update(part)
                    seen.update(part)
                documents[lang, source].update(seen)
                held += len(own)
                if held > FLUSH:
                    yield from rows()
                    often.clear()
                    documents.clear()
                    held = 0
        yield from rows()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def pair_sums(terms: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """(lang, source, item, value): the measure of each pair of sources, summed over blocks of terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(groups), len(groups)), np.int64) for lang, groups in totals.items()}
        places = {lang: {s: i for i, s in enumerate(groups)} for lang, groups in totals.items()}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                here = table.filter(pc.equal(table["lang"], lang))["groups"].to_pylist()
                total = np.array(list(totals[lang].values()), np.int64)
                step = max(1, BLOCK // len(total))
                for a in range(0, len(here), step):
                    counts = np.zeros((min(step, len(here) - a), len(total)), np.int64)
                    for i, groups in enumerate(here[a : a + step]):
                        for g in groups:
                            counts[i, places[lang][g["source"]]] = g["n"]
                    p = shares(counts, total)
                    for i in range(len(total)):
                        sums[lang][i] += ((p[:, i, None] - p) ** 2 // p).sum(0)
        for lang, found in sums.items():
            names = list(totals[lang])
            rows = [(lang, s, t, int(found[i, j])) for i, s in enumerate(names) for j, t in enumerate(names) if i != j]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "item", "value"])

    parts = terms.select("lang", "groups").mapInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = 3, top: int = 200
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares a source with each other one of its language, over all terms
    that occur in ``least_documents`` documents of the language. Part ``term`` holds the
    ``top`` terms that the source uses more than its language does. The value is
    (p - q)^2 / q, rounded down, of the shares in 10^9. Ranks go by falling value, then by
    item. Null columns are empty strings, and the empty language and source are groups like
    any other. Repeated rows count as documents of their own; other columns are not looked at.
    """
    spark = docs.sparkSession
    named = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    rows = named.select("lang", "source", F.col("text").cast("binary"))
    by_source = term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("groups")
    )
    terms = checkpoint(by_term.where(F.col("documents") >= least_documents).drop("documents"))

    entries = terms.select("lang", "term", "total", F.inline("groups"))
    sizes = {(r.lang, r.source): r.n for r in entries.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    kept = {r.lang: (r.n, r.v) for r in terms.groupBy("lang").agg(F.sum("total").alias("n"), F.count("*").alias("v")).collect()}
    totals = defaultdict(dict)
    for r in named.select("lang", "source").distinct().collect():
        totals[r.lang][r.source] = sizes.get((r.lang, r.source), 0) + kept.get(r.lang, (0, 0))[1]
    groups = [(n, s, total, sum(kept.get(n, (0, 0)))) for n, sources in totals.items() for s, total in sources.items()]
    known = spark.createDataFrame(groups, "lang string, source string, own long, whole long")

    others = known.select("lang", "source").join(known.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(pair_sums(terms, dict(totals)), ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    cell = ["lang", "source", "n", "total"]
    p, q = share(F.col("n"), F.col("own")), share(F.col("total"), F.col("whole"))
    cells = entries.groupBy(*cell).agg(F.count("*").alias("terms")).join(known, ["lang", "source"]).select(*cell, "terms", p.alias("p"), q.alias("q"))
    cells = cells.where("p > q").selectExpr(*cell, "terms", "(p - q) * (p - q) div q AS value")
    above = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rangeBetween(Window.unboundedPreceding, -1)
    leading = cells.withColumn("above", F.coalesce(F.sum("terms").over(above), F.lit(0))).where(F.col("above") < top)
    spelled = entries.join(leading.select(*cell, "value"), cell).select("lang", "source", F.col("term").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, frame: frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", spelled).where(F.col("rank") <= top))
