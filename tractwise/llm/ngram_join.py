"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

A document's n-grams are ordered rarest first. Two documents that are similar
enough share one of the first few, so only documents that meet there are
compared, after filters on size, position and the spread of what follows. Groups
of copies stay linear: equal sets are one member, every member of a group is first
compared with one pivot, and only members that this leaves in different
components are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm import fingerprints
from tractwise.llm.frames import release_shuffles
from tractwise.llm.recurrence import BLOCK, MESSAGE, by_range, codes_of, count_codes, in_blocks, joined, messages, runs, texts_of
from tractwise.operators.components import components
from tractwise.session import checkpoint, saved

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BINS = 16
SETS = "doc_id long, n long, set_a long, set_b long, first int, last int, bins array<int>, grams array<long>"
#: Spare bits of the shortened fingerprints by which n-grams are counted. Counts only order
#: n-grams, so that one in 256 rare ones shares its count with another does no harm.
SPARE = 8


def gram_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts: text number and fingerprint, ascending.

    A text with fewer words has its whole word sequence as its only n-gram.
    """
    owners, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in runs(texts):
        data, starts = joined(texts[a:b])
        at, _, words = fingerprints.words(LOWER[data])
        doc = np.searchsorted(starts, at, "right") - 1
        n = max(0, len(words) - length + 1)
        whole = np.flatnonzero(doc[:n] == doc[length - 1 : length - 1 + n])
        owner, gram = doc[whole], fingerprints.windows(words, length)[whole]
        counts = np.bincount(doc, minlength=b - a)
        first = np.cumsum(counts) - counts
        for size in range(1, length):
            short = np.flatnonzero(counts == size)
            owner = np.concatenate([owner, short])
            gram = np.concatenate([gram, fingerprints.windows(words, size)[first[short]] ^ np.uint64(size)])
        order = np.lexsort((gram, owner))
        owner, gram = owner[order], gram[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1])
        owners.append(owner[new] + a)
        grams.append(gram[new])
    return np.concatenate(owners), np.concatenate(grams)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 75, block_bytes: int = 8 << 20
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when the Jaccard similarity of their sets of ``length``-word
    n-grams (A-Z in lower case) is ``percent`` or more; component_id is the smallest
    key (an integer) reachable by links. Null texts and texts without words have
    empty sets and link with nothing. Repeated rows return once each, in one
    component. Other columns are not looked at.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    sets = described(docs, length, percent, block_bytes)
    release_shuffles(docs.sparkSession)
    same = ["n", "set_a", "set_b"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("component"))
    leaders = sets.where("first < last").join(classes.withColumnRenamed("component", "doc_id"), [*same, "doc_id"], "left_semi")
    linked = linked_components(checkpoint(leaders), percent).withColumnRenamed("component", "far")
    resolved = classes.join(linked, classes.component == linked.node, "left").select(*same, F.coalesce("far", "component").alias("component"))
    return sets.select("doc_id", *same).join(resolved, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def described(docs: DataFrame, length: int, percent: int, block_bytes: int) -> DataFrame:
    """Each document's n-grams, rarest first, where any that it has to share is shared."""
    blocked, buckets = in_blocks(docs, "doc_id", "__text", block_bytes)
    # There are fewer n-grams than bytes.
    bits = min(64, (buckets * block_bytes).bit_length() + SPARE)
    counted = ~np.uint64((1 << (64 - bits)) - 1)

    def ask(group: tuple, table: pa.Table) -> pa.Table:
        _, grams = gram_sets(texts_of(table, "__text"), length)
        keys, counts = np.unique(grams & counted, return_counts=True)
        return messages(group[0].as_py(), keys, counts, by_range(keys, buckets))

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        owner, grams = gram_sets(texts_of(table, "__text"), length)
        seen = codes_of(answers)[np.unique(grams & counted, return_inverse=True)[1]]
        order = np.lexsort((grams, seen, owner))
        grams, seen = grams[order], seen[order]
        n = np.bincount(owner, minlength=table.num_rows)
        ends = np.cumsum(n)
        rows = {name.split()[0]: [] for name in SETS.split(", ")}
        for doc_id, size, end in zip(table["doc_id"].to_pylist(), n.tolist(), ends.tolist()):
            own, often = grams[end - size : end], seen[end - size : end]
            # The n-grams to meet at: the first ones, less those that no other document has.
            last = size - -(-size * percent // 100) + 1 if size else 0
            first = int(np.searchsorted(often[:last], 1))
            rows["doc_id"].append(doc_id)
            rows["n"].append(size)
            rows["set_a"].append(int(own.sum(dtype=np.uint64).view(np.int64)))
            rows["set_b"].append(int(fingerprints.mixed(own).sum(dtype=np.uint64).view(np.int64)))
            rows["first"].append(first)
            rows["last"].append(last)
            rows["bins"].append(np.bincount((own & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS).astype(np.int32) if first < last else [])
            rows["grams"].append(own.view(np.int64) if first < last else [])
        kinds = [pa.int64()] * 4 + [pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(rows[c], k) for c, k in zip(rows, kinds)], names=list(rows))

    answers = count_codes(blocked.groupBy(BLOCK).applyInArrow(ask, MESSAGE))
    return checkpoint(blocked.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(describe, SETS))


def linked_components(leaders: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all documents that have links."""
    prefix = F.posexplode(F.slice("grams", F.col("first") + 1, F.col("last") - F.col("first"))).alias("i", "gram")
    entries = leaders.select("doc_id", "n", "first", prefix).select("gram", "doc_id", "n", (F.col("first") + F.col("i")).alias("place"))
    pivots = entries.groupBy("gram").agg(F.min(F.struct("doc_id", "n", "place")).alias("p"), F.count("*").alias("members")).where("members > 1")
    with_pivot = entries.join(pivots.drop("members"), "gram")
    near = with_pivot.select(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b"), *_sizes("p.n", "n", "p.place", "place"))
    found = saved(components(verified(_may_link(near.where("a <> b"), percent), leaders, percent)))
    found = found.withColumnRenamed("node", "doc_id")

    # What is left: members of one gram in different components, seen from those outside the pivot's.
    placed = entries.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("doc_id", "component"))["component"].alias("main"))
    mixed = mixed.where("low < high").select("gram", "main")
    members = checkpoint(placed.join(mixed, "gram"))
    minor = members.where("component <> main").toDF("gram", *[f"{c}_b" for c in members.columns[1:]])
    rest = members.join(minor, "gram").where("component <> component_b and (component = main or doc_id < doc_id_b)")
    rest = rest.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"), *_sizes("n", "n_b", "place", "place_b"))

    # Later links join whole components, so only those are put together.
    late = saved(verified(_may_link(rest, percent), leaders, percent))
    ends = late.select(F.col("a").alias("doc_id")).union(late.select("b")).distinct()
    nodes = found.join(ends, "doc_id", "full").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    between = late.join(nodes.toDF("a", "left"), "a").join(nodes.toDF("b", "right"), "b").selectExpr("left a", "right b")
    merged = components(between).toDF("component", "far")
    return nodes.join(merged, "component", "left").select(F.col("doc_id").alias("node"), F.coalesce("far", "component").alias("component"))


def _sizes(n: str, m: str, at: str, to: str) -> list:
    return [F.col(n).alias("n"), F.col(m).alias("m"), F.col(at).alias("at"), F.col(to).alias("to")]


def _may_link(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs that pass the size filter and the position filter.

    At the first n-gram that a pair shares, what follows must still hold the
    overlap that the similarity asks for.
    """
    similar = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    room = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("to")) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    return pairs.where(similar & room).select("a", "b").distinct()


def verified(pairs: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, each compared once.

    The suffix filter comes first: counts of the n-grams by bins bound the overlap.
    """
    side = lambda s: leaders.select(F.col("doc_id").alias(s), F.struct("n", "bins", "grams").alias(f"{s}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    most = F.aggregate(F.zip_with("a_set.bins", "b_set.bins", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    total = F.col("a_set.n") + F.col("b_set.n")
    enough = lambda overlap: overlap * (100 + percent) >= total * percent
    shared = F.when(enough(most), F.size(F.array_intersect("a_set.grams", "b_set.grams"))).otherwise(F.lit(0))
    return both.where(enough(shared)).select("a", "b")
