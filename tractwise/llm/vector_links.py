"""Near-duplicate embeddings by an inverted multi-index.

The two halves of each unit vector are quantised by their own codebooks; every
pair of codes is a cell. A vector visits cells in rising order of how near they
can be to it, until the target recall is reached: how far that is follows from made-up
pairs that lie exactly at the least similarity, so real links are found more often. A link
counts for both vectors, whichever of them visits the other. All candidates are verified in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.components import components
from tractwise.session import checkpoint

#: Vectors that the codebooks are fitted on; they decide speed, not results.
SAMPLE = 20_000
#: Residents, and visitors, that one task holds of a cell; fuller cells are split.
CHUNK = 2048
GUESTS = 8192


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means from a fixed start."""
    centres = points[np.random.default_rng(3).choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def reach(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own code, and a lower bound of its squared distance to each code's region.

    The border between two regions is a plane; its distance follows from those to the centres.
    """
    far = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    own = np.argmin(far, 1)
    gaps = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(2), 1e-30))
    ahead = (far - far[np.arange(len(points)), own][:, None]) / (2 * gaps[own])
    bound = np.maximum(ahead, 0) ** 2
    bound[np.arange(len(points)), own] = 0
    return own, bound


def stopping_bound(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], least: float, recall: float) -> float:
    """The squared distance to which cells are visited, so that of two vectors at a cosine of
    ``least`` one visits the other's cell with probability ``recall``."""
    points = points[:5000]
    aside = np.random.default_rng(5).normal(size=points.shape)
    aside -= (aside * points).sum(1, keepdims=True) * points
    norm = np.sqrt((aside**2).sum(1, keepdims=True))
    moved = least * points + (1 - least**2) ** 0.5 * aside / np.where(norm > 0, norm, 1)
    half, row = len(books[0][0]), np.arange(len(points))
    gaps = np.zeros((2, len(points)))
    for part, book in ((slice(None, half), books[0]), (slice(half, None), books[1])):
        (own, far), (other, back) = reach(points[:, part], book), reach(moved[:, part], book)
        gaps += far[row, other], back[row, own]
    return float(np.quantile(gaps.min(0), recall, method="higher")) + 1e-9


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links (a, b) that connect what the given links connect."""
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[: len(a)], flat[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def in_parts(visits: DataFrame, chunk: int, guests: int) -> DataFrame:
    """Every cell's visits dealt out so that each visitor meets each resident in one (cell, chunk, block).

    A chunk holds about ``chunk`` residents and a block about ``guests`` visitors, however full
    the cell is. Residents visit their own cell too.
    """
    parts = lambda n, most: F.ceil(n / most).cast("int")
    full = visits.groupBy("cell").agg(parts(F.count_if("home"), chunk).alias("chunks"), parts(F.count("*"), guests).alias("blocks"))
    spread = visits.join(full.where("chunks > 0"), "cell")
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    residents = spread.where("home").withColumn("chunk", part("chunks", 1)).withColumn("block", each("blocks"))
    visitors = spread.withColumn("home", F.lit(False)).withColumn("chunk", each("chunks")).withColumn("block", part("blocks", 2))
    return residents.unionByName(visitors).drop("chunks", "blocks")


def link_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, recall: float = 0.98,
    per_cell: int = 200, chunk: int = CHUNK, guests: int = GUESTS,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors link at a cosine of ``least`` or more; a ``recall`` of 1 finds every link.
    Null or zero vectors and those with null or non-finite components link with nothing.
    Vectors of each length are searched by themselves. Equal vectors are searched once and
    count for each row. Keys are integers; repeated rows return once each. Other columns are
    not looked at.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.when(sound, values).alias("v"))
    distinct = checkpoint(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    narrow = vectors.schema[vector].dataType.elementType.typeName() == "float"
    sizes = [(r["d"], r["count"]) for r in distinct.groupBy(F.size("v").alias("d")).count().collect()]
    met = vectors.sparkSession.createDataFrame([], MET)
    for width, total in sizes:
        same = distinct.where(F.size("v") == width)
        met = met.unionByName(meetings(same, width, total, least, recall, per_cell, chunk, guests, np.float32 if narrow else np.float64))
    met = checkpoint(met)
    counts = met.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(met.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    found = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    out = rows.join(found, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


MET = "id long, n long, other long"


def meetings(distinct: DataFrame, width: int, total: int, least: float, recall: float, per_cell: int, chunk: int, guests: int, kind: type) -> DataFrame:
    """Numbers of links (id, n, id), and few links (id, 0, other) that connect what all links connect."""
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toPandas()["v"]
    points = unit(np.stack(sample))
    half = width // 2
    codes = int(min(len(points), max(1, (total / per_cell) ** 0.5)))
    books = codebook(points[:, :half].copy(), codes), codebook(points[:, half:].copy(), codes)
    radius = 2 - 2 * least + 1e-9
    if recall < 1:
        radius = min(radius, stopping_bound(points, books, least, recall))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch.column(0).flatten().to_numpy().reshape(-1, width)
            points = unit(raw)
            (own1, far1), (own2, far2) = reach(points[:, :half], books[0]), reach(points[:, half:], books[1])
            order1, order2 = np.argsort(far1, 1), np.argsort(far2, 1)
            row, cells = [], []
            for i in range(codes):  # nearest codes of one half first, each with the other half's nearest
                first = far1[np.arange(len(points)), order1[:, i]]
                live = np.flatnonzero(first <= radius)
                if not len(live):
                    break
                for j in range(codes):
                    live = live[first[live] + far2[live, order2[live, j]] <= radius]
                    if not len(live):
                        break
                    row.append(live)
                    cells.append(order1[live, i] * codes + order2[live, j])
            row, cells = np.concatenate(row), np.concatenate(cells)
            order = np.argsort(row, kind="stable")
            row, cells = row[order], cells[order]
            own = own1 * codes + own2
            seen = [c.astype(np.int64).tobytes() for c in np.split(cells, np.searchsorted(row, np.arange(1, len(points))))]
            packed = pa.array([p.tobytes() for p in raw.astype(kind)], pa.binary())
            at = pa.array(row)
            columns = [pa.array(cells), batch.column(1).take(at), batch.column(2).take(at), packed.take(at), pa.array(cells == own[row]), pa.array(own[row]), pa.array(seen, pa.binary()).take(at)]
            for part in range(0, len(row), 10_000):
                yield pa.RecordBatch.from_arrays([c.slice(part, 10_000) for c in columns], ["cell", "id", "copies", "v", "home", "own", "seen"])

    visits = checkpoint(distinct.select("v", "id", "copies").mapInArrow(visit, "cell long, id long, copies long, v binary, home boolean, own long, seen binary"))

    def meet(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy(zero_copy_only=False)
        ids, copies, own = table["id"].to_numpy(), table["copies"].to_numpy(), table["own"].to_numpy()
        points = unit(np.frombuffer(b"".join(table["v"].to_pylist()), kind).reshape(-1, width).astype(float))
        here, there = np.flatnonzero(home), np.flatnonzero(~home)
        seen = [np.frombuffer(x, np.int64) for x in table["seen"].take(pa.array(here)).to_pylist()]
        returned = np.concatenate([np.zeros(0, np.int64), *(i * codes**2 + s for i, s in enumerate(seen))])
        out = [(np.zeros(0, np.int64),) * 3]
        for a in range(0, len(there), CHUNK):
            part = there[a : a + CHUNK]
            close = points[part] @ points[here].T >= least
            close &= ids[part][:, None] != ids[here]
            g, h = np.nonzero(close)
            out.append((ids[part], close @ copies[here], ids[part]))
            # Residents that don't visit the guest's cell count the link here.
            once = ~np.isin(h * codes**2 + own[part][g], returned)
            out.append((ids[here], np.bincount(h[once], copies[part][g[once]], len(here)).astype(np.int64), ids[here]))
            x, y = forest(ids[part][g], ids[here][h])
            out.append((x, np.zeros(len(x), np.int64), y))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=["id", "n", "other"])

    return in_parts(visits, chunk, guests).groupBy("cell", "chunk", "block").applyInArrow(meet, MET).where("n > 0 or id <> other")


def unit(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, whatever their size."""
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.sqrt((points**2).sum(1, keepdims=True))
