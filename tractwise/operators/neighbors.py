"""Exact k nearest neighbours of low-dimensional points.

Space is cut into cells of about equally many points, by a tree of planes fitted on a
bounded sample. Each cell is searched by itself, which gives every point a short list
and a radius that its true neighbours lie within. Only points whose radius reaches
beyond their cell visit the cells next door, and the short lists are merged. So a dense
cluster spreads over many cells, a far outlier costs a few visits, and no group ever
holds more than a cell. Inside a cell the same two steps run on whole arrays.

Callers collapse equal points first; a weight says how many rows share one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

#: Points that the cell borders are fitted on; they decide balance, not results.
SAMPLE = 50_000
#: Points compared at a time with those of one leaf.
SLICE = 4096


def planes(points: np.ndarray, most: int, numbers: Iterator[int] | None = None) -> tuple | int:
    """A tree of cuts until a leaf holds at most ``most`` points: (axis, cut, low side, high side) or a leaf number."""
    numbers = numbers or itertools.count()
    if len(points) <= most:
        return next(numbers)
    axis = int(np.argmax(np.ptp(points, axis=0)))
    values = points[:, axis]
    cut = np.partition(values, len(values) // 2)[len(values) // 2]
    if cut == values.max():  # many points on one plane: both sides must get some
        below = values[values < cut]
        if not len(below):
            return next(numbers)
        cut = below.max()
    low = values <= cut
    return axis, float(cut), planes(points[low], most, numbers), planes(points[~low], most, numbers)


def reached(tree: tuple | int, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the points whose ball may touch it; with radius 0, the points inside it."""
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, low, high = node
        beyond = points[rows, axis] - cut
        todo.append((low, rows[beyond <= radius[rows]]))
        todo.append((high, rows[beyond > -radius[rows]]))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(2))


def nearest(queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest points within each query's radius: query, point and distance, nearest first."""
    tree = planes(points, max(64, 4 * k))
    inside = dict(reached(tree, points, np.zeros(len(points))))
    bound = radius.copy()
    spread = points[np.linspace(0, len(points) - 1, min(len(points), 4 * k)).astype(int)]
    for leaf, rows in reached(tree, queries, np.zeros(len(queries))):
        for part in np.array_split(rows, len(rows) // SLICE + 1):
            near = points[inside[leaf]] if len(inside[leaf]) >= k else spread
            if len(near) >= k:
                bound[part] = np.minimum(bound[part], np.partition(distances(queries[part], near), k - 1, 1)[:, k - 1])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for leaf, rows in reached(tree, queries, bound):
        for part in np.array_split(rows, len(rows) // SLICE + 1):
            gaps = distances(queries[part], points[inside[leaf]])
            row, at = np.nonzero(gaps <= bound[part][:, None])
            found.append((part[row], inside[leaf][at], gaps[row, at]))
    row, at, gap = map(np.concatenate, zip(*found))
    order = np.lexsort((at, gap, row))
    row, at, gap = row[order], at[order], gap[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], at[kept], gap[kept]


def nearest_neighbours(points: DataFrame, point_id: str, features: Sequence[str], weight: str, k: int, max_per_cell: int = 20_000) -> DataFrame:
    """The k nearest other points of every point, multiplicities counted.

    ``points`` holds distinct points: an id (long), coordinates and a positive integer
    weight. A point's own other copies are neighbours at distance 0. Returns
    ``(point_id, neighbour_id, neighbour_weight, distance)``, where the weights of one
    point's rows add up to ``min(k, total weight - 1)``; ties at the k-th distance are
    broken by neighbour id.
    """
    spark = points.sparkSession
    d = len(features)
    points = points.select(F.col(point_id).cast("long").alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("at"), F.col(weight).cast("long").alias("weight"))
    size = points.agg(F.count("*").alias("n"), F.coalesce(F.sum("weight"), F.lit(0)).alias("total")).first()
    wanted = int(min(k, size["total"] - 1))
    if wanted <= 0:
        return spark.createDataFrame([], f"{point_id} long, neighbour_id long, neighbour_weight long, distance double")
    sample = np.array([r["at"] for r in points.orderBy(F.xxhash64("id")).limit(SAMPLE).select("at").collect()])
    tree = planes(sample, max(4, max_per_cell * len(sample) // size["n"]))
    # A point is its own nearest one, so it looks for one more.
    most = wanted + 1

    def coordinates(column) -> np.ndarray:
        return pa.concat_arrays(column.chunks if isinstance(column, pa.ChunkedArray) else [column]).flatten().to_numpy().reshape(-1, d)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = coordinates(batch.column("at"))
            cell = np.zeros(len(at), np.int64)
            for leaf, rows in reached(tree, at, np.zeros(len(at))):
                cell[rows] = leaf
            yield batch.append_column("cell", pa.array(cell))

    kinds = "id long, neighbour_id long, neighbour_weight long, distance double"
    names = ["id", "neighbour_id", "neighbour_weight", "distance", "cell", "at"]

    def search(queries: pa.Table, radius: np.ndarray, table: pa.Table) -> list[np.ndarray]:
        row, at, gap = nearest(coordinates(queries["at"]), radius, coordinates(table["at"]), most)
        return [queries["id"].to_numpy()[row], table["id"].to_numpy()[at], table["weight"].to_numpy()[at], gap]

    def at_home(table: pa.Table) -> pa.Table:
        """The short list of each point, and its visits to other cells: a visit has no neighbour, and its distance is the radius."""
        table = table.sort_by("id")
        found = search(table, np.full(len(table), np.inf), table)
        ids, at = table["id"].to_numpy(), coordinates(table["at"])
        last = np.searchsorted(found[0], ids, "right") - 1
        full = last - np.searchsorted(found[0], ids) + 1 == most
        radius = np.where(full, found[3][last], np.inf)
        own = table["cell"][0].as_py()
        visits = [(rows, np.full(len(rows), leaf)) for leaf, rows in reached(tree, at, radius) if leaf != own]
        rows, cells = map(np.concatenate, zip(*visits)) if visits else (np.zeros(0, np.int64),) * 2
        lists = pa.table([*map(pa.array, found), pa.nulls(len(found[0]), pa.int64()), pa.nulls(len(found[0]), pa.list_(pa.float64()))], names)
        none = pa.nulls(len(rows), pa.int64())
        return pa.concat_tables([lists, pa.table([pa.array(ids[rows]), none, none, pa.array(radius[rows]), pa.array(cells), table["at"].take(pa.array(rows)).cast(pa.list_(pa.float64()))], names)])

    def next_door(visitors: pa.Table, table: pa.Table) -> pa.Table:
        if not len(visitors) or not len(table):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names[:4])
        return pa.table([*map(pa.array, search(visitors, visitors["distance"].to_numpy(), table.sort_by("id")))], names[:4])

    placed = checkpoint(points.mapInArrow(place, "id long, at array<double>, weight long, cell long"))
    home = checkpoint(placed.groupBy("cell").applyInArrow(at_home, f"{kinds}, cell long, at array<double>"))
    visits = home.where("neighbour_id is null").select("id", "distance", "cell", "at")
    abroad = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(next_door, kinds)
    lists = home.where("neighbour_id is not null").select(*names[:4]).unionByName(abroad)

    order = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    short = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    others = short.withColumn("neighbour_weight", F.col("neighbour_weight") - (F.col("neighbour_id") == F.col("id")).cast("long"))
    before = F.coalesce(F.sum("neighbour_weight").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    merged = others.withColumn("before", before).where((F.col("neighbour_weight") > 0) & (F.col("before") < wanted))
    left = F.least("neighbour_weight", F.lit(wanted) - F.col("before")).cast("long")
    return merged.select(F.col("id").alias(point_id), "neighbour_id", left.alias("neighbour_weight"), "distance")
