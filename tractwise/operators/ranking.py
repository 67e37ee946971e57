"""Seeded hashing and exact positions within groups, without a hot task.

A window ordered over a whole group puts the group in one task; a group may
hold a third of all rows. Here each group is first cut into hash buckets: a
small table of bucket counts (groups x buckets rows) gives every bucket its
starting offset, and a row's position is that offset plus its rank inside
its own bucket, which holds about 1/buckets of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_53 = float(2**53)


def uniform(seed: int, *cols) -> Column:
    """A deterministic number in [0, 1) from the columns and a seed.

    Depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(2**53 - 1)).cast("double") / F.lit(TWO_53)


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sort_key: str,
    out: str = "position",
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """0-based position of each row within its group, ordered by
    ``order_cols`` then by ``sort_key`` (a number in [0, 1)).

    With ``weight``, a row stands for that many consecutive positions and its
    position is the first of them (the weights of the rows before it).

    ``order_cols`` must take few distinct values per group (they are part of
    the bucket table); ``sort_key`` should be unique, e.g. from :func:`uniform`
    over the row's identity. Rows with equal keys get distinct, arbitrary
    positions. The bucket table has at most groups x order values x buckets
    rows and is broadcast. By default there are four buckets per shuffle
    partition, so a group's work spreads over the whole cluster.
    """
    if buckets is None:
        buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols = list(group_cols), list(order_cols)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    bucket = "_bucket"
    keyed = df.withColumn(bucket, F.least(F.floor(F.col(sort_key) * buckets), F.lit(buckets - 1)).cast("int"))
    cells = group_cols + order_cols + [bucket]
    counts = keyed.groupBy(*cells).agg(F.sum(w).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(*(order_cols + [bucket])).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = (
        Window.partitionBy(*cells)
        .orderBy(F.col(sort_key), *[F.col(c) for c in df.columns if c != sort_key])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(F.broadcast(offsets), cells, "inner")
        .withColumn(out, (F.col("_offset") + F.coalesce(F.sum(w).over(inside), F.lit(0))).cast("long"))
        .drop(bucket, "_offset")
    )


def group_sizes(df: DataFrame, group_cols: Sequence[str], out: str = "group_size") -> DataFrame:
    """Rows per group, to attach to a positioned frame (one small aggregate)."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out))


def explode_counts(
    df: DataFrame, count_col: str, index_col: str = "sample", chunk: int = 4096, max_count: int | None = None
) -> DataFrame:
    """One row per ``(row, i)`` with ``0 <= i < count``.

    A row asking for millions of copies is first cut into chunks of at most
    ``chunk`` indices, and the chunks are spread over tasks before each is
    expanded, so no single task generates one row's whole output. When the
    caller knows that no count exceeds one chunk (``max_count``), rows are
    expanded where they are, without a shuffle.
    """
    n = F.col(count_col)
    if max_count is not None and max_count <= chunk:
        return df.where(n > 0).withColumn(
            index_col, F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - F.lit(1).cast("long")))
        )
    chunks = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
        .repartition(F.col("_chunk"), *[F.col(c) for c in df.columns])
    )
    start = F.col("_chunk") * F.lit(chunk).cast("long")
    end = F.least(start + F.lit(chunk).cast("long"), n.cast("long")) - F.lit(1).cast("long")
    return chunks.withColumn(index_col, F.explode(F.sequence(start, end))).drop("_chunk")
