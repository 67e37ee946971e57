"""Namespaces, tables and views in the Spark catalog, and metadata listings.

Tables are written as Parquet under the namespace's location and registered
with an explicit path. Every write replaces the whole table (or, for
:func:`replace_partition`, one partition), so a rerun, or a run restarted
after a stop, ends with the same rows and never appends a second copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import q
from ..spec import KEY, MARTS_DB, STAGING_DB


def ensure_namespaces(spark: SparkSession, names: Iterable[str] = (STAGING_DB, MARTS_DB)) -> None:
    """Create each namespace when it is missing."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(name)}")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE {q(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info["Location"].rstrip("/")


def new_table_path(spark: SparkSession, namespace: str, table: str) -> str:
    """A folder for one build of a table that no other build uses."""
    return f"{namespace_location(spark, namespace)}/{table}/{uuid.uuid4()}"


MADE_FROM = "tractwise.made_from"


def delivery_mark(sources, names: Sequence[str]) -> str:
    """A short text that changes whenever a file of these source tables does.

    Lists names, sizes and times of the files; none is opened.
    """
    spark = sources.spark
    paths = [sources.path(n) for n in names] if sources.folder else [f for n in names for f in sources.read(n).inputFiles()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
    marks = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark"))
    found = marks.agg(F.count("*").alias("n"), F.sum("mark").alias("total")).first()
    return f"{found['n']}:{found['total']}"


def current_table(spark: SparkSession, namespace: str, table: str, made_from: str) -> bool:
    """Whether a table was last built, as a whole, from the delivery with this mark."""
    if not table_exists(spark, namespace, table):
        return False
    rows = spark.sql(f"SHOW TBLPROPERTIES {q(namespace)}.{q(table)}").collect()
    return {r[0]: r[1] for r in rows}.get(MADE_FROM) == made_from


def _note_origin(spark: SparkSession, namespace: str, table: str, made_from: str) -> None:
    spark.sql(f"ALTER TABLE {q(namespace)}.{q(table)} SET TBLPROPERTIES ('{MADE_FROM}' = '{made_from}')")


def materialize_table(
    df: DataFrame,
    namespace: str,
    table: str,
    partition_by: Sequence[str] = (),
    made_from: str = "",
) -> DataFrame:
    """Replace a table with the rows of ``df`` and return the table.

    ``made_from`` is the mark of the delivery that the rows come from; with it, later
    jobs can tell whether the table is current.

    The namespace is created when missing. Every build writes a new folder and
    then points the table at it. Frames read from an earlier build stay valid: its
    files are left in place until the owner of the warehouse clears them.
    """
    spark = df.sparkSession
    ensure_namespaces(spark, [namespace])
    writer = df.write.mode("overwrite").format("parquet").option("path", new_table_path(spark, namespace, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{q(namespace)}.{q(table)}")
    _note_origin(spark, namespace, table, made_from)
    return spark.table(f"{q(namespace)}.{q(table)}")


def replace_partition(df: DataFrame, namespace: str, table: str, column: str, value: int) -> None:
    """Replace the rows of one partition value of a partitioned table.

    Rows of other partition values stay as they are. The partition is emptied
    even when ``df`` has no rows. ``df`` holds the table's other columns. The rows go to
    a new folder, and the table is pointed at it once they are complete.
    """
    spark = df.sparkSession
    name, part = f"{q(namespace)}.{q(table)}", f"PARTITION ({q(column)} = {int(value)})"
    schema = spark.table(name).schema
    path = f"{new_table_path(spark, namespace, table)}/{column}={int(value)}"
    df.select(*[F.col(q(f.name)).cast(f.dataType) for f in schema if f.name != column]).write.parquet(path)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{path}'")
    _note_origin(spark, namespace, table, "")
    spark.catalog.refreshTable(name)


def read_partitions(spark: SparkSession, namespace: str, table: str, column: str) -> DataFrame:
    """A table partitioned by one integer column, as it stands now.

    The frame names the partitions' folders, so it keeps its rows when a partition is
    replaced later. A filter on the column leaves out whole folders.
    """
    name = f"{q(namespace)}.{q(table)}"
    now = spark.table(name)
    frames = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        value = int(row[0].split("=")[1])
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({q(column)} = {value})").collect()
        folder = next(r[1] for r in about if r[0] == "Location")
        files = spark.read.schema(T.StructType([f for f in now.schema if f.name != column])).parquet(folder)
        constant = F.nullif(F.lit(value), F.lit(value + 1)).cast(now.schema[column].dataType)  # nullable, as in the table
        frames.append(files.withColumn(column, constant).select(*now.columns))
    return _union_all(frames) if frames else now


def publish_view(spark: SparkSession, namespace: str, name: str, sql: str) -> DataFrame:
    """Create or replace a named, unmaterialised SQL view and return it."""
    ensure_namespaces(spark, [namespace])
    spark.sql(f"CREATE OR REPLACE VIEW {q(namespace)}.{q(name)} AS {sql}")
    return spark.table(f"{q(namespace)}.{q(name)}")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def snapshot_tables(sources, names: Sequence[str], namespace: str = STAGING_DB) -> DataFrame:
    """Copy tables whole and unchanged into a namespace, replacing old copies.

    Also makes sure both model namespaces exist. Returns one row per copy with
    ``table_name`` and ``row_count``, counted on the written copy. The counts are
    finished values, so later copies don't change them.
    """
    spark = sources.spark
    ensure_namespaces(spark, [STAGING_DB, MARTS_DB, namespace])
    for name in names:
        materialize_table(sources.read(name), namespace, name.lower())
    counts = [(name.lower(), spark.table(f"{q(namespace)}.{q(name.lower())}").count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_inventory(
    spark: SparkSession, pattern: str | None = None, namespaces: Sequence[str] = (STAGING_DB, MARTS_DB)
) -> DataFrame:
    """Tables and views of the namespaces, optionally only names matching a
    case-insensitive SQL LIKE pattern (``%`` any run, ``_`` one character)."""
    schema = "namespace string, table_name string"
    frames = []
    for ns in namespaces:
        if not spark.catalog.databaseExists(ns):
            continue
        listing = spark.sql(f"SHOW TABLES IN {q(ns)}").where(~F.col("isTemporary"))
        frames.append(listing.select(F.lit(ns).alias("namespace"), F.lower("tableName").alias("table_name")))
    if not frames:
        return spark.createDataFrame([], schema)
    out = _union_all(frames)
    if pattern is not None:
        out = out.where(F.col("table_name").ilike(pattern))
    return out.orderBy("namespace", "table_name")


def _schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("ordinal_position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def column_inventory(df: DataFrame, prefix: str = "") -> DataFrame:
    """Columns of a table in stored order, optionally only names starting with
    ``prefix`` (case-sensitive), with their 1-based position and type name."""
    out = _schema_frame(df.sparkSession, df)
    if prefix:
        out = out.where(F.col("column_name").startswith(prefix))
    return out.orderBy("ordinal_position")


def series_prefixes(df: DataFrame, key: str = KEY, width: int = 6) -> DataFrame:
    """Distinct leading ``width`` characters of the column names, key excluded."""
    names = _schema_frame(df.sparkSession, df).where(F.col("column_name") != key)
    return names.select(F.substring("column_name", 1, width).alias("series_prefix")).distinct().orderBy("series_prefix")


def vintage_schema_diff(columns_by_subject: Mapping[str, Mapping[int, Sequence[str]]], spark: SparkSession) -> DataFrame:
    """Columns found in only one of two vintages of each subject.

    ``columns_by_subject`` maps a subject to ``{year: column names}`` for
    exactly two years. Names compare case-sensitively.
    """
    rows = []
    for subject, by_year in columns_by_subject.items():
        (y1, c1), (y2, c2) = sorted(by_year.items())
        s1, s2 = set(c1), set(c2)
        for name in sorted(s1 ^ s2):
            rows.append((subject, name, name in s1, name in s2))
    schema = T.StructType(
        [
            T.StructField("subject", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present_2019", T.BooleanType(), False),
            T.StructField("present_2020", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


class MissingColumnsError(ValueError):
    """A source table lacks columns that the build reads."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = {t: list(c) for t, c in missing.items()}
        detail = "; ".join(f"{t}: {', '.join(c)}" for t, c in self.missing.items())
        super().__init__(f"required columns missing: {detail}")


def required_column_check(sources, required: Mapping[str, Sequence[str]], strict: bool = True) -> DataFrame:
    """One row per required (table, column) with whether the table has it.

    Names must match exactly, case included. With ``strict`` the check raises
    :class:`MissingColumnsError` naming every missing column, so a build that
    runs it first stops before writing anything.
    """
    rows, missing = [], {}
    for table, cols in required.items():
        present = set(sources.columns(table))
        for c in cols:
            rows.append((table, c, c in present))
            if c not in present:
                missing.setdefault(table, []).append(c)
    if strict and missing:
        raise MissingColumnsError(missing)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return sources.spark.createDataFrame(rows, schema)
