"""Session helpers: reliable checkpoints in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    ``spark.checkpoint.dir`` names a folder shared by the cluster; it is read
    from the session. Only where it is unset, a folder under the warehouse
    location is used, which is shared storage whenever the tables are.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so a lost executor recomputes from the saved files, not from the sources."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Unlike a checkpoint, which passes on the size that was estimated for its plan, the
    result has its real size. Loops of joins need that: estimates multiply in every turn.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/saved-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
