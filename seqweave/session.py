"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "seqweave", cores: int | str = "*",
                  shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs are written for (tests, laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only when it is unset (a
    local session) a fresh private folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="seqweave-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder, for output that the caller gave no place."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame with
    short lineage, so lost executors recompute from the checkpoint, not the scan."""
    checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df, *cols, factor: int = 4):
    """Repartition ``df`` by ``cols`` into ``factor`` x the cluster's default parallelism
    partitions.  Used before CPU-heavy steps (explodes, Arrow batches), where adaptive
    coalescing of a small shuffle would otherwise leave most cores idle; an explicit
    partition count is kept by the planner."""
    n = df.sparkSession.sparkContext.defaultParallelism * factor
    return df.repartition(n, *cols)
