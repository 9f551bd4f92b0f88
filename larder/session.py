"""Session helpers: a configured SparkSession and a shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "larder", checkpoints: str | None = None
) -> SparkSession:
    """A session with UTC time, AQE and no web UI, suitable for batch jobs and tests.

    ``checkpoints``: the shared folder for intermediate tables, where no setting names one.
    """
    builder = SparkSession.builder
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A folder set with ``SparkContext.setCheckpointDir`` wins; otherwise the setting
    ``spark.checkpoint.dir`` names it. Executors, which can be lost, must all reach it, so
    there is no machine-local default: without either setting this raises a RuntimeError.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "This job keeps intermediate tables: set spark.checkpoint.dir, or call "
            "SparkContext.setCheckpointDir, with a folder that the driver and all executors share."
        )
    context.setCheckpointDir(folder)
    return context.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for a job's intermediate tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a fresh folder under the checkpoint root and read back.

    The table outlives lost executors, cuts the lineage and tells the planner its size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed when the block ends.

    Whatever is computed from them must be stored or collected by then.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(scratch_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For short rows such as ids that are joined to a far larger table; counts ``df``, so pass a
    stored one.
    """
    return F.broadcast(df) if df.count() <= rows else df


def lookup_hint(df: DataFrame, rows: int = 300_000) -> str:
    """The hint for ``df`` in a join with a table that has many rows for each of its own.

    The planner judges tables by their files, so it takes one whose rows were multiplied, or that is
    stored in little room, for small, and would send it whole to every task. Here only ``df`` may be
    sent, if it has at most ``rows`` rows. Counts ``df``, so pass a stored one.
    """
    return "broadcast" if df.count() <= rows else "merge"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by pandas UDFs).

    When the workers cannot already import it (it is not installed on them), the
    package is zipped once per driver process and added with ``addPyFile``, which
    Spark distributes to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="larder-pkg-")
    archive = os.path.join(out_dir, "larder.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
