"""Writing the results of a job: several tables and reports that appear together or not at all.

Each run writes to a folder of its own below the job's. Only when all of its tables are there does
a small file name them, and readers go by the newest such file. A run that fails or is interrupted
therefore changes nothing for readers, and readers of the run before are not disturbed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from larder.session import stored

FORMATS = ("parquet", "csv", "json")
#: Session settings: the folder for results of named jobs, and the format of tables that don't have one in their name.
FOLDER, FORMAT = "spark.larder.output.dir", "spark.larder.output.format"
_busy: ContextVar[bool] = ContextVar("busy", default=False)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _flat(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON, which CSV files can hold."""
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    return df.withColumns({c: F.to_json(F.col(f"`{c}`")) for c in nested}) if nested else df


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], default: str = "parquet") -> str:
    """Writes ``tables`` below ``folder`` and makes them its current ones; returns where they lie.

    A name may end in .parquet, .csv (with a header) or .json (a document for each row), otherwise the
    format is ``default``. What earlier runs wrote stays in place. If a table can't be written, this
    run's files are removed and the error is raised.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder.rstrip('/')}/{run}"
    formats = {}
    try:
        for name, df in tables.items():
            stem, _, kind = name.rpartition(".")
            stem, kind = (stem, kind) if kind in FORMATS else (name, default)
            writer = (_flat(df) if kind == "csv" else df).write
            (writer.option("header", True) if kind == "csv" else writer).format(kind).save(f"{path}/{stem}")
            formats[stem] = kind
    except BaseException:
        system, place = _file_system(spark, path)
        system.delete(place, True)
        raise
    system, ready = _file_system(spark, f"{path}/_tables.json")
    out = system.create(ready)
    out.write(bytearray(json.dumps(formats).encode()))
    out.close()
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_runs/{run}")
    system.mkdirs(done.getParent())
    if not system.rename(ready, done):
        raise OSError(f"could not make {path} current")
    return path


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as the newest complete run in ``folder`` wrote it."""
    system, place = _file_system(spark, f"{folder.rstrip('/')}/_runs")
    runs = sorted(s.getPath().getName() for s in system.listStatus(place) if not s.getPath().getName().startswith(".")) if system.exists(place) else []
    if not runs:
        raise FileNotFoundError(f"no complete run in {folder}")
    formats = json.loads(spark.read.text(f"{folder.rstrip('/')}/_runs/{runs[-1]}", wholetext=True).first()[0])
    reader = spark.read.option("header", True).option("inferSchema", True) if formats[name] == "csv" else spark.read
    return reader.format(formats[name]).load(f"{folder.rstrip('/')}/{runs[-1]}/{name}")


def long_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each metric: keys, metric and value."""
    values = [c for c in df.columns if c not in keys]
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in values]).unpivot(keys, values, "metric", "value")


Extra = Callable[[SparkSession, str, DataFrame], DataFrame | dict[str, DataFrame]]


def delivers(**extras: Extra) -> Callable:
    """Lets a job (spark, folder of tables) -> DataFrame write its result where the session says.

    With the setting ``spark.larder.output.dir`` the job's result is written to a folder of the job's
    name there, along with ``extras``: a further table, or several by name, made from (spark, folder of
    tables, result). Two underscores in an extra's name stand for a dot, as in ``metrics__json``. Jobs
    that a writing job calls write nothing of their own. Without the setting a job only returns its result.
    """

    def wrap(job: Callable[[SparkSession, str], DataFrame]):
        @wraps(job)
        def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
            folder = spark.conf.get(FOLDER, None)
            if not folder or _busy.get():
                return job(spark, root, *args, **kwargs)
            token = _busy.set(True)
            try:
                result = stored(job(spark, root, *args, **kwargs), job.__name__)
                more = {}
                for name, make in extras.items():
                    made = make(spark, root, result)
                    more |= made if isinstance(made, dict) else {name.replace("__", "."): made}
                publish(spark, f"{folder.rstrip('/')}/{job.__name__}", {job.__name__: result} | more, spark.conf.get(FORMAT, "parquet"))
            finally:
                _busy.reset(token)
            return result

        return run

    return wrap
