"""Parquet tables of the lending book and the run outputs.

Input tables live in one folder, one ``<name>.parquet`` per table.  Run
outputs are parquet tables with a folder per ``as_of`` date; a rerun for a date
adds a new version there, and readers take the newest.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendscore.session import scratch_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below ``spark.checkpoint.dir`` and return it as read back.

    Steps that read it several times then compute it once, and a lost executor
    repeats none of the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(folder: str) -> str:
    """A new subfolder of ``folder`` named by UTC time, so that names sort by age."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders inside ``folder``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()] if fs.exists(path) else []


def newest_version(spark: SparkSession, folder: str) -> str:
    """The newest subfolder that was written to the end."""
    fs = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for name in sorted((n for n in subfolders(spark, folder) if n.startswith("v")), reverse=True):
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"nothing has been written under {folder}")


def run_folder(output_root: str, name: str, as_of) -> str:
    """Folder of all versions of the ``as_of`` run of table ``name``."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return f"{output_root.rstrip('/')}/{name}/as_of={as_of}"


def write_run_table(df: DataFrame, output_root: str, name: str, as_of) -> str:
    """Write ``df`` as the ``as_of`` run of table ``name``; returns the written folder.

    A rerun adds a version that readers take from then on, also when it is
    empty.  Results that were read before stay readable.
    """
    path = new_version(run_folder(output_root, name, as_of))
    df.write.parquet(path)
    return path


def read_run_table(spark: SparkSession, output_root: str, name: str, as_of) -> DataFrame:
    """The newest version of the ``as_of`` run of table ``name``."""
    return spark.read.parquet(newest_version(spark, run_folder(output_root, name, as_of)))
