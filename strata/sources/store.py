"""Period-partitioned tables: write, replace, find complete periods, read.

A stored table is a folder ``<table>/<period>=<value>/`` of Parquet files.
A period counts as stored only when its folder holds a ``_SUCCESS`` file,
which is written after the period's data committed.  A run stopped half
way therefore leaves a period missing, never partial, and a rerun simply
replaces it: writes are Spark overwrites of whole period folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_SUCCESS"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: With more periods than this in one task, Spark sorts the rest of its rows by period.
MOST_OPEN_FILES = 64
ROW_GROUP_BYTES = 8 << 20


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.create(hpath, True).close()


def _files(spark: SparkSession, folder: str) -> set[str]:
    fs, hpath = _path(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def period_folder(table: str, period: str, value: int) -> str:
    return f"{table.rstrip('/')}/{period}={value}"


def stored_periods(spark: SparkSession, table: str, period: str) -> list[int]:
    """Periods of ``table`` whose folder is complete, ascending."""
    fs, hpath = _path(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    prefix = f"{period}="
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix(f"/{MARKER}")):
                try:
                    found.append(int(name[len(prefix):]))
                except ValueError:
                    continue
    return sorted(found)


def complete_ranges(spark: SparkSession, table: str, name: str) -> list[tuple[int, int]]:
    """The complete folders ``<name>=<first>-<last>`` of ``table``."""
    fs, hpath = _path(spark, table)
    if not fs.exists(hpath):
        return []
    names = [(status.getPath(), status.getPath().getName()) for status in fs.listStatus(hpath)]
    return [tuple(map(int, folder.removeprefix(f"{name}=").split("-"))) for path, folder in names
            if folder.startswith(f"{name}=") and fs.exists(path.suffix(f"/{MARKER}"))]


def next_folder(spark: SparkSession, table: str, name: str) -> int:
    """The least number above those of all folders ``<name>=<number>``, complete or not."""
    fs, hpath = _path(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return 1 + max((int(x.removeprefix(f"{name}=")) for x in names if x.startswith(f"{name}=")), default=0)


def mark_complete(spark: SparkSession, folder: str) -> None:
    _touch(spark, f"{folder}/{MARKER}")


def stored_bytes(spark: SparkSession, folder: str) -> int:
    fs, hpath = _path(spark, folder)
    return fs.getContentSummary(hpath).getLength()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder.  Only for folders that the caller has made in the same run."""
    fs, hpath = _path(spark, folder)
    fs.delete(hpath, True)


def write_partitioned(df: DataFrame, folder: str, period: str) -> None:
    """Write ``df`` to ``folder`` with one subfolder per ``period``, replacing those that have rows.

    Cumulative rows repeat their history every period, so they are far larger than
    the facts they come from.  Each task therefore writes its rows to all periods
    as it makes them, with one open file per period, and they are neither shuffled
    nor sorted.  Small row groups bound the memory of the open files.  Filling a
    dictionary in each of them takes more time than it saves space.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
           .option("parquet.enable.dictionary", "false").option("parquet.block.size", ROW_GROUP_BYTES)
           .partitionBy(period).parquet(folder))
    finally:
        if before is None:
            conf.unset(OPEN_FILES)
        else:
            conf.set(OPEN_FILES, before)


def write_periods(df: DataFrame, table: str, period: str, periods: Iterable[int]) -> None:
    """Replace the given periods of ``table`` with the rows of ``df``.

    One Spark job writes every period (dynamic partition overwrite, so other
    periods are untouched); each period folder is then marked complete.
    ``periods`` names the range the caller computed, so periods are marked
    even when they hold no rows.
    """
    spark = df.sparkSession
    wanted = sorted(set(int(p) for p in periods))
    before = {p: _files(spark, period_folder(table, period, p))
              for p in stored_periods(spark, table, period) if p in wanted}
    write_partitioned(df, table, period)
    for value, files in before.items():
        if _files(spark, period_folder(table, period, value)) == files:  # no rows any more, so Spark left it alone
            write_period(spark.createDataFrame([], df.schema), table, period, value)
    for value in wanted:
        _touch(spark, f"{period_folder(table, period, value)}/{MARKER}")


def write_period(df: DataFrame, table: str, period: str, value: int) -> None:
    """Replace one period folder; Spark writes its ``_SUCCESS`` on commit."""
    (df.drop(period).write.mode("overwrite").parquet(period_folder(table, period, value)))


def read_periods(spark: SparkSession, table: str, period: str, schema: T.StructType,
                 periods: Iterable[int] | None = None) -> DataFrame:
    """Read complete periods (all, or the listed ones) with the table schema."""
    have = stored_periods(spark, table, period)
    chosen = have if periods is None else [p for p in have if p in set(periods)]
    if periods is not None:
        missing = sorted(set(periods) - set(chosen))
        if missing:
            raise FileNotFoundError(f"{table}: periods not stored: {missing}")
    if not chosen:
        return spark.createDataFrame([], schema)
    folders = [period_folder(table, period, p) for p in chosen]
    return (spark.read.schema(schema).option("basePath", table).parquet(*folders)
            .select(*[f.name for f in schema.fields]))


def read_period(spark: SparkSession, table: str, period: str, value: int,
                schema: T.StructType) -> DataFrame:
    """Read exactly one stored period; only that folder is listed and scanned."""
    return read_periods(spark, table, period, schema, [value])


# ------------------------------------------------------------ versioned tables
# A table that is merged into (upserts) is stored as ``<table>/v=<n>/`` folders.
# A merge reads the latest complete version and writes the next one, so no job
# reads and overwrites the same files, and a stopped merge leaves the previous
# version in force.

def latest_version(spark: SparkSession, table: str) -> int | None:
    have = stored_periods(spark, table, "v")
    return have[-1] if have else None


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    v = latest_version(spark, table)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(period_folder(table, "v", v))


def write_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of ``table``; returns its number."""
    spark = df.sparkSession
    v = (latest_version(spark, table) or 0) + 1
    df.write.mode("overwrite").parquet(period_folder(table, "v", v))
    return v


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers: write it as Parquet under the
    session's checkpoint folder (shared on a cluster) and read it back.  Like
    a checkpoint, this cuts the lineage, but the files are columnar."""
    from strata.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/strata-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
