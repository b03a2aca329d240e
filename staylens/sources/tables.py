"""Stored tables: partitioned Parquet tables in a catalog database, and result files.

* ``write_partitioned_table`` creates the database and table on first use and
  afterwards replaces only the (city, snapshot_date) partitions present in the
  new rows (dynamic partition overwrite), so loading one city never touches
  another. ``insertInto`` matches columns by position, so rows are aligned to
  the table's column order first.
* ``overwrite_in_place`` rewrites a table from a transform of its own rows. Spark
  writes the new files beside the old ones and replaces partitions only after the
  last task has ended, so rows are written once, and a lost executor or a failed
  run finds the old files in place.
* ``write_result`` saves a small result as exactly one sorted Parquet file.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schemas
from staylens.session import work_dir

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"

#: Partitions that a task writes at the same time. Beyond them, Spark sorts the rest of its rows by partition first.
OPEN_PARTITIONS_KEY, OPEN_PARTITIONS = "spark.sql.maxConcurrentOutputFileWriters", "100"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def partitioned_writes(spark: SparkSession):
    """Let tasks write to several partitions at once instead of sorting all of their rows, and replace only partitions with new rows.

    Calendar files hold about a byte per row, so a task may get tens of millions of rows; sorting them takes gigabytes.
    """
    with session_setting(spark, OVERWRITE_MODE_KEY, "dynamic"), session_setting(spark, OPEN_PARTITIONS_KEY, OPEN_PARTITIONS):
        yield


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def align_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Rows in the table's column order and types; missing columns become NULL."""
    target = spark.table(table).schema
    have = set(df.columns)
    cols = []
    for field in target.fields:
        value = F.col(field.name) if field.name in have else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_partitioned_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_cols=schemas.PARTITION_COLUMNS,
    location: str | None = None,
) -> None:
    """Create ``db.table`` partitioned by city and snapshot, or replace only the partitions in ``df``."""
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    body = [c for c in df.columns if c not in partition_cols]
    ordered = df.select(*body, *partition_cols)
    if not table_exists(spark, table):
        writer = ordered.write.format("parquet").partitionBy(*partition_cols)
        if location:
            writer = writer.option("path", location)
        with partitioned_writes(spark):
            writer.saveAsTable(table)
        return
    new_cols = [f for f in ordered.schema.fields if f.name not in spark.table(table).columns]
    if new_cols:
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
        spark.catalog.refreshTable(table)
    with partitioned_writes(spark):
        align_to_table(spark, ordered, table).write.insertInto(table, overwrite=True)


def scan_table(spark: SparkSession, table: str, city: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Read a stored table, optionally narrowed to one city and snapshot (partition pruning)."""
    df = spark.table(table)
    if city is not None:
        df = df.filter(F.col("city") == F.lit(city))
    if snapshot is not None:
        df = df.filter(F.col("snapshot_date") == F.lit(snapshot))
    return df


def stage(spark: SparkSession, df: DataFrame, purpose: str, partition_cols=()) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    This cuts the lineage: later steps read the staged files, which survive the
    loss of any executor, instead of recomputing from inputs that may change.
    """
    path = work_dir(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    with partitioned_writes(spark):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_partitions(spark: SparkSession, df: DataFrame, purpose: str, table: str | None, partition_cols) -> DataFrame:
    """Write rows to a named table, where only the partitions they belong to are replaced, and read them back.

    Without a name they go to a new folder as in ``stage``.
    """
    if table is None:
        return stage(spark, df, purpose, partition_cols).select(*df.columns)
    write_partitioned_table(spark, df, table, partition_cols)
    return spark.table(table).select(*df.columns)


def replace_table(spark: SparkSession, staged: DataFrame, table: str) -> DataFrame:
    """Create ``table`` from rows that are already staged elsewhere, or replace all of its rows with them."""
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    staged.write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def overwrite_in_place(spark: SparkSession, table: str, transform) -> None:
    """Replace a partitioned table's rows with ``transform(rows)``, partition by partition.

    Every partition present in the transformed rows is replaced; a partition the
    transform leaves empty keeps its old rows rather than being emptied.
    """
    changed = transform(spark.table(table))
    with partitioned_writes(spark):
        align_to_table(spark, changed, table).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def write_result(df: DataFrame, results_dir: str, name: str, sort_by=None) -> str:
    """Save a result as one sorted Parquet file under ``results_dir/name``, replacing it.

    Results are small (top-k reports and per-group summaries), so one output file
    is cheap. Only the writing runs in one task: the rows are numbered where they
    are computed and sorted into that order, or by ``sort_by``, at the end.
    """
    path = f"{results_dir.rstrip('/')}/{name}"
    if sort_by:
        single = df.repartition(1).sortWithinPartitions(*sort_by)
    else:
        numbered = df.withColumn("_row_order", F.monotonically_increasing_id())
        single = numbered.repartition(1).sortWithinPartitions("_row_order").drop("_row_order")
    single.write.mode("overwrite").parquet(path)
    return path
