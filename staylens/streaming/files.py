"""Continuous load of scrape files landing in a folder, with Structured Streaming.

Files land as ``<dataset>-<city>-<yyyy-MM-dd>.csv.gz`` (dataset one of listings,
calendar, reviews). One file stream per dataset picks up the names of its files; the
file source records every file it has taken in the checkpoint, so each new file is
read once and a restarted stream resumes with the files it has not seen.

Each micro-batch reads its files as the batch load does, with columns matched by name,
so a header in another order loads as well. The rows are cleaned with the dataset's load
transform, stamped with the city and snapshot taken from the file name, and written to the dataset's table
folder partitioned by city and snapshot_date with dynamic partition overwrite.
A file holds a whole (city, snapshot) group, so a replayed batch or a file seen
again rewrites the same partitions instead of adding rows twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from staylens import schemas
from staylens.operators import transforms
from staylens.sources.csv import read_csv_files
from staylens.sources.tables import partitioned_writes

FILE_NAME_PATTERN = r"(listings|calendar|reviews)-(.+)-(\d{4}-\d{2}-\d{2})\.csv(\.gz)?$"


def landed_files(spark: SparkSession, landing_dir: str, dataset: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the paths of one dataset's landed files; their content is not read here."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", f"{dataset}-*.csv*")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("path")
        .filter(F.col("path").rlike(FILE_NAME_PATTERN))
    )


def _store(dataset: str, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        if not paths:
            return
        files = [(path, *re.search(FILE_NAME_PATTERN, path).groups()[1:3]) for path in paths]
        batch = read_csv_files(batch.sparkSession, files, dataset)
        if dataset == "listings":
            cleaned = transforms.transform_listings(batch)
        else:
            cleaned = transforms.TRANSFORMS[dataset](batch)
        body = [c for c in cleaned.columns if c not in schemas.PARTITION_COLUMNS]
        writer = cleaned.select(*body, *schemas.PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*schemas.PARTITION_COLUMNS)
        with partitioned_writes(batch.sparkSession):
            writer.parquet(table_dir)

    return write


def start_file_ingest(
    spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start one ingest stream per dataset; tables go to ``tables_dir/<dataset>``."""
    queries = []
    for dataset in schemas.DATASETS:
        writer = (
            landed_files(spark, landing_dir, dataset)
            .writeStream.foreachBatch(_store(dataset, f"{tables_dir}/{dataset}"))
            .option("checkpointLocation", f"{checkpoint_dir}/{dataset}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def stored_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (dataset, city, snapshot_date) of the stored tables."""
    parts = []
    for dataset in schemas.DATASETS:
        try:
            table = spark.read.option("basePath", f"{tables_dir}/{dataset}").parquet(f"{tables_dir}/{dataset}")
        except AnalysisException:
            continue
        parts.append(
            table.groupBy(F.col("city").cast("string").alias("city"), F.col("snapshot_date").cast("string").alias("snapshot_date"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(dataset).alias("dataset"), "city", "snapshot_date", "row_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
