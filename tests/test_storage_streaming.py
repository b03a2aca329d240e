"""Stored tables, CSV files and streams: partition replacement, lossless reads, restarts and replays."""

from __future__ import annotations

import glob
import os
import shutil
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from staylens.session import work_dir
from staylens.sources import raw, tables
from staylens.sources.tables import overwrite_in_place, scan_table, write_partitioned_table, write_result
from staylens.streaming import files


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_dir(spark, name)}'")
    return name


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_rewriting_one_city_leaves_the_others(spark):
    table = f"{_db(spark)}.calendar"

    def rows(city, n):
        return spark.createDataFrame(
            [(i, city, "2025-03-19") for i in range(n)], "listing_id long, city string, snapshot_date string")

    write_partitioned_table(spark, rows("a", 3), table)
    write_partitioned_table(spark, rows("b", 2), table)
    write_partitioned_table(spark, rows("a", 5), table)
    counts = {r["city"]: r["count"] for r in spark.table(table).groupBy("city").count().collect()}
    assert counts == {"a": 5, "b": 2}
    assert scan_table(spark, table, city="b", snapshot="2025-03-19").count() == 2
    assert dict(spark.table(table).dtypes)["snapshot_date"] == "string"


def test_overwrite_in_place_keeps_rows_and_types(spark):
    table = f"{_db(spark)}.calendar"
    df = spark.createDataFrame([(1, True, 2.0, "a", "s"), (2, None, None, "b", "s")],
                               "listing_id long, available boolean, price double, city string, snapshot_date string")
    write_partitioned_table(spark, df, table)
    from staylens.operators import transforms

    overwrite_in_place(spark, table, transforms.retransform_calendar)
    overwrite_in_place(spark, table, transforms.retransform_calendar)
    assert spark.table(table).schema == df.schema
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_write_result_keeps_the_order_of_many_partitions(spark, tmp_path):
    ordered = spark.range(0, 50_000, 1, 8).selectExpr("id * 7919 % 50021 AS n").repartitionByRange(8, "n").sortWithinPartitions("n")
    path = write_result(ordered, str(tmp_path), "ordered")
    found = [row["n"] for row in spark.read.parquet(path).collect()]
    assert len(found) == 50_000 and found == sorted(found)


def test_write_result_replaces_with_one_file(spark):
    results = work_dir(spark, "results")
    df = spark.range(10).withColumn("v", F.col("id") * 2).orderBy(F.col("id").desc())
    write_result(df, results, "r")
    path = write_result(df, results, "r")
    assert len(glob.glob(os.path.join(_local(path), "part-*"))) == 1
    assert [r["id"] for r in spark.read.parquet(path).collect()] == list(range(9, -1, -1))


def test_file_stream_counts_each_file_once(spark, data_root):
    table = raw.raw_calendar(spark, f"{data_root}/sf0.001").filter(F.col("city").isin("porto-claro", "vila-serena"))
    src = _local(work_dir(spark, "src"))
    table.repartition("city", "snapshot_date").write.partitionBy("city", "snapshot_date").option("header", True) \
        .option("compression", "gzip").csv(src)
    landing, tables, ckpt = (_local(work_dir(spark, p)) for p in ("land", "tables", "ck"))
    os.makedirs(landing)
    found = sorted(glob.glob(os.path.join(src, "city=*", "snapshot_date=*", "*.csv.gz")))
    named = []
    for p in found:
        city = p.split("city=")[1].split(os.sep)[0]
        snap = p.split("snapshot_date=")[1].split(os.sep)[0]
        named.append((p, f"calendar-{city}-{snap}.csv.gz"))
    for batch in (named[:1], named):
        for p, name in batch:
            shutil.copyfile(p, os.path.join(landing, name))
        for q in files.start_file_ingest(spark, landing, tables, ckpt):
            q.awaitTermination()
    got = {(r["city"], r["snapshot_date"]): r["row_count"] for r in files.stored_row_counts(spark, tables).collect()}
    expected = {(r[0], r[1]): r[2] for r in table.groupBy("city", "snapshot_date").count().collect()}
    assert got == expected


def test_file_stream_matches_columns_by_name(spark):
    landing, tables, ckpt = (_local(work_dir(spark, p)) for p in ("land", "tables", "ck"))
    os.makedirs(landing)
    for city, text in (("a", "listing_id,date,available\n1,2025-03-20,t\n"), ("b", "available,date,listing_id\nf,2025-03-21,2\n")):
        with open(os.path.join(landing, f"calendar-{city}-2025-03-19.csv"), "w") as f:
            f.write(text)
    for q in files.start_file_ingest(spark, landing, tables, ckpt):
        q.awaitTermination()
    found = spark.read.parquet(f"{tables}/calendar").select("city", "listing_id", F.col("calendar_date").cast("string"), "available")
    assert sorted(map(tuple, found.collect())) == [("a", 1, "2025-03-20", True), ("b", 2, "2025-03-21", False)]


def test_stored_partitions_are_written_without_sorting_all_rows(spark, monkeypatch):
    rows = spark.range(100).selectExpr("id", "concat('c', id % 7) AS city", "'2025-03-19' AS snapshot_date")
    table = f"db_{uuid.uuid4().hex[:8]}.days"
    write_partitioned_table(spark, rows, table)
    plans = []
    align = tables.align_to_table

    def explained(session, df, name):
        df.createOrReplaceTempView("new_days")
        plans.append(session.sql(f"EXPLAIN INSERT OVERWRITE {name} SELECT * FROM new_days").first()[0])
        return align(session, df, name)

    monkeypatch.setattr(tables, "align_to_table", explained)
    write_partitioned_table(spark, rows, table)
    assert len(plans) == 1 and "Sort [" not in plans[0]
    assert spark.table(table).groupBy("city").count().count() == 7 and spark.table(table).count() == 100


def test_a_table_is_rewritten_in_one_write_and_a_failed_one_changes_nothing(spark, monkeypatch):
    table = f"{_db(spark)}.days"
    write_partitioned_table(spark, spark.range(50).selectExpr("id", "concat('c', id % 3) AS city", "'2025-03-19' AS snapshot_date"), table)
    staged = []
    monkeypatch.setattr(tables, "stage", lambda session, df, *_: staged.append(df) or df)
    total = lambda: spark.table(table).agg(F.count("*"), F.sum("id")).first()[:]
    with pytest.raises(Exception, match="broken"):
        overwrite_in_place(spark, table, lambda df: df.withColumn("id", F.expr("if(id < 49, id + 100, raise_error('broken'))")))
    assert total() == (50, 1225)
    overwrite_in_place(spark, table, lambda df: df.withColumn("id", F.col("id") + 100))
    assert total() == (50, 6225) and not staged
