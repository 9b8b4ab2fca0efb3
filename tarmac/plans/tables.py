"""Keyed table rebuilds and CSV exports of whole tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.integrity import key_check
from tarmac.sources import catalog
from tarmac.sources.csv import read_exported, write_csv


def rebuild_with_keys(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    keys: dict[str, list[str]],
    database: str,
    location: str | None = None,
    buckets: int | None = None,
    dealt: dict[str, int] | None = None,
) -> DataFrame:
    """Copy each table into a table keyed (bucketed and sorted) on its declared key.

    The copy goes to a staging table first and its key is checked there:
    only when no key is NULL or repeated does the staging copy replace the
    target, so a failed check leaves the target exactly as it was.
    Bucketing on the key lets later joins on it skip the shuffle.

    ``dealt`` names tables whose rows come in that many partitions by the
    first column of their key.  They are bucketed by that column as they
    come, without another shuffle.
    """
    catalog.ensure_database(spark, database, location)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rebuild(name: str) -> tuple:
        key = keys[name]
        staging = f"`{database}`.`{name}__staging`"
        target = f"`{database}`.`{name}`"
        # Dealt out by what it is bucketed by, so that a bucket is one file.
        if name in (dealt or {}):
            rows, by, count = tables[name], key[:1], dealt[name]
        else:
            rows, by, count = tables[name].repartition(n, *key), key, n
        rows.write.mode("overwrite").format("parquet").bucketBy(count, *by).sortBy(*key).saveAsTable(staging)
        check = key_check(name, spark.table(staging), key).first()
        ok = bool(check["passed"])
        if ok:
            catalog.swap_table(spark, staging, target, f"`{database}`.`{name}__replaced`")
        else:
            spark.sql(f"DROP TABLE {staging}")
        return (name, ok, ok, int(check["total_rows"]))

    # Tables are independent, so a few rebuild at once.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        results = list(pool.map(rebuild, list(tables)))
    return spark.createDataFrame(results, "table_name string, key_ok boolean, replaced boolean, row_count bigint")


def export_csv_extracts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a CSV folder with headers; count what reads back.

    Reading the folder back with the table's own schema gives the same
    rows (NULL and empty text both read back as NULL).
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        for done in [pool.submit(write_csv, df, paths[name]) for name, df in tables.items()]:
            done.result()
    parts = []
    for name, df in tables.items():
        back = read_exported(spark, paths[name], df.schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
