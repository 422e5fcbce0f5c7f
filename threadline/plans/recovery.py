"""Rebuilding the serving table from the landed files, and erasing accounts from everything stored."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from threadline.functions.json_lines import is_object, json_type_of, with_value
from threadline.operators.cleaning import conform_to_table, curate, latest_per_key
from threadline.plans.daily import DATE_PARTS, Zones, write_curated_days
from threadline.schemas import CURATED_SCHEMA
from threadline.session import cut_lineage
from threadline.sources.raw_zone import parse_raw_zone
from threadline.sources.serving import ServingTable, StoredTable
from threadline.sources.stores import empty_folders, write_partitions


# -- rebuild --------------------------------------------------------------------

def lines_of_bare_layout(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines below `<root>/<community>/year=YYYY/month=MM/day=DD/`, with `community` and `ds`.

    Spark finds no partitions below a folder that is no key=value pair, so both are read from the
    file's path. A filter on them is answered from the paths, before any file is opened.
    """
    path = F.col("_metadata.file_path")
    part = r"([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/"
    year, month, day = (F.regexp_extract(path, part, i).cast("int") for i in (2, 3, 4))
    name = F.url_decode(F.replace(F.regexp_extract(path, part, 1), F.lit("+"), F.lit("%2B")))
    return spark.read.option("recursiveFileLookup", "true").text(root).select(
        "value", name.alias("community"), F.make_date(year, month, day).alias("ds"))


def rebuild_serving(spark: SparkSession, raw_root: str, zones: Zones, last_day: dt.date | None = None) -> DataFrame:
    """The serving table as the landed files up to `last_day` give it; the old one stays until all is done.

    Every run date is curated on its own and written as a curated day. A post
    has its row of the latest run date that holds it, and each day's row without an id stays.
    Equal extraction times are decided by the landed line itself.
    """
    lines = lines_of_bare_layout(spark, raw_root)
    if last_day is not None:
        lines = lines.where(F.col("ds") <= F.lit(last_day))
    raw = parse_raw_zone(lines.withColumn("line", F.col("value")))
    curated = cut_lineage(curate(raw, ["ds", "id"], [F.col("extracted_at"), F.col("line")], F.col("ds")))
    write_curated_days(curated, zones, [r.ds for r in lines.select("ds").distinct().collect()])
    rows = conform_to_table(curated)
    newest = latest_per_key(rows.where("id is not null"), ["id"], [F.col("processed_date")])
    table = ServingTable(spark, zones.serving)
    table.ensure()
    table.replace(newest.unionByName(rows.where("id is null")),
                  run_key=F.concat(F.lit("daily:"), F.col("processed_date").cast("string")))
    return table.read()


# -- erasure ----------------------------------------------------------------------

def written_by(accounts: list[str]) -> Column:
    return F.coalesce(F.col("author").isin(accounts), F.lit(False))


def counted(before: Column, erased: Column, zone: str) -> list[Column]:
    return [F.lit(zone).alias("zone"), before.alias("rows_before"), erased.alias("erased"), (before - erased).alias("rows_after")]


def erase_partitions(rows: DataFrame, gone: Column, root: str, columns: list[str], zone: str, form: str) -> DataFrame:
    """Rewrites those partitions of a dataset that hold a row to erase, the rest of their rows in the old order.

    Returns the zone's rows before, erased and after.
    """
    marked = rows.select("*", gone.alias("_gone"), F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("_folder"),
                         F.monotonically_increasing_id().alias("_place"))
    folders = cut_lineage(marked.groupBy("_folder").agg(F.count("*").alias("rows"), F.count_if("_gone").alias("gone")))
    hit = folders.where("gone > 0")
    kept = cut_lineage(marked.join(F.broadcast(hit.select("_folder")), "_folder", "left_semi").where("not _gone"))
    data = [c for c in rows.columns if c not in columns and not c.startswith("_")]
    write_partitions(kept.repartition(*columns).sortWithinPartitions(*columns, "_place").select(*data, *columns),
                     root, columns, form)
    # Paths come as addresses; only the folders that lose all their rows reach the driver.
    empty_folders(kept.select(*data), {unquote(r._folder) for r in hit.where("rows = gone").collect()}, form)
    total = [F.coalesce(F.sum(c), F.lit(0)) for c in ("rows", "gone")]
    return folders.agg(*(c.alias(n) for c, n in zip(total, ("rows", "gone")))).select(*counted(F.col("rows"), F.col("gone"), zone))


def erase_accounts(spark: SparkSession, zones: Zones, comments: StoredTable, accounts: list[str],
                   raw_partitions: tuple[str, ...] = ("community", *DATE_PARTS)) -> DataFrame:
    """Removes all that the accounts wrote; one row per zone with the rows before, erased and after.

    A raw line goes if it is a JSON object with such an author, or if it is no JSON object and
    contains such a name. No older copy of the tables keeps erased rows. Replies by others stay.
    A second run erases nothing.
    """
    # Partition values are read as text, so that they are written back with the same folder names.
    lines = with_value(spark.read.schema(", ".join(f"{c} STRING" for c in ("value", *raw_partitions))).text(
        zones.raw).select("*", "_metadata"), "value", "_json")
    curated = T.StructType([*CURATED_SCHEMA.fields, *[T.StructField(part, T.StringType()) for part in DATE_PARTS]])
    json = F.col("_json")
    author = F.when(json_type_of(json, "author") == "STRING", F.try_variant_get(json, "$.author", "string"))
    named = F.lit(False)
    for account in accounts:
        named = named | F.contains("value", F.lit(account))
    by_them = F.coalesce(F.when(is_object(json), author.isin(accounts)).otherwise(named), F.lit(False))
    report = erase_partitions(lines, by_them, zones.raw, list(raw_partitions), "raw", "text")
    erase_partitions(spark.read.schema(curated).parquet(zones.curated).select("*", "_metadata"),
                     written_by(accounts), zones.curated, [*DATE_PARTS, "subreddit"], "curated", "parquet")
    for zone, table in (("serving", ServingTable(spark, zones.serving)), ("comments", comments)):
        # Fixed now, before the table changes.
        report = report.unionByName(cut_lineage(table.read().agg(
            F.count("*").alias("rows"), F.count_if(written_by(accounts)).alias("gone")).select(
            *counted(F.col("rows"), F.col("gone"), zone))))
        table.rewrite(~written_by(accounts))
    return report
