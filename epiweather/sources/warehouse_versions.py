"""Stored versions of the warehouse, with the facts in one folder per month.

Each load or merge writes new folders and never touches published ones::

    <location>/dim_date/load=<name>/             dimensions, whole
    <location>/fact_cases/load=<name>/date_id=7/ facts of one month
    <location>/versions/                         one line per published version

A version names the folders that hold its rows and the highest key of each table. It
is published by adding that one line, so readers see all four tables of one version,
and a stop before leaves the last version in place. A merge writes only the months it
changes; the new version refers to the old folders of all others. Folders that no
version names any more may be deleted while nobody loads. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweather.plans.warehouse import TABLE_NAMES, constraint_violations, key_ceilings, reused_keys, upserted_tables
from epiweather.schemas import PRIMARY_KEYS, WAREHOUSE_TABLES
from epiweather.session import materialize
from epiweather.sources.warehouse_store import ConstraintViolation, failed_rules, stage_validated

FACTS = [name for name in TABLE_NAMES if name.startswith("fact_")]
#: Rows of a large month that one file holds.
FILE_ROWS = 5_000_000
VERSIONS = "version long, folders array<struct<table_name:string,date_id:bigint,load:string>>, highest map<string,bigint>"


@dataclass(frozen=True)
class Version:
    """Where a version's rows are: the load of each dimension and of each month's facts."""

    number: int
    folders: dict[tuple[str, int | None], str]
    highest: dict[str, int]


def published_version(spark: SparkSession, location: str, number: int | None = None) -> Version | None:
    """Version ``number`` at ``location``, by default the last; None if there is none."""
    try:
        lines = spark.read.schema(VERSIONS).json(f"{location}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    wanted = F.lit(True) if number is None else F.col("version") == number
    row = lines.where(wanted).orderBy(F.desc("version")).first()
    if row is None:
        return None
    return Version(row["version"], {(f["table_name"], f["date_id"]): f["load"] for f in row["folders"]}, row["highest"])


def _read(spark: SparkSession, location: str, version: Version, table: str, months: set[int] | None = None) -> DataFrame:
    columns = dict(WAREHOUSE_TABLES)[table]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)
    folders = [
        f"{location}/{table}/load={load}" + ("" if month is None else f"/date_id={month}")
        for (name, month), load in version.folders.items()
        if name == table and (months is None or month in months)
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{location}/{table}").parquet(*folders)
    return rows.select(*[name for name, _ in columns])


def read_version(spark: SparkSession, location: str, number: int | None = None) -> dict[str, DataFrame]:
    """The four tables of a version, by default the last published one."""
    version = published_version(spark, location, number)
    if version is None:
        raise ValueError(f"no version {number or ''} of a warehouse at {location}")
    return {table: _read(spark, location, version, table) for table in TABLE_NAMES}


def _publish(
    spark: SparkSession, location: str, tables: dict[str, DataFrame], before: Version | None, kept: dict[tuple[str, int | None], str]
) -> dict[str, DataFrame]:
    """Write ``tables`` and publish them together with the ``kept`` folders."""
    number = before.number + 1 if before else 1
    load = f"v{number}-{uuid.uuid4().hex}"
    folders = dict(kept)
    for table in TABLE_NAMES:
        rows, path = tables[table], f"{location}/{table}/load={load}"
        if table not in FACTS:
            rows.write.parquet(path)
            folders[table, None] = load
            continue
        months = {row["date_id"]: row["count"] for row in rows.groupBy("date_id").count().collect()}
        # Several tasks share a large month, each with its own range of cities.
        tasks = max(min(len(months), int(spark.conf.get("spark.sql.shuffle.partitions"))), sum(months.values()) // FILE_ROWS, 1)
        by_month = rows.repartitionByRange(tasks, "date_id", "city_id").sortWithinPartitions("date_id", "city_id")
        by_month.write.partitionBy("date_id").parquet(path)
        folders |= dict.fromkeys([(table, month) for month in months], load)
    highest = key_ceilings(tables).first().asDict()
    highest = {key: max(value, before.highest[key] if before and kept else 0) for key, value in highest.items()}
    line = (number, [(table, month, name) for (table, month), name in folders.items()], highest)
    spark.createDataFrame([line], VERSIONS).coalesce(1).write.mode("append").json(f"{location}/versions")
    return read_version(spark, location, number)


def load_version(spark: SparkSession, location: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Check the four tables and publish them as the next version, in place of all rows.

    ``tables`` must be plans over files already written, as they are read several times.
    """
    location = location.rstrip("/")
    stage_validated(spark, tables, already_staged=True)
    return _publish(spark, location, tables, published_version(spark, location), {})


def merge_changes(spark: SparkSession, location: str, changes: DataFrame) -> dict[str, DataFrame]:
    """Merge changed panel rows into the last version and publish the result.

    Known city-months get new values and keep their keys; others are added with keys
    after the highest ones. Only the months in ``changes`` are read, checked and written:
    facts elsewhere keep their files, and as new keys lie above all stored ones and no
    dimension row goes away, their constraints still hold. Without changes nothing is
    published. Merging the same changes again leaves the same rows.
    """
    location = location.rstrip("/")
    before = published_version(spark, location)
    if before is None:
        raise ValueError(f"no warehouse to merge into at {location}")
    changes = materialize(changes, "changes")
    repeated = changes.groupBy("city", "state", "year", "month").count().where("count > 1").first()
    if repeated:
        raise ConstraintViolation(f"merge rejected, a city's month is repeated: {repeated}")
    stored = {table: _read(spark, location, before, table, months=set()) for table in FACTS}
    stored |= {table: _read(spark, location, before, table) for table in TABLE_NAMES if table not in FACTS}
    changed = changes.select("year", "month").distinct().join(stored["dim_date"], ["year", "month"], "left").collect()
    if not changed:
        return read_version(spark, location)
    months = {row["date_id"] for row in changed}
    stored |= {table: _read(spark, location, before, table, months) for table in FACTS}
    ceiling = spark.createDataFrame([tuple(before.highest.values())], ", ".join(f"{key} long" for key in before.highest))
    merged = upserted_tables(stored, changes, ceiling)
    merged = {table: materialize(rows, f"merged-{table}") for table, rows in merged.items()}
    bad = failed_rules(constraint_violations(merged).unionByName(reused_keys(merged, stored, before.highest)))
    if bad:
        raise ConstraintViolation(f"merge rejected, violated rules: {bad}")
    kept = {(table, month): load for (table, month), load in before.folders.items() if table in FACTS and month not in months}
    return _publish(spark, location, merged, before, kept)


def key_ranges(spark: SparkSession, location: str) -> dict[str, int]:
    """The highest key of each table in the last version."""
    version = published_version(spark, location)
    return {table: version.highest[f"max_{key}"] if version else 0 for table, key in PRIMARY_KEYS.items()}
