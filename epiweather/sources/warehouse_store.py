"""Parquet storage of the star-schema warehouse: one folder per table.

A load is validated before anything reaches the tables: the four tables are
first written to a staging folder, checked there, and only then copied over
the live tables (overwrite). A rerun after a stop part-way repeats the same
steps on the same deterministic input and leaves identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweather.plans.warehouse import (
    TABLE_NAMES,
    appended_rows,
    constraint_violations,
    create_table_statements,
    star_join,
    upserted_tables,
)
from epiweather.schemas import PRIMARY_KEYS
from epiweather.session import work_dir


class ConstraintViolation(RuntimeError):
    """Raised when a warehouse load would break a declared constraint."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def read_warehouse(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The four tables stored under ``location``."""
    return {t: spark.read.parquet(table_path(location, t)) for t in TABLE_NAMES}


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the four tables if absent; existing rows stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{table_path(location, '_catalog')}'")
    for statement in create_table_statements(database, location):
        spark.sql(statement)


#: Cities without a known population are stored as such; the check still counts them.
TOLERATED = ["not_null:dim_city.population"]


def failed_rules(violations: DataFrame) -> list[tuple[str, int]]:
    """Rules with at least one violation that stops a load (at most one row per rule)."""
    failed = (F.col("violations") > 0) & ~F.col("rule").isin(TOLERATED)
    return [(r["rule"], r["violations"]) for r in violations.filter(failed).collect()]


def stage_validated(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    existing: dict[str, DataFrame] | None = None,
    already_staged: bool = False,
) -> dict[str, DataFrame]:
    """Write the four tables to a staging folder and check every constraint there.

    ``existing`` tables (for an append) are checked together with the new
    rows, so keys that would collide with stored keys are caught too. Raises
    ``ConstraintViolation`` before anything is published. With
    ``already_staged`` the tables are plans over files already written to the
    work folder, and are checked where they are instead of being copied.
    """
    if already_staged:
        staged = tables
    else:
        staging = work_dir(spark, "warehouse-staging")
        for table in TABLE_NAMES:
            tables[table].write.mode("overwrite").parquet(table_path(staging, table))
        staged = read_warehouse(spark, staging)
    checked = {t: existing[t].unionByName(staged[t]) for t in TABLE_NAMES} if existing else staged
    bad = failed_rules(constraint_violations(checked))
    if bad:
        raise ConstraintViolation(f"warehouse load rejected, violated rules: {bad}")
    return staged


def write_validated(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    mode: str = "overwrite",
    already_staged: bool = False,
    database: str | None = None,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Stage, check and publish the four tables; raise before publishing on a violation.

    With ``database`` (overwrite only) the tables are published as catalog
    tables with bucketed facts (see ``publish_catalog``).
    """
    existing = read_warehouse(spark, location) if mode == "append" else None
    staged = stage_validated(spark, tables, existing, already_staged)
    if database and mode == "overwrite":
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return publish_catalog(spark, staged, location, database, count)
    for table in TABLE_NAMES:
        staged[table].write.mode(mode).parquet(table_path(location, table))
    return read_warehouse(spark, location)


# Each fact is bucketed by the climate key (the case fact's foreign key, the
# climate fact's primary key), so the star join reads co-partitioned buckets
# and joins the two facts without shuffling either.
FACT_BUCKET_COLUMN = "climate_id"


def publish_catalog(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    location: str,
    database: str,
    buckets: int,
) -> dict[str, DataFrame]:
    """Overwrite the four tables as Parquet catalog tables stored under ``location``.

    The facts are written bucketed and sorted by ``climate_id`` into the same
    number of buckets; the dimensions are written plain. The files stay
    readable by path as ordinary Parquet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{table_path(location, '_catalog')}'")
    for table in TABLE_NAMES:
        rows = staged[table]
        if table.startswith("fact_"):
            # The same hash places rows in tasks and in buckets, so each bucket is one file.
            rows = rows.repartition(buckets, FACT_BUCKET_COLUMN)
        writer = rows.write.mode("overwrite").format("parquet").option("path", table_path(location, table))
        if table.startswith("fact_"):
            writer = writer.bucketBy(buckets, FACT_BUCKET_COLUMN).sortBy(FACT_BUCKET_COLUMN)
        writer.saveAsTable(f"{database}.{table}")
    return {t: spark.table(f"{database}.{t}") for t in TABLE_NAMES}


def append_load(
    spark: SparkSession, location: str, panel: DataFrame, database: str | None = None
) -> dict[str, DataFrame]:
    """Append a further panel load, keys continuing after the highest stored ones.

    Months that a city already has in the warehouse are left as stored, so a repeated
    load adds nothing; ``upsert_load`` revises them.

    With ``database`` (tables published by ``publish_catalog``) the rows are
    appended through the catalog with the same bucketing, so the facts stay
    bucketed.
    """
    existing = read_warehouse(spark, location)
    stored = star_join(existing).select("city", "state", "year", "month")
    added = appended_rows(existing, panel.join(stored, ["city", "state", "year", "month"], "left_anti"))
    staged = stage_validated(spark, added, existing)
    if database:
        for table in TABLE_NAMES:
            writer = staged[table].write.mode("append").format("parquet")
            if table.startswith("fact_"):
                buckets = _bucket_count(spark, f"{database}.{table}")
                writer = writer.bucketBy(buckets, FACT_BUCKET_COLUMN).sortBy(FACT_BUCKET_COLUMN)
            writer.saveAsTable(f"{database}.{table}")
        spark.catalog.refreshByPath(location)
        return {t: spark.table(f"{database}.{t}") for t in TABLE_NAMES}
    for table in TABLE_NAMES:
        staged[table].write.mode("append").parquet(table_path(location, table))
    return read_warehouse(spark, location)


def _bucket_count(spark: SparkSession, table: str) -> int:
    """Number of buckets of a bucketed catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Num Buckets":
            return int(r["data_type"])
    raise ValueError(f"{table} is not bucketed")


def upsert_load(
    spark: SparkSession, location: str, changes: DataFrame, database: str | None = None
) -> dict[str, DataFrame]:
    """Merge changed panel rows: update facts of known months, insert the rest.

    The merged tables are staged and checked first, then replace the stored
    ones, so a failed check leaves the warehouse untouched. With ``database``
    they are republished as bucketed catalog tables.
    """
    merged = upserted_tables(read_warehouse(spark, location), changes)
    staged = stage_validated(spark, merged)
    if database:
        buckets = _bucket_count(spark, f"{database}.fact_cases")
        return publish_catalog(spark, staged, location, database, buckets)
    for table in TABLE_NAMES:
        staged[table].write.mode("overwrite").parquet(table_path(location, table))
    return read_warehouse(spark, location)


def key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, lowest and highest key, and distinct keys (dense when equal to rows)."""
    parts = [
        tables[t]
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(k).alias("min_key"),
            F.max(k).alias("max_key"),
            F.count_distinct(k).alias("distinct_keys"),
        )
        .select(F.lit(t).alias("table_name"), "row_count", "min_key", "max_key", "distinct_keys")
        for t, k in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
