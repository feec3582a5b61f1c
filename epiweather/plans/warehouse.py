"""Star-schema warehouse: dimensions, facts, key lookups, constraint checks, star join.

Surrogate keys are dense 1..n in a documented order and never depend on the
partitioning (see ``operators.keys``). The storage does not enforce keys or
NOT NULL, so ``constraint_violations`` checks them before every write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.operators.keys import dense_keys
from epiweather.schemas import FOREIGN_KEYS, MEASURES, PRIMARY_KEYS, STAR_COLUMNS, WAREHOUSE_TABLES

TABLE_NAMES = [name for name, _ in WAREHOUSE_TABLES]


def dim_date(panel: DataFrame) -> DataFrame:
    """One row per month present in the panel, keyed 1..n in month order."""
    months = panel.select("month_start").distinct()
    keyed = dense_keys(months, "date_id", order=[F.col("month_start")])
    return keyed.select(
        "date_id", F.month("month_start").alias("month"), F.year("month_start").alias("year")
    )


def dim_city(panel: DataFrame) -> DataFrame:
    """One row per distinct (city, state, population) version of the panel.

    Keys follow the version's earliest month, then city, state and population
    (NULL first); a NULL population is a version of its own.
    """
    versions = panel.groupBy("city", "state", "population").agg(F.min("month_start").alias("first_month"))
    keyed = dense_keys(
        versions,
        "city_id",
        order=[
            F.col("first_month"),
            F.col("city"),
            F.col("state"),
            F.col("population").asc_nulls_first(),
        ],
    )
    return keyed.select("city_id", "city", "state", "population")


def city_keys(dim_city_df: DataFrame) -> DataFrame:
    """Lowest city key per (city, state): every fact of a city points at one version."""
    return dim_city_df.groupBy("city", "state").agg(F.min("city_id").alias("city_id"))


def panel_key_lookup(panel: DataFrame, dim_date_df: DataFrame, dim_city_df: DataFrame) -> DataFrame:
    """Each panel row with its date key (same year and month) and lowest city key.

    Both dimensions are one row per month or per city version, so Spark
    broadcasts them when their measured size allows.
    """
    with_date = panel.join(dim_date_df, ["year", "month"], "inner")
    return with_date.join(city_keys(dim_city_df), ["city", "state"], "inner").select(
        "city", "state", "month_start", "date_id", "city_id"
    )


def keyed_facts(panel: DataFrame, dim_date_df: DataFrame, dim_city_df: DataFrame) -> DataFrame:
    """Panel rows numbered by (month_start, city, state) with their dimension keys.

    The number is both the climate key and the case key of the row, so the case
    fact points at its climate row without a fact-to-fact join.
    """
    keyed = dense_keys(
        panel,
        "fact_id",
        order=[F.col("month_start"), F.col("city"), F.col("state")],
    )
    return keyed.join(dim_date_df, ["year", "month"], "inner").join(
        city_keys(dim_city_df), ["city", "state"], "inner"
    )


def fact_climate(keyed: DataFrame) -> DataFrame:
    """One row per panel row: five measures and the date and city keys."""
    return keyed.select(F.col("fact_id").alias("climate_id"), *MEASURES, "date_id", "city_id")


def fact_cases(keyed: DataFrame) -> DataFrame:
    """One row per panel row, pointing at the climate row of the same panel row."""
    return keyed.select(
        F.col("fact_id").alias("case_id"),
        F.col("cases").cast("long").alias("cases"),
        "date_id",
        "city_id",
        F.col("fact_id").alias("climate_id"),
    )


def build_warehouse(panel: DataFrame, keep=None) -> dict[str, DataFrame]:
    """The four star-schema tables of one panel.

    ``keep`` (for example ``session.materialize``) is applied to the two
    dimensions and the keyed fact rows, so each is computed once although
    several tables read it.
    """
    keep = keep or (lambda df, name: df)
    dates = keep(dim_date(panel), "dim-date")
    cities = keep(dim_city(panel), "dim-city")
    keyed = keep(keyed_facts(panel, dates, cities), "keyed-facts")
    return {
        "dim_date": dates,
        "dim_city": cities,
        "fact_climate": fact_climate(keyed),
        "fact_cases": fact_cases(keyed),
    }


def check_declared_types(tables: dict[str, DataFrame]) -> None:
    """Fail when a built table's columns differ from the declared star schema."""
    for table, columns in WAREHOUSE_TABLES:
        built = [(f.name, f.dataType.simpleString()) for f in tables[table].schema.fields]
        if built != columns:
            raise ValueError(f"{table} is built as {built}, declared as {columns}")


def create_table_statements(database: str, location: str) -> list[str]:
    """``CREATE TABLE IF NOT EXISTS`` statements for the four Parquet tables."""
    statements = []
    for table, columns in WAREHOUSE_TABLES:
        cols = ", ".join(f"{name} {dtype.upper()} NOT NULL" for name, dtype in columns)
        statements.append(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )
    return statements


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Count NOT NULL, primary-key and foreign-key violations per rule.

    * ``not_null:<table>.<column>`` - NULL values (one aggregation per table);
    * ``primary_key:<table>`` - rows whose key occurs more than once (all
      copies) plus rows with a NULL key;
    * ``foreign_key:<table>.<column>`` - non-NULL values with no row in the
      referenced table (an anti join).
    """
    parts: list[DataFrame] = []
    for table, columns in WAREHOUSE_TABLES:
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in columns])
        stacked = F.explode(
            F.array(
                *[F.struct(F.lit(f"not_null:{table}.{c}").alias("rule"), F.col(c).alias("violations")) for c, _ in columns]
            )
        )
        parts.append(counts.select(stacked.alias("r")).select("r.*"))
    for table, key in PRIMARY_KEYS.items():
        per_key = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
        parts.append(
            per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(f"primary_key:{table}").alias("rule"), "violations"
            )
        )
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        values = tables[table].select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
        refs = tables[ref_table].select(F.col(ref_column).alias("_k"))
        orphans = values.join(refs, "_k", "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(f"foreign_key:{table}.{column}").alias("rule"), "violations"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def months_within(tables: dict[str, DataFrame], lo: str, hi: str) -> dict[str, DataFrame]:
    """The warehouse with only the months from ``lo`` to ``hi`` (first days, inclusive).

    Where the facts are stored by ``date_id``, the few months of the date dimension
    prune both facts before they are read.
    """
    first_day = F.make_date("year", "month", F.lit(1))
    months = tables["dim_date"].where(first_day.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
    ids = months.select("date_id")
    facts = {name: tables[name].join(ids, "date_id", "left_semi") for name in ("fact_climate", "fact_cases")}
    return {**tables, **facts, "dim_date": months}


def star_join(tables: dict[str, DataFrame]) -> DataFrame:
    """Case fact joined to its climate row, month and city: 11 columns, no keys.

    The fact-to-fact join is on the climate key; the two dimensions are one
    row per month and per city version and are broadcast when small enough.
    """
    measures = tables["fact_climate"].select("climate_id", *MEASURES)
    joined = (
        tables["fact_cases"]
        .select("case_id", "cases", "date_id", "city_id", "climate_id")
        .join(measures, "climate_id", "inner")
        .join(tables["dim_date"], "date_id", "inner")
        .join(tables["dim_city"], "city_id", "inner")
    )
    return joined.select(*STAR_COLUMNS)


def star_rows_with_month(star: DataFrame) -> DataFrame:
    """Star rows with the first day of their month as a leading date column."""
    return star.select(F.make_date("year", "month", F.lit(1)).alias("month_start"), *STAR_COLUMNS)


def star_rows_for_cities(rows: DataFrame, cities: list[str], lo: str, hi: str) -> DataFrame:
    """Star rows of the listed cities (exact match) within [lo, hi] inclusive."""
    return rows.filter(
        F.col("city").isin(list(cities)) & F.col("month_start").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    )


# The star join as one statement for a database holding the four tables
# (identifiers quoted, as Spark's JDBC writer creates them); ``case_id`` is
# kept so the result can be read in parallel ranges.
STAR_JOIN_DATABASE_SQL = """
SELECT d."month", d."year", c."city", c."population", c."state", f."cases",
       m."temp_max_c", m."temp_mean_c", m."temp_min_c", m."humidity_pct", m."precip_mm", f."case_id"
FROM fact_cases f
JOIN fact_climate m ON m."climate_id" = f."climate_id"
JOIN dim_date d ON d."date_id" = f."date_id"
JOIN dim_city c ON c."city_id" = f."city_id"
"""


def key_ceilings(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the highest key of each table (0 for an empty table)."""
    parts = [
        tables[t].agg(F.coalesce(F.max(k), F.lit(0)).cast("long").alias(f"max_{k}"))
        for t, k in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out


def _continue_keys(new_rows: DataFrame, key: str, ceiling: DataFrame, order) -> DataFrame:
    """Dense keys for ``new_rows`` starting after the stored maximum ``max_<key>``."""
    keyed = dense_keys(new_rows, f"_{key}", order=order)
    return keyed.crossJoin(F.broadcast(ceiling.select(f"max_{key}"))).withColumn(
        key, F.col(f"max_{key}") + F.col(f"_{key}")
    ).drop(f"_{key}", f"max_{key}")


def reused_keys(
    merged: dict[str, DataFrame], replaced: dict[str, DataFrame], highest: dict[str, int]
) -> DataFrame:
    """Count merged facts with a key that other stored facts may have, per fact table.

    A key up to the ``highest`` stored one is free only if the ``replaced`` rows had it.
    """
    parts = []
    for table in ("fact_climate", "fact_cases"):
        key = PRIMARY_KEYS[table]
        old = merged[table].where(F.col(key) <= highest[f"max_{key}"]).join(replaced[table], key, "left_anti")
        parts.append(old.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(f"reused_key:{table}").alias("rule"), "violations"))
    return parts[0].unionByName(parts[1])


def appended_rows(
    existing: dict[str, DataFrame],
    panel: DataFrame,
    revised: DataFrame | None = None,
    ceiling: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Rows to append for ``panel`` to an existing warehouse, keys continuing.

    Months and city versions already stored keep their keys; new ones are
    numbered after the highest stored key in the usual order. Every panel row
    becomes a new fact row numbered after the highest stored fact key. Panel rows in
    ``revised`` add their city versions, but no facts. ``ceiling`` holds the highest keys
    (see ``key_ceilings``) where ``existing`` has not all of the facts.
    """
    ceiling = key_ceilings(existing) if ceiling is None else ceiling
    new_months = (
        panel.select("month_start", "year", "month")
        .distinct()
        .join(existing["dim_date"], ["year", "month"], "left_anti")
    )
    dates = _continue_keys(new_months, "date_id", ceiling, [F.col("month_start")]).select(
        "date_id", "month", "year"
    )
    seen = panel if revised is None else panel.unionByName(revised)
    fresh = seen.groupBy("city", "state", "population").agg(F.min("month_start").alias("first_month"))
    stored = existing["dim_city"].select("city", "state", "population")
    match = (
        (fresh["city"] == stored["city"])
        & (fresh["state"] == stored["state"])
        & fresh["population"].eqNullSafe(stored["population"])
    )
    fresh = fresh.join(stored, match, "left_anti")
    cities = _continue_keys(
        fresh,
        "city_id",
        ceiling,
        [F.col("first_month"), F.col("city"), F.col("state"), F.col("population").asc_nulls_first()],
    ).select("city_id", "city", "state", "population")
    all_dates = existing["dim_date"].unionByName(dates)
    all_cities = existing["dim_city"].unionByName(cities)
    keyed = dense_keys(
        panel, "_fact", order=[F.col("month_start"), F.col("city"), F.col("state")]
    ).crossJoin(F.broadcast(ceiling.select("max_climate_id", "max_case_id")))
    keyed = (
        keyed.withColumn("climate_id", F.col("max_climate_id") + F.col("_fact"))
        .withColumn("case_id", F.col("max_case_id") + F.col("_fact"))
        .join(all_dates, ["year", "month"], "inner")
        .join(city_keys(all_cities), ["city", "state"], "inner")
    )
    return {
        "dim_date": dates,
        "dim_city": cities,
        "fact_climate": keyed.select("climate_id", *MEASURES, "date_id", "city_id"),
        "fact_cases": keyed.select(
            "case_id", F.col("cases").cast("long").alias("cases"), "date_id", "city_id", "climate_id"
        ),
    }


def natural_fact_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Each stored fact pair with its city, state, year and month."""
    return (
        tables["fact_cases"]
        .select("case_id", "climate_id", "date_id", "city_id")
        .join(tables["dim_date"], "date_id", "inner")
        .join(tables["dim_city"].select("city_id", "city", "state"), "city_id", "inner")
        .select("case_id", "climate_id", "date_id", "city_id", "city", "state", "year", "month")
    )


def upserted_tables(
    existing: dict[str, DataFrame], changes: DataFrame, ceiling: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The warehouse after merging changed panel rows into it.

    A change whose (city, state, year, month) already has a fact updates that
    fact's cases and measures in place (same keys); any other change is
    inserted with keys continuing after the highest stored ones. Dimension
    rows are only ever added: a revised population becomes a further version of
    its city, while the city's facts keep pointing at its first one. ``existing`` may hold
    the facts of the changed months only; ``ceiling`` then has the highest keys of all.
    """
    stored = natural_fact_keys(existing)
    matched = changes.join(stored, ["city", "state", "year", "month"], "inner")
    inserts = changes.join(stored.select("city", "state", "year", "month"), ["city", "state", "year", "month"], "left_anti")
    added = appended_rows(existing, inserts, revised=changes, ceiling=ceiling)
    climate_updates = matched.select("climate_id", *MEASURES)
    case_updates = matched.select("case_id", F.col("cases").cast("long").alias("new_cases"))
    fact_climate = (
        existing["fact_climate"]
        .join(climate_updates.select("climate_id", *[F.col(m).alias(f"new_{m}") for m in MEASURES]), "climate_id", "left")
        .select(
            "climate_id",
            *[F.coalesce(F.col(f"new_{m}"), F.col(m)).alias(m) for m in MEASURES],
            "date_id",
            "city_id",
        )
    )
    fact_cases = (
        existing["fact_cases"]
        .join(case_updates, "case_id", "left")
        .select("case_id", F.coalesce("new_cases", "cases").alias("cases"), "date_id", "city_id", "climate_id")
    )
    return {
        "dim_date": existing["dim_date"].unionByName(added["dim_date"]),
        "dim_city": existing["dim_city"].unionByName(added["dim_city"]),
        "fact_climate": fact_climate.unionByName(added["fact_climate"]),
        "fact_cases": fact_cases.unionByName(added["fact_cases"]),
    }
