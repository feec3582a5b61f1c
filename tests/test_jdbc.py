"""Warehouse over JDBC into an embedded, in-process database (no server)."""

from __future__ import annotations

from epiweather import jobs
from epiweather.plans import warehouse as warehouse_plans


def test_jdbc_load_and_star_join_match_spark(spark, golden):
    url = "jdbc:derby:memory:epiweather_test;create=true"
    counts = {r.table_name: r.row_count for r in jobs.warehouse_jdbc_load(spark, golden, url).collect()}
    assert counts == {"dim_date": 3, "dim_city": 3, "fact_climate": 4, "fact_cases": 4}
    again = {r.table_name: r.row_count for r in jobs.warehouse_jdbc_load(spark, golden, url).collect()}
    assert again == counts
    in_database = jobs.jdbc_star_join(spark, golden, url)
    in_spark = warehouse_plans.star_join(jobs.load_warehouse_tables(spark, golden))
    assert in_database.columns == in_spark.columns
    assert sorted(tuple(r) for r in in_database.collect()) == sorted(tuple(r) for r in in_spark.collect())
