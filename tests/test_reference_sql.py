"""Every job with reference SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from epiweather import jobs
from epiweather.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql(name), ordered=(name == "panel_preview"))


def test_every_reference_sql_has_a_job():
    assert all(hasattr(jobs, name) for name in NAMES)
