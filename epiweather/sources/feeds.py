"""The raw feed tables, read with explicit schemas.

Parquet columns are matched by name, so a table whose columns come in another
order still lines up. Each table is one Parquet file or folder named after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiweather import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with ``schema`` (by column name)."""
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """Lazy handles on the four feed tables of one delivery folder."""

    spark: SparkSession
    tables_dir: str

    @property
    def places(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "places", schemas.PLACES)

    @property
    def feed_files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "feed_files", schemas.FEED_FILES)

    @property
    def case_reports(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "case_reports", schemas.CASE_REPORTS)

    @property
    def climate_readings(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "climate_readings", schemas.CLIMATE_READINGS)
