"""Streaming upserts of the case and climate feeds into monthly tables.

Tables kept under ``state_dir`` (all Parquet, partitioned by ``month_start``):

* ``weekly``        - each micro-batch's latest report per city, sub-area and week;
* ``climate``       - each micro-batch's latest complete line per city and month;
* ``monthly_cases`` - monthly totals per city, as ``prepare_cases`` computes;
* ``panel``         - the monthly panel, for months that have both sides;
* ``quarantine``    - rejected case rows, one folder per micro-batch.

A micro-batch adds its own partitions to the first two tables and never changes
those of others, so a stop at any point loses nothing. The next two are computed
from them for the months that the micro-batch touches; after a stop, the replayed
micro-batch computes the same months again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from epiweather import schemas
from epiweather.functions import month_start
from epiweather.operators.latest import latest_per_key
from epiweather.plans import cases as case_plans
from epiweather.plans import climate as climate_plans
from epiweather.plans import panel as panel_plans

WEEKLY = StructType(
    [
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("locality_id", LongType()),
        StructField("week_start", DateType()),
        StructField("model_version", DateType()),
        StructField("fetched_at", schemas.CASE_REPORTS["fetched_at"].dataType),
        StructField("report_id", LongType()),
        StructField("cases", LongType()),
        StructField("population", DoubleType()),
        StructField("epi_week", schemas.CASE_REPORTS["epi_week"].dataType),
        StructField("month_start", DateType()),
        StructField("batch", StringType()),
    ]
)
MONTHLY_CASES = StructType(
    [
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("cases", LongType()),
        StructField("population", DoubleType()),
        StructField("month_start", DateType()),
    ]
)
CLIMATE = StructType(
    [
        StructField("city", StringType()),
        StructField("state", StringType()),
        *[StructField(m, DoubleType()) for m in schemas.MEASURES],
        StructField("fetched_at", schemas.CLIMATE_READINGS["fetched_at"].dataType),
        StructField("line_no", schemas.CLIMATE_READINGS["line_no"].dataType),
        StructField("month_start", DateType()),
        StructField("batch", StringType()),
    ]
)
PANEL = StructType([f for f in schemas.PANEL.fields if f.name != "month_start"] + [schemas.PANEL["month_start"]])

#: Columns of the case feed that the tables are made from.
CASE_COLUMNS = [
    "report_id",
    "source_file",
    "week_start",
    "epi_week",
    "locality_id",
    "cases",
    "model_version",
    "population",
    "fetched_at",
]

TABLE_SCHEMAS = {"weekly": WEEKLY, "monthly_cases": MONTHLY_CASES, "climate": CLIMATE, "panel": PANEL}


def table_dir(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


def _partitions(df: DataFrame) -> list[str]:
    return [c for c in ("month_start", "batch") if c in df.columns]


def create_state_tables(spark: SparkSession, state_dir: str) -> None:
    """Create the empty state tables if absent (``ignore`` keeps existing ones)."""
    for name, schema in TABLE_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").partitionBy(*_partitions(empty)).parquet(table_dir(state_dir, name))


def read_state(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_dir(state_dir, name))


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_partitions(df)).parquet(path)


class FeedUpserter:
    """``foreachBatch`` handler for case rows, climate lines or both."""

    def __init__(self, places: DataFrame, state_dir: str, keep_panel: bool):
        self.places = places
        self.state_dir = state_dir
        self.keep_panel = keep_panel

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Each table would otherwise read the landed files of both feeds again. The rows
        # wait on the executors' disks, so they take no memory from the tasks.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            self.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two streams may share the state; each counts its own micro-batches.
        mark = f"{'panel' if self.keep_panel else 'cases'}-{batch_id}"
        touched: set = set()
        if "week_start" in batch.columns:
            touched |= self.upsert_cases(spark, batch.filter(F.col("_feed") == "cases"), mark)
        if "measured_on" in batch.columns:
            touched |= self.add_climate(batch.filter(F.col("_feed") == "climate"), mark)
        if self.keep_panel and touched:
            self.refresh_panel(spark, sorted(touched))

    def _add(self, name: str, rows: DataFrame, mark: str) -> set:
        """Store a micro-batch's rows; return their months (bounded by the calendar)."""
        rows = rows.withColumn("batch", F.lit(mark)).select(*TABLE_SCHEMAS[name].names)
        # The write itself notes the months, so that no row is read back for them.
        added = Observation()
        rows = rows.observe(added, F.collect_set("month_start").alias("months"))
        _overwrite_partitions(rows, table_dir(self.state_dir, name))
        return set(added.get["months"])

    def _of_months(self, spark: SparkSession, name: str, months: set | list) -> DataFrame:
        return read_state(spark, self.state_dir, name).filter(F.col("month_start").isin(list(months)))

    def upsert_cases(self, spark: SparkSession, rows: DataFrame, mark: str) -> set:
        raw = rows.select(*CASE_COLUMNS)
        rejected = case_plans.quarantine_bad_case_rows(raw, self.places)
        # One folder per micro-batch: a replayed batch rewrites its own folder.
        rejected.write.mode("overwrite").parquet(table_dir(self.state_dir, f"quarantine/batch={mark}"))
        latest = case_plans.latest_weekly_reports(case_plans.scan_case_reports(raw, self.places))
        months = self._add("weekly", latest.withColumn("month_start", month_start("week_start")), mark)
        if months:
            current = latest_per_key(
                self._of_months(spark, "weekly", months),
                keys=["city", "state", "locality_id", "week_start"],
                order=["model_version", "fetched_at", "report_id"],
                payload=["cases", "population", "epi_week"],
            )
            monthly = case_plans.roll_up_months(current).select(*MONTHLY_CASES.names)
            _overwrite_partitions(monthly, table_dir(self.state_dir, "monthly_cases"))
        return months

    def add_climate(self, lines: DataFrame, mark: str) -> set:
        raw = lines.select(*[f.name for f in schemas.CLIMATE_READINGS.fields])
        return self._add("climate", climate_plans.latest_complete_climate(raw, self.places), mark)

    def refresh_panel(self, spark: SparkSession, months: list) -> None:
        climate = latest_per_key(
            self._of_months(spark, "climate", months),
            keys=["city", "state", "month_start"],
            order=["fetched_at", "line_no"],
            payload=schemas.MEASURES,
        )
        cases = self._of_months(spark, "monthly_cases", months)
        panel = panel_plans.monthly_panel(cases, climate.drop("fetched_at", "line_no")).select(*PANEL.names)
        _overwrite_partitions(panel, table_dir(self.state_dir, "panel"))


def case_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The case feed's landing folder as a stream of typed rows."""
    return (
        spark.readStream.schema(schemas.CASE_REPORTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .withColumn("_feed", F.lit("cases"))
    )


def climate_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The climate feed's landing folder as a stream of text lines."""
    return (
        spark.readStream.schema(schemas.CLIMATE_READINGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .withColumn("_feed", F.lit("climate"))
    )


def run_upserts(stream: DataFrame, handler: FeedUpserter, checkpoint_dir: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    # A micro-batch's plan ends where the handler begins, so columns have to be left out here.
    used = {"_feed", *CASE_COLUMNS, *schemas.CLIMATE_READINGS.names}
    query = (
        stream.select(*[c for c in stream.columns if c in used])
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_monthly_cases(
    spark: SparkSession, case_landing_dir: str, places: DataFrame, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Keep monthly case totals current from the case feed stream; return the table."""
    create_state_tables(spark, state_dir)
    handler = FeedUpserter(places, state_dir, keep_panel=False)
    run_upserts(
        case_stream(spark, case_landing_dir, max_files_per_trigger),
        handler,
        table_dir(state_dir, "_checkpoints/monthly_cases"),
    )
    return read_state(spark, state_dir, "monthly_cases").select(
        "city", "state", "month_start", "cases", "population"
    )


def stream_monthly_panel(
    spark: SparkSession,
    case_landing_dir: str,
    climate_landing_dir: str,
    places: DataFrame,
    state_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the monthly panel current from both feed streams; return the panel table."""
    create_state_tables(spark, state_dir)
    both = case_stream(spark, case_landing_dir, max_files_per_trigger).unionByName(
        climate_stream(spark, climate_landing_dir, max_files_per_trigger), allowMissingColumns=True
    )
    run_upserts(both, FeedUpserter(places, state_dir, keep_panel=True), table_dir(state_dir, "_checkpoints/panel"))
    return read_state(spark, state_dir, "panel").select(*schemas.PANEL_COLUMNS)


def stream_case_quarantine(
    spark: SparkSession, case_landing_dir: str, places: DataFrame, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Append rejected case rows to the quarantine table with the exactly-once file sink."""
    raw = spark.readStream.schema(schemas.CASE_REPORTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        case_landing_dir
    )
    query = (
        case_plans.quarantine_bad_case_rows(raw, places)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(quarantine_dir)
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.schema(schemas.QUARANTINE).parquet(quarantine_dir)
