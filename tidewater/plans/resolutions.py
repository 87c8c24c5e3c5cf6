"""A lasting history of what names resolved to, which grows by one day at a time.

Each run adds the summary of one day's captures as a folder of its own and then
lists it; readers combine the latest listed run of every day.  Running a day again
therefore changes nothing, a run that breaks off is never read, and no run reads or
rewrites the days before it.  One job at a time may write to a history.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators import dns

RUNS = "day date, number long, run string"
SUMMARY = "name string, type string, data string, first_seen timestamp, last_seen timestamp, responses long"


def _runs(spark: SparkSession, history: str) -> list[tuple[int, str]]:
    """Number and folder of the latest run of every day."""
    try:
        listed = spark.read.schema(RUNS).parquet(f"{history}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    latest = listed.groupBy("day").agg(F.max(F.struct("number", "run")).alias("r"))
    return [tuple(row.r) for row in latest.collect()]  # bounded by the calendar


def add_day(spark: SparkSession, captures: DataFrame, history: str, day: date) -> None:
    """Add what the captures of the UTC day ``day`` show, in place of an earlier run of that day."""
    start, end = (F.lit(str(d)).cast("timestamp") for d in (day, day + timedelta(days=1)))
    of_day = captures.where((F.col("captured_at") >= start) & (F.col("captured_at") < end))
    number, run = max(_runs(spark, history), default=(0, ""))[0] + 1, uuid.uuid4().hex
    dns.resolutions(dns.decode_messages(of_day)).write.parquet(f"{history}/days/run={run}")
    spark.createDataFrame([(day, number, run)], RUNS).coalesce(1).write.mode("append").parquet(f"{history}/runs")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per name, type and data with its first and last sighting and the number of responses."""
    runs = [run for _, run in _runs(spark, history)]
    if not runs:
        return spark.createDataFrame([], SUMMARY)
    days = spark.read.schema(f"{SUMMARY}, run string").parquet(f"{history}/days").where(F.col("run").isin(runs))
    return days.groupBy("name", "type", "data").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("responses").alias("responses")
    )
