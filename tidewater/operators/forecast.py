"""Expected records per hour of each feed, from the shape of its past days and weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_DAYS = 28


def hourly_counts(times: DataFrame) -> DataFrame:
    """``feed, hour, records`` of rows with a feed and a timestamp; hours without any have no row."""
    return times.groupBy("feed", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("records"))


def _hours(start: Column, hours: Column) -> Column:
    """``hours`` hours from ``start`` on."""
    return F.explode(F.transform(F.sequence(F.lit(0), hours - 1), lambda k: F.timestamp_add("HOUR", k, start)))


def fit(counts: DataFrame, until: str, days: int = LEARNED_DAYS) -> DataFrame:
    """``feed, weekday, hour_of_day, expected`` from the last ``days`` days before ``until``.

    The expected count is the feed's mean for the hour of the day, times how the
    day of the week compares with all days.  Both are means over many hours, so a
    single odd hour moves them little.  A feed that started later is learned from
    its first day on; hours without records count as zero.
    """
    end = F.to_timestamp(F.lit(until))
    known = counts.where((F.col("hour") < end) & (F.col("hour") >= end - F.make_dt_interval(F.lit(days))))
    first = known.groupBy("feed").agg(F.date_trunc("day", F.min("hour")).alias("first"))
    length = ((F.unix_seconds(end) - F.unix_seconds("first")) / 3600).cast("int")
    hours = first.select("feed", _hours(F.col("first"), length).alias("hour")).join(known, ["feed", "hour"], "left")
    hours = hours.select("feed", F.weekday("hour").alias("weekday"), F.hour("hour").alias("hour_of_day"), F.coalesce("records", F.lit(0)).alias("records"))
    by_hour = hours.groupBy("feed", "hour_of_day").agg(F.avg("records").alias("of_hour"))
    by_day = hours.groupBy("feed", "weekday").agg(F.avg("records").alias("of_day"), F.sum("records").alias("total"), F.count(F.lit(1)).alias("n"))
    feed = Window.partitionBy("feed")  # seven rows
    share = by_day.select("feed", "weekday", (F.col("of_day") * F.sum("n").over(feed) / F.sum("total").over(feed)).alias("share"))
    slots = by_hour.select("feed", "hour_of_day", "of_hour", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    # A day of the week that a new feed hasn't had yet counts as an average one.
    expected = F.col("of_hour") * F.coalesce("share", F.lit(1.0))
    return slots.join(share, ["feed", "weekday"], "left").select("feed", "weekday", "hour_of_day", expected.alias("expected"))


def forecast(model: DataFrame, feeds: list[str], start: str, hours: int = 168) -> DataFrame:
    """``feed, hour, forecast`` for ``hours`` hours from ``start`` on; zero where the model knows nothing."""
    names = model.sparkSession.createDataFrame([(f,) for f in feeds], "feed string")
    ahead = names.select("feed", _hours(F.to_timestamp(F.lit(start)), F.lit(hours)).alias("hour"))
    ahead = ahead.withColumns({"weekday": F.weekday("hour"), "hour_of_day": F.hour("hour")})
    return ahead.join(model, ["feed", "weekday", "hour_of_day"], "left").select("feed", "hour", F.coalesce("expected", F.lit(0.0)).alias("forecast"))
