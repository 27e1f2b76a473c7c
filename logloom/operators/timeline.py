"""What hosts log over time: context and forerunners of errors, silences, kinds of message and their surges.

Hosts are compared as lowercased whole values. A timestamp of 1970-01-01
00:00:00 UTC means that the message gave no time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.predicates import ts_lit

NO_TIME = dt.datetime(1970, 1, 1)


def timed_hosts(messages: DataFrame) -> DataFrame:
    """Messages with a host and a time; ``host`` lowercased."""
    return messages.withColumn("host", F.lower("host")).filter(
        (F.col("host") != "") & (F.col("timestamp") != ts_lit(NO_TIME)))


def error_context(messages: DataFrame, worst_level: int = 2, steps: int = 10) -> DataFrame:
    """``error_id, steps_back, context_id, seconds_before``: the messages that a
    host logged right before each one of level 0 to ``worst_level``.

    Each host's hour is ordered on its own, so a busy host is spread over many
    tasks. Only the first messages of an hour look back further: their context is
    found among the first and last ``steps`` messages of the host's hours.
    """
    rows = timed_hosts(messages).select("host", "timestamp", "id", F.coalesce(
        F.col("level").between(0, worst_level), F.lit(False)).alias("error"),
        F.date_trunc("hour", "timestamp").alias("hour"))
    hour = Window.partitionBy("host", "hour")
    forward, back = [F.col("timestamp"), F.col("id")], [F.desc("timestamp"), F.desc("id")]
    before = F.collect_list(F.struct("id", "timestamp"))
    placed = rows.select("*", F.row_number().over(hour.orderBy(*forward)).alias("place"),
                         F.row_number().over(hour.orderBy(*back)).alias("left"),
                         before.over(hour.orderBy(*forward).rowsBetween(-steps, -1)).alias("context"))
    edges = placed.filter((F.col("place") <= steps) | (F.col("left") <= steps)).withColumn(
        "context", before.over(Window.partitionBy("host").orderBy(*forward).rowsBetween(-steps, -1)))
    found = placed.filter(F.col("error") & (F.col("place") > steps)).unionByName(
        edges.filter(F.col("error") & (F.col("place") <= steps)))
    context = F.posexplode(F.reverse("context")).alias("back", "other")
    seconds = F.unix_micros("timestamp") - F.unix_micros("other.timestamp")
    return found.select(F.col("id").alias("error_id"), "timestamp", context).select(
        "error_id", (F.col("back") + 1).cast("int").alias("steps_back"),
        F.col("other.id").alias("context_id"),
        F.floor(seconds / 1_000_000).cast("long").alias("seconds_before"))


def host_silences(messages: DataFrame, now: dt.datetime,
                  longest: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """``host, silent_from, silent_until``: times longer than ``longest`` without a
    message, the last one open until ``now``. Later messages are left out.

    Each host's days shrink to one row before they are compared. ``longest`` must
    be at least a day, since no silence within a day is looked for.
    """
    if longest < dt.timedelta(days=1):
        raise ValueError("longest must be at least one day")
    days = timed_hosts(messages).filter(F.col("timestamp") <= ts_lit(now)).groupBy(
        "host", F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("day"))
    gaps = days.select("host", F.col("last").alias("silent_from"), following.alias("silent_until"))
    length = F.unix_micros(F.coalesce("silent_until", ts_lit(now))) - F.unix_micros("silent_from")
    return gaps.filter(length > int(longest.total_seconds() * 1_000_000))


def pattern(text: str = "short_message") -> Column:
    """The kind of a message: its text with every run of digits as ``#``."""
    return F.regexp_replace(text, r"\p{Nd}+", "#")


def message_patterns(messages: DataFrame) -> DataFrame:
    """One row per kind of ``short_message``, which is its text with every run of
    digits as ``#``: ``pattern, messages, hosts, worst_level, first_seen, last_seen,
    latest_id``.

    Counts are merged per host first, so that a pattern with a large share of
    all messages reaches its last task as one row per host.
    """
    timed = F.when(F.col("timestamp") != ts_lit(NO_TIME), F.col("timestamp"))
    latest = F.struct((-F.unix_micros("timestamp")).alias("age"), "id")
    hosts = messages.groupBy(
        pattern().alias("pattern"),
        F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("level").alias("worst_level"),
        F.min(timed).alias("first_seen"), F.max(timed).alias("last_seen"), F.min(latest).alias("latest"))
    return hosts.groupBy("pattern").agg(
        F.sum("messages").alias("messages"), F.count_if(F.col("host") != "").alias("hosts"),
        F.min("worst_level").alias("worst_level"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.min("latest")["id"].alias("latest_id"))


def daily_surges(messages: DataFrame, per_day: int = 10) -> DataFrame:
    """``day, rank, pattern, hour_start, messages, usual``: each day's sharpest rises.

    A kind of message rises where an hour has more of it than that hour of the day
    had on average over the week before. Messages are counted per hour first; all
    further steps see one row for each kind and hour.
    """
    hours = messages.filter(F.col("timestamp") != ts_lit(NO_TIME)).groupBy(
        pattern().alias("pattern"), F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"))
    week = Window.partitionBy("pattern", F.hour("hour_start")).orderBy(
        F.unix_date(F.to_date("hour_start"))).rangeBetween(-7, -1)
    before = F.coalesce(F.sum("messages").over(week), F.lit(0))
    # Seven times the rise is a whole number, so ties are ties.
    risen = hours.withColumn("before", before).withColumn("rise", 7 * F.col("messages") - F.col("before")).filter(
        "rise > 0").withColumn("day", F.to_date("hour_start"))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "pattern", "hour_start")
    return risen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_day).select(
        "day", "rank", "pattern", "hour_start", "messages", (F.col("before") / 7).alias("usual"))


def failure_precursors(messages: DataFrame, worst_level: int = 2) -> DataFrame:
    """``failure, warning, failures, preceded, warnings, followed``: which kinds of
    message come on a host within the hour before ones of level 0 to ``worst_level``.

    Messages never meet one by one. A warning within the hour before a failure lies
    in the same clock hour or in the one before it, so the first and last time of each
    kind in a host's hour tell whether there is one; the same holds the other way.
    """
    hour = 3_600_000_000
    micros = F.unix_micros("timestamp")
    rows = timed_hosts(messages).select(
        "host", pattern().alias("pattern"), micros.alias("time"), F.floor(micros / hour).alias("hour"),
        F.coalesce(F.col("level").between(0, worst_level), F.lit(False)).alias("critical"))
    times = rows.groupBy("host", "hour", "pattern", "time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("critical").alias("failures"))
    spans = times.groupBy("host", "hour", "pattern").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.min(F.when(F.col("failures") > 0, F.col("time"))).alias("first_failure"),
        F.max(F.when(F.col("failures") > 0, F.col("time"))).alias("last_failure"))

    def around(other: str, own: str, beside: str, step: int) -> DataFrame:
        """For each host and hour, the kinds in it (time ``own``) and in the hour ``step`` away (``beside``)."""
        here = spans.select("host", "hour", F.col("pattern").alias(other), F.col(own).alias("own"),
                            F.lit(None).cast("long").alias("beside"))
        there = spans.select("host", F.col("hour") - step, F.col("pattern").alias(other),
                             F.lit(None).cast("long").alias("own"), F.col(beside).alias("beside"))
        return here.union(there).groupBy("host", "hour", other).agg(
            F.max("own").alias("own"), F.max("beside").alias("beside")).filter(
            F.col("own").isNotNull() | F.col("beside").isNotNull())

    preceded = times.filter("failures > 0").withColumnRenamed("pattern", "failure").join(
        around("warning", "first", "last", -1), ["host", "hour"]).filter(
        (F.col("own") < F.col("time")) | (F.col("beside") >= F.col("time") - hour)).groupBy(
        "failure", "warning").agg(F.sum("failures").alias("preceded"))
    followed = times.withColumnRenamed("pattern", "warning").join(
        around("failure", "last_failure", "first_failure", 1), ["host", "hour"]).filter(
        (F.col("own") > F.col("time")) | (F.col("beside") <= F.col("time") + hour)).groupBy(
        "failure", "warning").agg(F.sum("n").alias("followed"))
    totals = times.groupBy("pattern").agg(F.sum("n").alias("warnings"), F.sum("failures").alias("failures"))
    return preceded.join(followed, ["failure", "warning"]).join(
        totals.select(F.col("pattern").alias("failure"), "failures"), "failure").join(
        totals.select(F.col("pattern").alias("warning"), "warnings"), "warning").select(
        "failure", "warning", "failures", "preceded", "warnings", "followed")
