"""Long-running operations and run history: outcomes from status logs, latest runs.

The platform polls an operation at most eleven times. ``operation_outcomes``
keeps only each operation's first eleven distinct checks with a ``dense_rank``
filter, which Spark turns into a per-partition group limit before the
shuffle, so an operation stuck for millions of polls costs no more than one
with eleven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.functions.numbering import rank_within_groups

MAX_CHECKS = 11

SUCCEEDED = ["Succeeded"]
FAILED = ["Failed", "Undefined"]
HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
IN_PROGRESS = ["Running", "NotStarted"]
STRETCH_KEYS = ["operation_id", "stretch"]


def _decide(checks: DataFrame, keys: list[str]) -> DataFrame:
    """Decide per key from rows carrying ``check`` (1-based rank by seq), ``seq``, ``ts``, ``status``."""
    status = F.col("status")
    decisive = F.coalesce(status.isin(SUCCEEDED + FAILED), F.lit(False))
    progressing = F.coalesce(status.isin(IN_PROGRESS), F.lit(False))
    deciding = decisive | ((F.col("check") == 1) & ~progressing)
    agg = checks.groupBy(*keys).agg(
        F.min(F.when(deciding, F.col("check"))).alias("decided_check"),
        F.max("check").alias("seen"),
        F.min_by(F.struct("seq", "ts", "status"), F.when(deciding, F.col("check"))).alias("d"),
    )
    decided = F.col("decided_check").isNotNull()
    d_status = F.col("d.status")
    by_status = F.coalesce(d_status.isin(SUCCEEDED + FAILED), F.lit(False))
    outcome = (
        F.when(~decided, F.when(F.col("seen") >= MAX_CHECKS, F.lit("timeout")).otherwise(F.lit("pending")))
        .when(F.coalesce(d_status.isin(SUCCEEDED), F.lit(False)), F.lit("succeeded"))
        .otherwise(F.lit("failed"))
    )
    reason = F.when(decided, F.when(by_status, F.lit("status")).otherwise(F.lit("unknown_status")))
    return agg.select(
        *keys,
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(decided, F.col("d.seq")).alias("decided_seq"),
        F.when(decided, F.col("d.ts")).alias("decided_ts"),
        F.coalesce(F.col("decided_check"), F.col("seen")).cast("int").alias("checks"),
    )


def first_checks(events: DataFrame, keys: list[str]) -> DataFrame:
    """The first eleven distinct checks (by seq) of every key, with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy("seq")
    ranked = events.select(*keys, "seq", "ts", "status").withColumn("check", F.dense_rank().over(w))
    return ranked.where(F.col("check") <= MAX_CHECKS).dropDuplicates([*keys, "seq"])


def operation_outcomes(status_events: DataFrame) -> DataFrame:
    """Outcome of every operation from its polled status log."""
    return _decide(first_checks(status_events, ["operation_id"]), ["operation_id"])


def _end_after(ts: Column, gap_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(gap_micros))


def _stretch(ts: str, gap_seconds: float) -> Column:
    """The number of the stretch of time, as long as the gap, that ``ts`` lies in."""
    return F.floor(F.unix_micros(ts) / int(round(gap_seconds * 1_000_000))).alias("stretch")


def _summaries(spans: DataFrame, events: DataFrame) -> DataFrame:
    """The first and last time of every stretch beside its first eleven checks."""
    checks = first_checks(events, STRETCH_KEYS).groupBy(*STRETCH_KEYS).agg(F.collect_list(F.struct("seq", "ts", "status")).alias("events"))
    return spans.join(checks, STRETCH_KEYS).select("operation_id", "first_ts", "last_ts", "events")


def check_summaries(status_events: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """What the events of each operation say in each stretch of time that is as long as the gap.

    Events in one stretch are less than the gap apart, so they belong to one
    session, whose first eleven checks are among the first eleven of its
    stretches. Columns: operation_id, first_ts, last_ts, events. Summaries of
    parts of a log merge to those of the whole.
    """
    events = status_events.where("ts is not null").select("operation_id", "seq", "ts", "status", _stretch("ts", gap_seconds))
    spans = events.groupBy(*STRETCH_KEYS).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return _summaries(spans, events)


def merge_summaries(summaries: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """One summary for each operation and stretch from those of several parts of a log."""
    parts = summaries.withColumn("stretch", _stretch("first_ts", gap_seconds))
    spans = parts.groupBy(*STRETCH_KEYS).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return _summaries(spans, parts.select(*STRETCH_KEYS, F.inline("events")))


def decide_sessions(summaries: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Outcome of every session, from the summaries of its events in any order."""
    gap = int(round(gap_seconds * 1_000_000))
    in_time = Window.partitionBy("operation_id").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.unix_micros("first_ts") - F.unix_micros(before) >= gap)
    located = summaries.withColumn("opened", F.when(opens, F.col("first_ts"))).withColumn(
        "session_start", F.max("opened").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    keys = ["operation_id", "session_start"]
    ends = located.groupBy(*keys).agg(F.max("last_ts").alias("last_ts"))
    decided = _decide(first_checks(located.select(*keys, F.inline("events")), keys), keys)
    end = F.timestamp_micros(F.unix_micros("last_ts") + gap).alias("session_end")
    return decided.join(ends, keys).select(*keys, end, "outcome", "decided_seq", "checks")


def session_outcomes(status_events: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Outcome of every activity session of every operation, decided on its own events.

    A session ends where the next event is at least ``gap_seconds`` later;
    ``session_end`` is its last event's time plus the gap.
    """
    return decide_sessions(check_summaries(status_events, gap_seconds), gap_seconds)


def latest_refreshes(run_history: DataFrame, top: int | None = None) -> DataFrame:
    """Runs of every item ranked newest first (null start last, ties by id), optionally cut at ``top``.

    With ``top`` the ranking is a window whose filter Spark applies as a group
    limit before the shuffle. Without it every run is ranked; items with most
    of the runs are common, so the ranking avoids sorting one item in one
    task (see :func:`tenantkit.functions.numbering.rank_within_groups`).
    """
    columns = ["itemId", "rank", "id", "kind", "refreshType", "startTime", "endTime", "status"]
    order = [F.col("startTime").desc_nulls_last(), F.col("id").asc()]
    if top is not None and top >= 1:
        w = Window.partitionBy("itemId").orderBy(*order)
        ranked = run_history.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked.where(F.col("rank") <= top).select(*columns)
    runs = run_history.select("itemId", "id", "kind", "refreshType", "startTime", "endTime", "status")
    return rank_within_groups(runs, ["itemId"], order, "rank").select(*columns)


def capacity_peaks(run_history: DataFrame, workspaces: DataFrame) -> DataFrame:
    """For every capacity and UTC day: its runs, the most in progress at once, and when that was first reached.

    Runs are cut at full hours. What is in progress at the start of an hour is
    counted there again, so each hour of a capacity is summed up by itself and
    a busy capacity is spread over many tasks.
    """
    start, end, hour = F.col("start"), F.col("end"), F.col("hour")
    capacities = workspaces.where("capacityId is not null").select(F.col("id").alias("workspaceId"), "capacityId")
    runs = (
        run_history.where("startTime < endTime")
        .select("id", "workspaceId", F.unix_micros("startTime").alias("start"), F.unix_micros("endTime").alias("end"))
        .dropDuplicates(["id"])
        .join(capacities, "workspaceId")
    )
    hours = F.sequence(start - F.pmod(start, F.lit(HOUR)), end - 1, F.lit(HOUR))
    slices = runs.select("capacityId", "start", "end", F.explode(hours).alias("hour"))
    new_today = (start >= hour) | (F.pmod(hour, F.lit(DAY)) == 0)
    begins = F.struct(F.greatest(start, hour).alias("at"), F.lit(1).alias("change"), new_today.cast("int").alias("new"))
    stops = F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    changes = F.when(end < hour + HOUR, F.array(begins, stops)).otherwise(F.array(begins))
    moments = (
        slices.select("capacityId", "hour", F.inline(changes))
        .groupBy("capacityId", "hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    )
    running = F.sum("change").over(Window.partitionBy("capacityId", "hour").orderBy("at"))
    counted = moments.select("capacityId", ((hour - F.pmod(hour, F.lit(DAY))) / DAY).cast("int").alias("day"), "at", "new", running.alias("running"))
    return (
        counted.groupBy("capacityId", "day")
        .agg(F.sum("new").alias("runs"), F.max("running").alias("peak"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"))
        .select("capacityId", F.date_from_unix_date("day").alias("day"), "runs", "peak", F.timestamp_micros("peak_at").alias("peak_at"))
    )
