"""Operation outcomes from a stream of status events, one per activity session.

Each micro-batch is reduced to what can still matter for a decision: for every
operation and stretch of time its first and last event and its eleven smallest
checks (see :func:`tenantkit.operators.operations.check_summaries`). Outcomes are
decided from all stored summaries, which merge in any order: an event that
arrives late, in whatever run, corrects its session.

Summaries are stored in tables that never change. After every eighth batch the
last eight tables are merged into one of the next level, after every 64th the
last eight of that level, and so on. So a run reads a few tables for each level,
however many batches came before. Which tables those are follows from the number
of batches alone. A batch that runs again writes its own tables again, and the
outcomes of any earlier moment can still be told, which shows what is new since.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.operators import operations
from tenantkit.sources import storage
from tenantkit.sources.tables import read_table_stream, table_path

EVENT_SCHEMA = "operation_id bigint, seq bigint, ts timestamp, status string"
SUMMARY_SCHEMA = (
    "operation_id bigint, first_ts timestamp, last_ts timestamp, "
    "events array<struct<seq:bigint,ts:timestamp,status:string>>"
)
MERGED_TABLES = 8  # tables of one level that become one of the next; fixed for the life of a work folder
SESSION = ["operation_id", "session_start"]


def _table(work_dir: str, level: int, first_batch: int) -> str:
    return storage.join(work_dir, "summaries", f"level-{level}", f"from-{first_batch}")


def summary_tables(work_dir: str, batches: int) -> list[str]:
    """The fewest stored tables that together hold the first ``batches`` micro-batches."""
    level = 0
    while MERGED_TABLES ** (level + 1) <= batches:
        level += 1
    tables, start = [], 0
    for step in range(level, -1, -1):
        while start + MERGED_TABLES**step <= batches:
            tables.append(_table(work_dir, step, start))
            start += MERGED_TABLES**step
    return tables


def finished_batches(work_dir: str) -> int:
    """How many micro-batches the stream has finished: a position to remember for :func:`changed_outcomes`."""
    files, base = storage.file_system(storage.join(work_dir, "checkpoint", "commits"))
    names = [entry.base_name for entry in files.get_file_info(fs.FileSelector(base, allow_not_found=True))]
    return max((int(name) + 1 for name in names if name.isdecimal()), default=0)


def _read(spark: SparkSession, tables: list[str]) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*tables) if tables else spark.createDataFrame([], SUMMARY_SCHEMA)


def _quiet_outcomes(spark: SparkSession, work_dir: str, batches: int, gap_seconds: float) -> DataFrame:
    """Outcomes after so many batches, of the sessions that had been quiet for the gap by the newest event's time."""
    stored = _read(spark, summary_tables(work_dir, batches))
    newest = stored.agg(F.max("last_ts")).first()[0]
    return operations.decide_sessions(stored, gap_seconds).where(F.col("session_end") <= F.lit(newest).cast("timestamp"))


def run_operation_outcomes_stream(
    spark: SparkSession,
    root: str,
    work_dir: str,
    gap_seconds: float = 1800,
    events_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    end_of_input: bool = True,
) -> DataFrame:
    """Read the status events that are new since the last run and return the outcomes of all sessions.

    ``work_dir`` (a shared folder) holds the checkpoint and the summaries. With
    ``end_of_input`` every session is returned; without, only those that have
    been quiet for the gap at the newest event's time.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        operations.check_summaries(batch, gap_seconds).write.mode("overwrite").parquet(_table(work_dir, 0, batch_id))
        level, size = 1, MERGED_TABLES
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // MERGED_TABLES
            merged = _read(spark, [_table(work_dir, level - 1, first + n * part) for n in range(MERGED_TABLES)])
            operations.merge_summaries(merged, gap_seconds).write.mode("overwrite").parquet(_table(work_dir, level, first))
            level, size = level + 1, size * MERGED_TABLES

    query = (
        read_table_stream(spark, events_dir or table_path(root, "status_events"), EVENT_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", storage.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batches = finished_batches(work_dir)
    if end_of_input:
        return operations.decide_sessions(_read(spark, summary_tables(work_dir, batches)), gap_seconds)
    return _quiet_outcomes(spark, work_dir, batches, gap_seconds)


def changed_outcomes(spark: SparkSession, work_dir: str, since: int, gap_seconds: float = 1800) -> DataFrame:
    """What a reader who knows the outcomes after ``since`` batches has to learn, each session once.

    ``change`` is 'new' for a session that has gone quiet since, 'corrected' if
    late events changed its outcome, and 'withdrawn' if they made it part of
    another session or showed that it goes on; then only the keys are set.
    """
    known = _quiet_outcomes(spark, work_dir, since, gap_seconds)
    current = _quiet_outcomes(spark, work_dir, finished_batches(work_dir), gap_seconds)
    details = [c for c in current.columns if c not in SESSION]
    before, after = (df.select(*SESSION, F.struct(*details).alias(name)) for df, name in ((known, "before"), (current, "after")))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "withdrawn").otherwise("corrected")
    changed = before.join(after, SESSION, "full").where(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(change.alias("change"), *SESSION, "after.*")
