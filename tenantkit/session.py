"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_unions_whole(spark: SparkSession) -> None:
    """Make Spark shuffle the rows of a union before it groups them.

    Spark 4.1 leaves that shuffle out if all parts are partitioned alike. But
    adaptive execution may have merged the partitions of each part differently
    by then, and a group that lies in two partitions gives two wrong results.
    """
    if spark.conf.get(UNION_PARTITIONING, None) != "false":
        spark.conf.set(UNION_PARTITIONING, "false")


def keep_text_batches_small(spark: SparkSession) -> None:
    """Hand texts to Python workers a thousand at a time, unless the session has a setting of its own.

    With Spark's ten thousand, each task holds tens of megabytes of text several
    times over, and a worker keeps that memory for the tasks that follow.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "1000")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library on one machine.

    On a cluster, build the session with the cluster's own settings instead;
    the operators assume nothing about the session beyond adaptive execution.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tenantkit")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None.

    Reads ``spark.checkpoint.dir`` from the session and makes sure the
    SparkContext uses it, so ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, for jobs that are only right when a lost executor loses none of their rows.

    Without one, a session on a single machine gets a temporary folder; a
    cluster session raises, since its nodes share no disk.
    """
    if checkpoint_dir(spark) is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
    return checkpoint_dir(spark)
