"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew splitting
# and partition coalescing, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of cut lineages are removed once their DataFrame is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "profitlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    partition holds roughly 128–256 MB of shuffled data; AQE coalesces the rest.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write there, never to a machine-local
    folder.  Raises when a cluster session names none; a local-mode session
    without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        # A single-machine session without a setting: every task runs on this machine,
        # so a folder of its own is shared by all of them.
        root = tempfile.mkdtemp(prefix="profitlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a frame reading it.

    Used where a job makes several passes over one derived table (bracketing
    percentile passes, medians then the orders they are compared with): the
    passes read the checkpoint instead of recomputing the joins behind it, and a
    lost executor costs a re-read, not a rerun of the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
