"""Session settings and the shared work location.

Jobs that write (upserts, layouts, checkpoints) place their files under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. UTC keeps fetch days and timestamps stable
# across machines; AQE re-plans joins and coalesces shuffle partitions at run
# time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "barkeep",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the cluster names none: a machine-local fallback would be lost
    with its executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/barkeep/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under the shared checkpoint root and read it back.

    Cuts the lineage (later steps read the written rows, so they may safely
    overwrite the inputs ``df`` was computed from, and a lost executor does
    not force recomputation) at the cost of one write, unlike
    ``checkpoint(eager=True)``, which computes its input twice. Returns the
    staged frame and its folder, which the caller removes when done.
    """
    spark = df.sparkSession
    path = work_path(spark, f"stage/{name}")
    try:
        df.write.mode("overwrite").parquet(path)
    except BaseException:
        remove_staged(spark, path)
        raise
    return spark.read.schema(df.schema).parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``stage`` in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
