"""Session settings and shared work folders.

Jobs that write intermediate tables, streaming checkpoints or keyed state
put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder,
so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime and splits skewed join
# partitions; the RocksDB state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "coursetrail",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session (one machine, where a local folder is shared by every task)
    without the setting gets a new temporary folder; a cluster session
    without it is an error, since lineage cuts and job outputs must survive
    the loss of any one machine.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        current = tempfile.mkdtemp(prefix="coursetrail-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (see ``ensure_checkpoint_dir``)."""
    return ensure_checkpoint_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_root(spark), "coursetrail", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, so later actions see exactly these
    rows even if an executor is lost, but through Spark's columnar writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
