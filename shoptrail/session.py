"""Session settings and the shared work folder.

Jobs that write (marts, landed text, stream checkpoints and sinks) put their
output under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. A job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "shoptrail", master: str | None = None, rocksdb_state: bool = True,
                  **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans shuffles at run time (coalescing small partitions and
    splitting skewed ones); the Spark UI stays off. Generated methods above
    8000 bytes of bytecode fall back to smaller per-expression code: HotSpot
    never JIT-compiles larger methods, and the raw-line parsers fuse many
    regular expressions into one stage. Streaming state lives in RocksDB
    (off the JVM heap, with changelog checkpoints) unless ``rocksdb_state`` is
    false: the exact cumulative visitor count keeps one state row per user.
    Extra settings override.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session has none, since writing jobs need a folder every
    executor can reach.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; writing jobs need a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/shoptrail/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog table or streaming query name that cannot clash with another run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
