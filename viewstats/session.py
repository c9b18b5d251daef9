"""Session settings the jobs rely on: where to keep durable work files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Rows that a task sorts at once, see ``dealt``.
ROWS_PER_TASK = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job output.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own, which is
    then registered as the checkpoint folder; a cluster session without the
    setting is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for durable job output")
        root = tempfile.mkdtemp(prefix="viewstats-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the work root and read back, for results that
    several later steps read; they start from the files, whichever executors are lost."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` over so many
    tasks that the memory of one stays the same as the log grows."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast join for ``df`` only after counting it: a side that
    has grown past ``max_rows`` is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cluster_settings(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Suggested session settings for a run over ``input_bytes`` of logs on
    ``executor_cores`` cores in total.

    Shuffle partitions start from the input size over the target partition
    size (at least two waves of tasks) and AQE coalesces them at runtime;
    skew-join splitting and the RocksDB state store keep very active boxes
    and large streaming state off the JVM heap.  Pass the result to
    ``SparkSession.builder.config(map=...)``."""
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def run_jobs(actions: list, max_workers: int = 8) -> list:
    """Run independent Spark actions (zero-argument callables that each
    write or collect one result) from a small pool of driver threads, so
    Spark can schedule their tasks side by side.  Returns their results in
    order; the first failure is raised after all actions finished."""
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]
