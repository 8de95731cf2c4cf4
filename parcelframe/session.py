"""Session construction and the shared work folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
QUANTILE_STRATEGY_CONF = "spark.parcelframe.quantileStrategy"
QUANTILE_AUTO_LIMIT_CONF = "spark.parcelframe.quantileAutoLimit"


def build_session(master: str | None = None, app: str = "parcelframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Timestamps are parsed and grouped in UTC, AQE re-plans joins and
    partition counts at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
               expansion: float = 3.0) -> dict[str, str]:
    """Settings sized to an input of ``input_bytes`` (compressed Parquet) for ``build_session(extra=...)``.

    AQE can merge small shuffle partitions but not split large ones, so the
    initial shuffle partition count is sized for the decoded data (about
    ``expansion`` times the files) at ``target_partition_bytes`` each; AQE then
    coalesces toward the same advisory size.  The count is kept between 200
    and 200,000 (beyond that the shuffle file count, maps x reducers, becomes
    the cost); the plans here aggregate map-side before most shuffles, so the
    shuffled data is usually far smaller than the input.  Scan splits use the
    same size.  Skewed joins are split at run time.
    """
    partitions = max(200, min(200_000, int(input_bytes * expansion // target_partition_bytes) + 1))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given; it names storage every executor
    can reach.  In a local session without it, a fresh folder under the
    system temp directory is created and registered, which is only valid
    because driver and executors share one machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder to write "
            "intermediate tables on a cluster")
    root = tempfile.mkdtemp(prefix="parcelframe-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def quantile_strategy(spark: SparkSession) -> str:
    """How exact quantiles are computed: 'auto', 'aggregate' or 'ranked' (see operators.quantiles)."""
    return spark.conf.get(QUANTILE_STRATEGY_CONF, "auto")


def quantile_auto_limit(spark: SparkSession) -> int:
    """Largest number of values in a group that 'auto' still gives to the aggregate."""
    return int(spark.conf.get(QUANTILE_AUTO_LIMIT_CONF, "2000000"))
