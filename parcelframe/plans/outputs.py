"""Writing a job's independent outputs concurrently.

Each output is its own Spark job.  Submitted from a few driver threads,
the jobs share the cluster instead of queueing, which matters when many
outputs are small and each alone would leave most cores idle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CONCURRENCY_CONF = "spark.parcelframe.outputConcurrency"


def _gigabytes(size: str) -> float:
    units = {"k": 1 / (1 << 20), "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    size = size.strip().lower().rstrip("b")
    if size and size[-1] in units:
        return float(size[:-1]) * units[size[-1]]
    return float(size) / (1 << 30)


def concurrency(spark: SparkSession) -> int:
    """How many outputs to write at once: the configured value, else 3.

    A local session whose single JVM runs with under 4 GB (Spark's default
    is 1 GB) writes one output at a time, since concurrent jobs there share
    the one heap.
    """
    configured = spark.conf.get(CONCURRENCY_CONF, None)
    if configured:
        return max(1, int(configured))
    if spark.sparkContext.master.startswith("local"):
        memory = spark.sparkContext.getConf().get("spark.driver.memory", "1g")
        if _gigabytes(memory) < 4:
            return 1
    return 3


def write_all(spark: SparkSession, tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run every task (a write) on a small thread pool; re-raise the first failure."""
    workers = max(1, min(concurrency(spark), len(tasks)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
