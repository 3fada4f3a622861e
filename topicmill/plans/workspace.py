"""Helpers for checkpointing, the shared checkpoint and output directory, and task sizing."""

import atexit
import math
import re
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from topicmill.sources import folders

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoints: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()
_settings_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(folders.qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="topicmill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config so that a query created in this context captures it."""
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a reliable checkpoint, which survives executor loss.

    Upstream shuffle files are cleaned up, so a job needs only the disk space of its largest step.
    """
    if df not in _checkpoints:
        get_shared_dir(df.sparkSession)
        with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
            query = df.select("*")
        df = query.checkpoint()
        _checkpoints.add(df)
    return df


def materialize_without_stats(df: DataFrame) -> DataFrame:
    """Checkpoint like ``materialize``, but drop plan statistics for use in iterative self-joins.

    Spark preserves size estimates across checkpoints and multiplies them in joins, so the number
    of digits in the estimate would otherwise double on every iteration.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    create_args = jdf.queryExecution().toRdd(), jdf.schema(), False
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(*create_args), spark)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return ``(checkpoint, *metrics)``, with no extra pass unless already checkpointed."""
    if df in _checkpoints:
        return df, *df.agg(*aggregates).first()
    observation = Observation()
    names = [f"figure_{i}" for i in range(len(aggregates))]
    df = materialize(
        df.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        )
    )
    metrics = observation.get
    return df, *(metrics[name] for name in names)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    return materialize_with_metrics(df, count("*"))


class _PickleByValue:
    """Serializes the wrapped value with cloudpickle, including its class definitions."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a topicmill object of bounded size without requiring the package on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to make use of otherwise idle cores."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, total_size: float, max_per_task: float) -> int:
    """Return a task count that uses every core and keeps each task within ``max_per_task``."""
    return max(get_parallelism(spark), math.ceil(total_size / max_per_task))
