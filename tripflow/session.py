"""Spark session setup and job execution helpers."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every Column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_STEPS = 12
TASKS_PER_CORE = 4
# GC freeze threshold: a worker's imported modules alone exceed it, while tasks leave far fewer objects.
MAX_SCANNED_OBJECTS = 15_000


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripflow").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def built_once(build: Callable) -> Callable:
    """Memoize a Column builder per SparkContext, since each Column operator costs a JVM call."""
    cached_build = cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if it has not finished scaling up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run independent Spark jobs concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _PickledByValue:
    """Wrapper that unpickles to the wrapped function. A plain broadcast would pickle it by reference."""

    def __init__(self, func: Callable):
        self.function = func

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.function),)


def broadcast_function(sc: SparkContext, func: Callable) -> Callable:
    """Broadcast a function and return a proxy for it, to avoid serializing it with every job.

    Workers run garbage collection after every task, and scanning their imported modules takes longer
    than a short task. Those objects are therefore excluded from collection with ``gc.freeze``.
    """

    def wrapper(*args):
        if len(gc.get_objects()) > MAX_SCANNED_OBJECTS:
            gc.collect()
            gc.freeze()
        return func(*args)

    broadcast_var = sc.broadcast(_PickledByValue(wrapper))
    return lambda *args: broadcast_var.value(*args)
