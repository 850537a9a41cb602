"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results don't depend on these; a value passed to spark-submit takes precedence.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen for the report's 71 columns costs more JIT compilation time than it saves.
    "spark.sql.codegen.maxFields": "64",
}
# These are fixed at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Many steps generate identical code, so cache the compiled classes for reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every expression takes as long as building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying the recommended defaults for keys that aren't configured."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
