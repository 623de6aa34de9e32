"""Spark session configuration and helpers for running independent actions concurrently."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# JMX operation name for the ``jcmd`` command System.trim_native_heap.
TRIM_COMMAND = "systemTrimNativeHeap"

# The settings below only reduce run time and resource usage; they never affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Some streams keep every change ID in state, so use RocksDB to store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only where the cluster has not already configured a value.
DEFAULT_SQL_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName("sitegauge")
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, DEFAULT_SQL_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply each setting in ``defaults`` that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, which affect only data read through it."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | overrides).items():
        if initial_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # getOrCreate() records static configs on an existing session, where they have no effect.
                if key in overrides or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def release_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS. This does not affect results.

    The C allocator retains freed memory in many arenas, which a session with hundreds of threads gradually fills.
    Garbage collection does not release them, but they count toward the container's memory limit. This is a no-op
    on JVMs that do not support the trim command.
    """
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = TRIM_COMMAND
    # Use reflection on the interface: Py4J would resolve the method on the implementing class, which is not public API.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError as error:
        log.debug("This JVM cannot give freed native memory back: %s", error)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that a small write does not leave the cluster idle.

    Returns their results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
