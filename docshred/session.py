"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # XML compresses so well that even a small shuffle partition takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording call sites adds several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_BYTES = 8 * 1024 * 1024
SHUFFLE_PARTITIONS_PER_CORE = 16

_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    # The default open cost of 4 MB per file would limit each task to two files, however small they are.
    "spark.sql.files.openCostInBytes": 16 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SETTINGS_LOCK = Lock()
# Per session: the number of active ``small_tasks`` contexts, and the stack that restores settings when the last exits.
_ACTIVE_CONTEXTS: dict[SparkSession, tuple[int, ExitStack]] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("docshred").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def call_with_settings[Result](
    spark: SparkSession, overrides: Mapping[str, str], func: Callable[[], Result]
) -> Result:
    """Call ``func`` with temporary ``settings``. Holds a lock shared with other callers, so keep the call short."""
    with _SETTINGS_LOCK, settings(spark, overrides):
        return func()


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _small_task_settings(spark: SparkSession) -> dict[str, str]:
    sizes = {
        key: min(cap, _parse_byte_size(spark.conf.get(key, None) or str(cap)))
        for key, cap in _TASK_SIZES.items()
    }
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    num_partitions = max(
        int(configured),
        SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return {
        key: str(value)
        for key, value in (sizes | {_INITIAL_PARTITIONS: num_partitions}).items()
    }


@contextmanager
def small_tasks(spark: SparkSession, min_partitions: int = 0) -> Iterator[None]:
    """Target ``TASK_BYTES`` per task for jobs run in this context, keeping any lower session settings.

    Spark sizes tasks by compressed bytes and uses one task per core until each reaches 64 MB or more. That is too
    large for rows that expand to many times their stored size. Contexts may be nested or overlap across threads.

    Spark coalesces small shuffle partitions but never splits those of an aggregation. For large inputs, set
    ``min_partitions`` as a lower bound on the initial partition count; see ``balance.estimate_shuffle_partitions``.
    """
    with _SETTINGS_LOCK:
        ref_count, exit_stack = _ACTIVE_CONTEXTS.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(settings(spark, _small_task_settings(spark)))
        if min_partitions > int(spark.conf.get(_INITIAL_PARTITIONS)):
            exit_stack.enter_context(
                settings(spark, {_INITIAL_PARTITIONS: str(min_partitions)})
            )
        _ACTIVE_CONTEXTS[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_count, exit_stack = _ACTIVE_CONTEXTS.pop(spark)
            if ref_count > 1:
                _ACTIVE_CONTEXTS[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()
