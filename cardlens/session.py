"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables below it.  When no folder is configured, a
    local-mode session (tests, a laptop) gets a fresh temporary one; a
    cluster session without it is refused, since machine-local folders are
    not visible to every executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardlens-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


@contextmanager
def _set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, size: str = "4m") -> AbstractContextManager[None]:
    """Within it, what runs hands rows to Python in batches of about ``size`` bytes, so that workers stay small with long texts."""
    return _set(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, shuffle files go as soon as the checkpoint or write that made them is done, so that those of several steps don't add up."""
    return _set(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cardlens/{name}-{uuid.uuid4().hex[:12]}"
