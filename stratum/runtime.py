"""Session-level helpers: where jobs may write scratch data, and the run time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Logical run time used when a caller gives none.  A job's output depends only on
# its inputs and this time, so repeated runs produce identical tables; schedulers
# pass the run's logical time explicitly.
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 1, 2, 0, 0)


def resolve_run_time(run_time: dt.datetime | None) -> dt.datetime:
    return DEFAULT_RUN_TIME if run_time is None else run_time


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    in local mode, where it may be unset, a folder is created for the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="stratum-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_root(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return join_path(root, "stratum", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent driver-side steps (each submitting its own Spark jobs) at once.

    Results come back in task order.  Every task runs to its end; then the first
    error, if any, is raised -- so finished loads stay finished, as when the steps
    run one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
