"""Resumable sequences of loads.

A sequence of steps (days or months applied in order) records each finished
step as a marker file in a shared folder. Rerunning the sequence skips the
finished steps, so a restart resumes at the first unfinished one. Each step
must itself be safe to rerun, which the loads of this package are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from strata.workspace import path_exists, write_marker


def run_steps(spark: SparkSession, progress_dir: str, steps: Iterable[tuple[str, Callable[[], object]]]) -> list[str]:
    """Run ``(name, action)`` steps in order, skipping those already marked done.

    Returns the names of the steps run in this call.
    """
    ran = []
    for name, action in steps:
        marker = f"{progress_dir.rstrip('/')}/{name}.done"
        if path_exists(spark, marker):
            continue
        action()
        write_marker(spark, marker, name)
        ran.append(name)
    return ran
