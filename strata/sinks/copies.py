"""Copies of raw drops between stores that are reached with different settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.model import TableRef
from strata.sinks.text import write_numbered_lines
from strata.sources.drops import drop_sizes, read_numbered_lines
from strata.storage import Store


def copy_drops(spark: SparkSession, source: Store, target: Store, ref: TableRef) -> list[str]:
    """Copy every raw drop of ``ref`` to the same folders and names in ``target``.

    Lines are copied as they stand, broken and blank ones too; a last line
    without a line feed gains one. Each store is reached with its own settings,
    which hold for this call alone. Copying again replaces the files. A drop of
    the target that holds a file unknown to the source raises before anything
    is written, because the copy would be a mixture. Returns the copied drops.
    """
    files = drop_sizes(spark, source.root, ref, source.options)
    drops = {drop for drop, _ in files}
    foreign = [f"{drop}/{name}" for drop, name in drop_sizes(spark, target.root, ref, target.options) if drop in drops and (drop, name) not in files]
    if foreign:
        raise ValueError(f"the target holds {len(foreign)} files that the source lacks, such as {foreign[0]}")
    lines = read_numbered_lines(spark, [f"{source.root.rstrip('/')}/{drop}" for drop in sorted(drops)], source.options)
    write_numbered_lines(lines, target.root, target.options, [file for file, size in files.items() if not size])
    return sorted(drops)
