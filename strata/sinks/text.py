"""Text files whose names and lines the caller decides.

Spark names its output files itself, so the lines are written to a folder of
this call in the same store, one file each, and then take their final names.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.storage import call_options, file_system, hadoop_conf

FILE = ["drop_path", "file_name"]
NAMING_THREADS = 16


def write_numbered_lines(lines: DataFrame, root: str, options: dict | None = None, without_lines: list[tuple[str, str]] = ()) -> int:
    """Write ``{root}/{drop_path}/{file_name}`` for every file of ``lines``, in the order of ``line_no``.

    Each file is replaced as a whole or, if the job stops, stays as it was;
    other files are left alone. Every line ends with a line feed, also the last.
    ``without_lines`` names files that become empty. Returns the number of files.
    """
    spark = lines.sparkSession
    options = call_options(spark, root, options)
    scratch = f"{root.rstrip('/')}/_lines-{uuid.uuid4().hex}"
    dealt = lines.select(*[F.col(c).alias(f"_{c}") for c in FILE], "line_no", F.coalesce("line", F.lit("")).alias("line"))
    keys = [f"_{c}" for c in FILE]
    ordered = dealt.repartition(*keys).sortWithinPartitions(*keys, "line_no").drop("line_no")
    ordered.write.partitionBy(*keys).options(**options).text(scratch, lineSep="\n")

    fs, folder = file_system(spark, scratch, options)
    parts = [status.getPath().toString() for status in fs.globStatus(file_system(spark, f"{scratch}/*/*/part-*", options)[1]) or []]
    named = {}
    for part in parts:
        drop, name = (unquote(x.split("=", 1)[1]) for x in part.split("/")[-3:-1])
        if named.setdefault((drop, name), part) != part:
            raise RuntimeError(f"{drop}/{name} was written in several parts")
    _name_files(spark, root, options, fs, named)
    fs.delete(folder, True)
    for path, name in without_lines:
        fs.create(file_system(spark, f"{root.rstrip('/')}/{path}/{name}", options)[1], True).close()
    return len(named) + len(without_lines)


def _name_files(spark: SparkSession, root: str, options: dict, fs, named: dict) -> None:
    """Move each written file to its name, replacing the file that has it."""
    jvm = spark.sparkContext._jvm
    conf, uri = hadoop_conf(spark, options), jvm.org.apache.hadoop.fs.Path(root).toUri()
    open_ = jvm.org.apache.hadoop.fs.FileContext.getFileContext
    context = open_(uri, conf) if uri.getScheme() else open_(conf)
    rename, path = getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), jvm.org.apache.hadoop.fs.Path
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    base = root.rstrip("/")
    # For every file it moves, a FileContext starts local processes that look for links; only a file to be replaced needs it.
    local = fs.getUri().getScheme() == "file"

    def name(file: tuple[str, str]) -> None:
        written, target = path(named[file]), path("/".join([base, *file]))
        if not local or fs.exists(target):
            context.rename(written, target, replace)
        elif not fs.rename(written, target):
            raise OSError(f"{target} could not be written")

    with ThreadPoolExecutor(NAMING_THREADS) as pool:
        list(pool.map(lambda drop: fs.mkdirs(path(f"{base}/{drop}")), sorted({drop for drop, _ in named})))
        list(pool.map(name, named))
