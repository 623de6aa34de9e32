"""Shared scratch storage, reliable checkpoints, and file utilities for any Hadoop file system.

This module never deletes files. Intermediate results are written to ``spark.checkpoint.dir``,
which is accessible to every executor, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_RENAMES = 16

# Path components that Spark's readers skip as metadata or in-progress copies.
_HIDDEN_NAME = re.compile(r"/\.|/_[^=/]*(/|$)|\._COPYING_$")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder for intermediate results. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sitegauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch folder, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which suits large datasets that are read repeatedly or in part.

    Also prefer this in loops. A checkpoint retains the plan's size estimate, which every join
    multiplies, until query planning spends minutes on numbers with millions of digits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``row_count`` and ``metrics`` during the next action on the returned rows."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS row_count"), *metric_cols),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and, in the same pass, compute ``row_count`` and the given aggregates."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and, in the same pass, compute ``row_count`` and the given aggregates."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def _get_hadoop_path_class(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches ``pattern``, a path or glob as accepted by Spark's readers."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_skipped_files(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time (epoch ms) of each file under ``pattern`` that Spark's readers skip.

    A file is skipped if it is empty, has a hidden name, or is in a hidden folder below the matched path.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        search_start = (
            match.getPath().toString().rindex("/")
            if match.isFile()
            else len(match.getPath().toString())
        )
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            path = file.getPath().toString()
            size = file.getLen()
            if not size or _HIDDEN_NAME.search(path, search_start):
                yield path, size, file.getModificationTime()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents unless they exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. ``new_path`` must not already exist."""
    fs, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def rename_files(
    spark: SparkSession, folder: str, name_fn: Callable[[str, str], str]
) -> None:
    """Rename the non-empty part files in ``folder`` and its partitions to ``name_fn(folder_name, file_name)``."""
    fs, root = _get_filesystem_and_path(spark, folder)
    path_class = _get_hadoop_path_class(spark)

    def rename_part_files(parent: Any) -> list[Any]:
        """Rename the part files in one folder, and return its partition subfolders."""
        partitions = []
        for entry in fs.listStatus(parent):
            path = entry.getPath()
            name = path.getName()
            if name.startswith("part-") and entry.getLen():
                if not fs.rename(
                    path, path_class(parent, name_fn(parent.getName(), name))
                ):
                    raise OSError(f"Could not rename {path.toString()}")
            elif "=" in name:
                partitions.append(path)
        return partitions

    folders = [root]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        while folders:
            folders = [
                partition
                for partitions in pool.map(rename_part_files, folders)
                for partition in partitions
            ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or settings file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
