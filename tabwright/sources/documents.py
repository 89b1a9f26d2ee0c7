"""Read and write small JSON documents (reports, fitted parameters, job status) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_STATUS_FILE = "_status.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file and rename it into place, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def flatten_scalars(
    document: Any, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, Any]]:
    """Yield a (dotted path, value) pair for each scalar in a nested document; list indices start at 1."""
    if isinstance(document, (dict, list)):
        for key, child in (
            document.items()
            if isinstance(document, dict)
            else enumerate(document, start=1)
        ):
            yield from flatten_scalars(child, (*path, str(key)))
    else:
        yield ".".join(path), document


@contextmanager
def producing(
    spark: SparkSession, folder: str, made_from: Any = None
) -> Iterator[None]:
    """Mark a folder as unfinished on entry, and as finished only if the ``with`` block succeeds."""
    write_json(spark, f"{folder}/{_STATUS_FILE}", {"finished": False})
    yield
    write_json(
        spark, f"{folder}/{_STATUS_FILE}", {"finished": True, "made_from": made_from}
    )


def is_finished(spark: SparkSession, folder: str, made_from: Any = None) -> bool:
    """Return whether :func:`producing` marked the folder as finished, with a matching ``made_from`` input if given."""
    if not exists(spark, f"{folder}/{_STATUS_FILE}"):
        return False
    status = read_json(spark, f"{folder}/{_STATUS_FILE}")
    return status["finished"] and made_from in (None, status["made_from"])


def require_finished(spark: SparkSession, folder: str) -> None:
    if not is_finished(spark, folder):
        raise ValueError(
            f"{folder} is missing or half written; run the job that writes it again"
        )
