"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import os
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one `{path,path}` string to avoid a Py4J round trip per entry.
    paths = _get_hadoop_fs_class(spark, "FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file by renaming a hidden temp file, so no partial write is visible."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _rename(
        spark,
        fs,
        _write_temp_file(spark, fs, hadoop_path, text),
        hadoop_path,
        "OVERWRITE",
    )


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Like `write_text`, but return False if the file exists. Only one concurrent writer wins."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _write_temp_file(spark, fs, hadoop_path, text)
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename checks for the target in a separate step; a hard link is atomic.
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, hadoop_path)
                )
            )
        else:
            _rename(spark, fs, temp_path, hadoop_path, "NONE")
    except (FileExistsError, Py4JJavaError):
        if not fs.exists(hadoop_path):
            raise
        return False
    finally:
        fs.delete(temp_path, False)
    return True


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, serializing dates and times in ISO 8601 format."""
    write_text(
        spark, path, json.dumps(document, indent=2, default=lambda ts: ts.isoformat())
    )


def _write_temp_file(spark: SparkSession, system: Any, beside: Any, text: str) -> Any:
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        beside.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def _rename(
    spark: SparkSession, system: Any, source: Any, target: Any, mode: str
) -> None:
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = getattr(rename_enum, mode)
    context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        system.getUri(), system.getConf()
    )
    context.rename(source, target, options)
