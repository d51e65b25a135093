"""Paths on the session's file systems, and small named files (reports) written by executors."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import SparkSession


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system's scheme; without one, the session's default file system is meant."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def file_system(path: str):
    """The file system of ``path`` and the path on it, for use inside tasks, which have no Spark session.

    Give a path that starts from ``full_path``.
    """
    import pyarrow.fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path
    # Spark calls the same store s3a that others call s3.
    return pafs.FileSystem.from_uri(parsed._replace(scheme={"s3a": "s3"}.get(parsed.scheme, parsed.scheme)).geturl())


def write_text(folder: str, name: str, text: str) -> None:
    """Write ``text`` as ``<folder>/<name>`` (UTF-8), creating the folder if needed; runs inside tasks."""
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    with fs.open_output_stream(f"{path.rstrip('/')}/{name}") as out:
        out.write(text.encode("utf-8"))


def local_path(folder: str) -> str:
    """The plain path of a ``file:`` folder (for readers that want one)."""
    parsed = urlparse(folder)
    return parsed.path if parsed.scheme == "file" else folder
