"""Small file-system helpers on the Hadoop API of the session (driver-side metadata only)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path (file, folder or glob) names anything."""
    fs, hpath = _fs_and_path(spark, path)
    if any(ch in path for ch in "*?["):
        found = fs.globStatus(hpath)
        return found is not None and len(found) > 0
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names an existing file (not a folder)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly under a folder, with a flag for sub-folders."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder; the target's parent is created first."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, replacing any file already there."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for a job's own scratch output (such as staging), never for a path
    that came from an argument, a setting or the data.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
