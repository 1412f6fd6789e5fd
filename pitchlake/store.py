"""Look at, read and write small files in whichever store a path names.

Everything goes through Hadoop's file systems, as Spark's own readers and writers
do, so the answers hold for object stores and shared folders too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(path: str):
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(path: str) -> bool:
    files, place = _open(path)
    return files.exists(place)


def is_folder(path: str) -> bool:
    files, place = _open(path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def entries(path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of a file, or of what a folder holds; hidden entries are left out."""
    files, place = _open(path)
    if not files.exists(place):
        return []
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(place)]
    return sorted(f for f in found if not f[0].startswith(("_", ".")))


def has_rows(path: str) -> bool:
    """True for a table that was written before."""
    return bool(entries(path))


def read_bytes(path: str) -> bytes:
    files, place = _open(path)
    stream = files.open(place)
    try:
        return bytes(SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def write_bytes(path: str, content: bytes) -> None:
    files, place = _open(path)
    stream = files.create(place, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(path: str) -> str:
    return read_bytes(path).decode()


def write_text(path: str, text: str) -> None:
    write_bytes(path, text.encode())
