"""Single files, written and looked up by Spark's tasks.

Spark writes tables, not files with given names; when it reads, it skips empty files and keeps an entry for
each file in the driver's memory, too much for millions of small ones. Writing, listing and reading are done here with PyArrow's file systems: local disks, HDFS (where the workers have Hadoop's native client) and the
object stores that it knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root

HIDDEN = re.compile(r"^\.|^_(?!(common_)?metadata)[^=]*$|\._COPYING_$")
#: Bytes of small files that are handed on together.
READ_BYTES = 16 << 20


def qualified(spark: SparkSession, path: str) -> str:
    """The whole URI of a path, not percent-encoded, as Spark's file sources return it."""
    given = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(given).toString()


def file_system(uri: str):
    """The file system of a whole URI, and the path within it."""
    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    # The connectors of Hadoop call Amazon's store s3a.
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def write_files(files: DataFrame, root: str) -> None:
    """Writes each row's ``content`` unchanged to the file ``name`` (a relative path) below ``root``.

    A file that exists is replaced, so a task that runs again does no harm. Null content is empty.
    """
    base = qualified(files.sparkSession, root)

    def write(rows: Iterable[Row]) -> None:
        system, folder = file_system(base)
        made = set()
        for row in rows:
            path = f"{folder.rstrip('/')}/{row.name}"
            parent = path.rpartition("/")[0]
            if parent not in made:
                system.create_dir(parent, recursive=True)
                made.add(parent)
            with system.open_output_stream(path) as out:
                out.write(bytes(row.content or b""))

    files.select("name", "content").foreachPartition(write)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file below a folder, as :func:`qualified` writes it, without hidden files and folders.

    Tasks list the folders, level by level, so the names never meet on one machine. As in Spark's file sources, a
    name is hidden if it starts with ``.``, or with ``_`` and has no ``=``, or if the file is still being copied.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for uri in (uri for batch in batches for uri in batch.path):
            system, folder = file_system(uri)
            found = system.get_file_info(fs.FileSelector(folder))
            for start in range(0, len(found), 10_000):
                seen = [x for x in found[start : start + 10_000] if not HIDDEN.search(x.base_name)]
                names = [f"{uri.rstrip('/')}/{x.base_name}" for x in seen]
                yield pd.DataFrame({"path": names, "folder": [x.type == fs.FileType.Directory for x in seen]})

    checkpoint_root(spark)
    folders, files = spark.createDataFrame([(qualified(spark, root),)], "path string"), []
    while not folders.isEmpty():
        level = folders.mapInPandas(look, "path string, folder boolean").checkpoint()
        files.append(level.where("not folder").select("path"))
        folders = level.where("folder").select("path").repartition(2 * spark.sparkContext.defaultParallelism, "path")
    return reduce(DataFrame.unionByName, files)


def read_files(paths: DataFrame) -> DataFrame:
    """The files named by ``path`` with their bytes: path, modification_time, length, content."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "millis", "content"]
        rows, size = [], 0
        for uri in (uri for batch in batches for uri in batch.path):
            system, path = file_system(uri)
            with system.open_input_stream(path) as source:
                rows.append((uri, system.get_file_info(path).mtime_ns // 1_000_000, source.read()))
            size += len(rows[-1][2])
            if size > READ_BYTES or len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    # Names are short, so Spark would leave very many of them to one task if it chose the number.
    spread = paths.select("path").repartition(4 * paths.sparkSession.sparkContext.defaultParallelism, "path")
    found = spread.mapInPandas(read, "path string, millis bigint, content binary")
    return found.select(
        "path", F.timestamp_millis("millis").alias("modification_time"), F.octet_length("content").cast("bigint").alias("length"), "content"
    )


def empty_files(paths: DataFrame) -> DataFrame:
    """Of the files named by ``path``, those without a byte: path, modification_time."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for uri in batch.path:
                system, path = file_system(uri)
                info = system.get_file_info(path)
                if info.size == 0:
                    found.append((uri, info.mtime_ns // 1_000_000))
            yield pd.DataFrame(found, columns=["path", "millis"])

    looked_up = paths.select("path").mapInPandas(look_up, "path string, millis bigint")
    return looked_up.select("path", F.timestamp_millis("millis").alias("modification_time"))
