"""Reading and writing the stored tables.

A table is a folder of Parquet files. Plain Parquet has no UPDATE or DELETE, so a
job that changes tables writes new folders and publishes them together by adding one
numbered file that names them all to a log; :func:`current_table` reads what the log names last.
Nothing ever overwrites a folder that may still be read.

:class:`Update` is such a job's view of the tables: its later steps see what its earlier
ones wrote, and it publishes only if no other job has published since it began.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S

SCHEMAS = {
    S.LISTINGS: S.LISTINGS_SCHEMA,
    S.HISTORY: S.HISTORY_SCHEMA,
    S.USERS: S.USERS_SCHEMA,
    S.FAVORITES: S.FAVORITES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file or folder per table."""
    base = base.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``; a stored table keeps its declared column order."""
    return _declared(spark.read.parquet(table_path(base, name)), name)


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    return df if schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema, for a first load."""
    return spark.createDataFrame([], SCHEMAS[name])


# One entry for each published table; ``added`` rows extend the table, others replace it.
_PUBLICATION = "version string, number bigint, name string, path string, added boolean"


class PublishedMeanwhile(RuntimeError):
    """Another job has published since this one read its tables; run it again to build on those."""


def publish_tables(
    tables: dict[str, DataFrame], root: str, version: str | None = None, added: Sequence[str] = ()
) -> dict[str, str]:
    """Write every table to a new folder under ``root``, then publish all of them at once.

    Those named in ``added`` hold only new rows. Returns the folders.
    """
    run = uuid.uuid4().hex
    paths = {name: f"{root.rstrip('/')}/{name}/v={run}" for name in tables}
    for name, df in tables.items():
        df.write.mode("error").parquet(paths[name])
    log_publication(next(iter(tables.values())).sparkSession, root, paths, version or run, added)
    return paths


def log_publication(
    spark: SparkSession, root: str, paths: dict[str, str], version: str, added: Collection[str] = (), after: int | None = None
) -> None:
    """Add one file that names all ``paths`` to the log of ``root``; before that, readers see none of them.

    The file's number follows the last one's. If ``after`` is given and isn't the last number any
    more, nothing is published and :class:`PublishedMeanwhile` is raised.
    """
    while True:
        last = last_publication(publications(spark, root))
        if after is not None and after != last:
            raise PublishedMeanwhile(f"publication {last} of {root} came after {after}")
        entries = [
            {"version": version, "number": last + 1, "name": name, "path": path, "added": name in added}
            for name, path in paths.items()
        ]
        text = "".join(json.dumps(entry) + "\n" for entry in entries)
        if _create_file(spark, f"{root.rstrip('/')}/published/{last + 1:012d}.json", text):
            return


def _create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if ``path`` exists.

    The file system must refuse to rename a file to an existing name, as HDFS does.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    target = fs.Path(path)
    draft = fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    stream = target.getFileSystem(conf).create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    names = fs.FileContext.getFileContext(target.toUri(), conf)
    try:
        names.rename(draft, target, spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as error:
        names.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def publications(spark: SparkSession, root: str) -> list[Row]:
    """The log of ``root``, oldest first: a few short entries for each run."""
    log = f"{root.rstrip('/')}/published"
    if not path_exists(spark, log):
        return []
    return sorted(spark.read.schema(_PUBLICATION).json(log).collect(), key=lambda entry: entry["number"])


def last_publication(log: list[Row]) -> int:
    return log[-1]["number"] if log else 0


def current_table(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """Table ``name`` as last published under ``root``; as stored in ``base`` until a run replaces it."""
    return _published_table(spark, base, publications(spark, root), name)


def _published_table(spark: SparkSession, base: str, log: list[Row], name: str) -> DataFrame:
    whole, more = None, []
    for entry in log:
        if entry["name"] == name and entry["added"]:
            more.append(entry["path"])
        elif entry["name"] == name:
            whole, more = entry["path"], []
    table = _declared(spark.read.parquet(whole), name) if whole else read_table(spark, base, name)
    return table.unionByName(_declared(spark.read.parquet(*more), name)) if more else table


class Update:
    """A job that changes several tables and publishes them together.

    It starts from the tables last published under ``root``, or as stored in ``base`` before
    the first publication. What it writes is seen by its own later steps at once, and by
    others only after :meth:`publish`. A job that stops earlier leaves unused folders behind.
    """

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.base, self.root = spark, base, root.rstrip("/")
        self.log = publications(spark, root)
        self.start = last_publication(self.log)
        self.run = uuid.uuid4().hex
        self.paths: dict[str, str] = {}
        self.added: set[str] = set()

    def published(self, version: str) -> bool:
        """Whether a job of that version had published when this one began."""
        return any(entry["version"] == version for entry in self.log)

    def table(self, name: str) -> DataFrame:
        """The table with this job's own changes."""
        own = [Row(number=0, name=n, path=path, added=n in self.added) for n, path in self.paths.items()]
        return _published_table(self.spark, self.base, [*self.log, *own], name)

    def write(self, name: str, df: DataFrame, added: bool = False) -> DataFrame:
        """Write a new version of a table, or with ``added`` its new rows; returns the table as it now stands."""
        if name in self.paths:
            raise ValueError(f"{name} has been written in this update")
        path = f"{self.root}/{name}/v={self.run}"
        df.write.mode("error").parquet(path)
        self.paths[name] = path
        if added:
            self.added.add(name)
        return self.table(name) if name in SCHEMAS else self.spark.read.parquet(path)

    def publish(self, version: str | None = None) -> dict[str, str]:
        """Publish all that was written, at once; fails if another job has published since the start."""
        log_publication(self.spark, self.root, self.paths, version or self.run, self.added, after=self.start)
        return self.paths


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
