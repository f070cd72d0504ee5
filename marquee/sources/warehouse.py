"""Lasting monthly tables whose months are replaced in one small step.

A job writes a month's rows into a folder of its own, beside the older ones:
``<root>/<table>/run=<run>/source=<source>/dt=<stamp>/…``. Only then does ``commit`` name the new
folders, for any number of tables at once, in the next file of ``<root>/_commits``. The latest
complete file says which run holds each table's stamp and source. So a job that fails changes nothing,
a month that comes out empty is empty, and rows of different sources (``crawl``, ``database``) are
replaced apart from each other. Replaced folders stay on disk until they are cleaned up from outside.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.sinks import partition_values, path_exists
from marquee.sources.tables import filesystem

# (table, stamp, source) -> the run that holds its rows; None where there are none.
Entries = dict[tuple[str, str, str], str | None]
_END = "end"


def _commits(spark: SparkSession, root: str) -> tuple[int, Entries]:
    """The number of the last commit file, and what the last complete one says."""
    folder = f"{root}/_commits"
    if not path_exists(spark, folder):
        return 0, {}
    fs, path = filesystem(spark, folder)
    files = sorted((int(s.getPath().getName()), s.getPath()) for s in fs.listStatus(path))
    for _, file in reversed(files):
        stream = fs.open(file)
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        stream.close()
        if lines[-1] == _END:
            return files[-1][0], {tuple(line.split("\t")[:3]): line.split("\t")[3] for line in lines[:-1]}
    return (files[-1][0] if files else 0), {}


def committed(spark: SparkSession, root: str) -> Entries:
    """Which run holds each table's stamp and source."""
    return _commits(spark, root)[1]


def commit(spark: SparkSession, root: str, entries: Entries) -> None:
    """Make the given runs the current ones, all together. Of two jobs that commit at the same time, the
    second one to create the file reads the first one's entries and adds its own to them."""
    while True:
        number, state = _commits(spark, root)
        lines = ["\t".join([*key, run]) for key, run in sorted((state | entries).items()) if run]
        fs, path = filesystem(spark, f"{root}/_commits/{number + 1}")
        try:
            file = fs.create(path, False)
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            continue
        file.write(bytearray("\n".join([*lines, _END]).encode()))
        file.close()
        return


def write_run(rows: DataFrame, root: str, table: str, stamps: list[str], source: str = "crawl", level: str = "dt",
              inner: tuple[str, ...] = ("product",)) -> Entries:
    """Write rows beside the table's earlier ones; returns the entries that make them current.

    ``stamps`` are all values of ``level`` that the rows stand for, also those that have no row.
    """
    run, spark = uuid.uuid4().hex, rows.sparkSession
    rows.withColumn("source", F.lit(source)).write.partitionBy("source", level, *inner).parquet(f"{root}/{table}/run={run}")
    folder = f"{root}/{table}/run={run}/source={source}"
    written = set(partition_values(spark, folder, level)) if path_exists(spark, folder) else set()
    return {(table, stamp, source): run if stamp in written else None for stamp in {*stamps, *written}}


def read_table(spark: SparkSession, root: str, table: str, schema: StructType, source: str | None = None,
               level: str = "dt", stamps: Collection[str] | None = None) -> DataFrame:
    """The current rows of a table, or of its given ``stamps`` alone, in the given columns; naming only
    partition columns reads no data."""
    paths = [f"{root}/{table}/run={run}/source={of}/{level}={stamp}" for (name, stamp, of), run in committed(spark, root).items()
             if name == table and source in (None, of) and (stamps is None or stamp in stamps)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths).select(schema.fieldNames())


def catalog_name(root: str) -> str:
    """A name for the catalog database of a warehouse folder: the same one for the same folder."""
    return f"warehouse_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def _spec(partition: str) -> str:
    """``dt=1/source=a`` as the catalog's statements write it."""
    return "PARTITION (" + ", ".join("{}='{}'".format(*part.split("=", 1)) for part in partition.split("/")) + ")"


def publish(spark: SparkSession, root: str, database: str, schemas: dict[str, StructType], entries: Entries,
            levels: dict[str, list[str]]) -> None:
    """Register the tables in the catalog and point the partitions of ``entries`` at their new folders.

    ``levels`` names each table's partition columns, the stamp first. Doing it again changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, schema in schemas.items():
        parts = [levels[table][0], "source", *levels[table][1:]]
        columns = [f for f in schema.fields if f.name not in parts]
        listed = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in columns] + [f"`{p}` string" for p in parts])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({listed}) USING parquet "
                  f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{root}/{table}'")
        known = [r[0] for r in spark.sql(f"SHOW PARTITIONS {database}.{table}").collect()]
        old, new = [], []
        for (_, stamp, source), run in (e for e in entries.items() if e[0][0] == table):
            folder, spec = f"{root}/{table}/run={run}/source={source}/{parts[0]}={stamp}", f"{parts[0]}={stamp}/source={source}"
            old += [k for k in known if f"{k}/".startswith(f"{spec}/")]
            if run and len(parts) > 2:
                new += [(f"{spec}/{parts[2]}={v}", f"{folder}/{parts[2]}={v}") for v in partition_values(spark, folder, parts[2])]
            elif run:
                new.append((spec, folder))
        if old:
            spark.sql(f"ALTER TABLE {database}.{table} DROP " + ", ".join(_spec(k) for k in old))
        if new:
            spark.sql(f"ALTER TABLE {database}.{table} ADD " + " ".join(f"{_spec(k)} LOCATION '{at}'" for k, at in new))
        spark.catalog.refreshTable(f"{database}.{table}")
