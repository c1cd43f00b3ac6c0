"""Catalog tables and relational databases.

``create_tables`` registers the four stored tables in Spark's catalog with their
declared types, each over an explicit location, if they are not there yet. The
JDBC helpers read a whole table in parallel slices of its key and append frames
in batches; they follow Spark's public JDBC data source and need the database's
driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domus.sources.tables import SCHEMAS


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and each stored table if missing, as Parquet under ``location``.

    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_database'")
    names = []
    for name, schema in SCHEMAS.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table in ``partitions`` parallel slices of the numeric ``key``.

    Filters and column selections on the result are pushed into each slice's query.
    """
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to a database table with batched inserts from every partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
