"""Layer tables to and from an external relational database over JDBC.

The caller supplies the JDBC URL, credentials and driver on the classpath.
Reads of large tables are split into ``num_partitions`` range queries on a
numeric column so that executors read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``mode`` is overwrite, append or errorifexists."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a query result; partitioned when a column and bounds are given."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if query is not None and partition_column is None:
        reader = reader.option("query", query)
    else:
        source = table if table is not None else f"({query}) AS q"
        reader = reader.option("dbtable", source)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
