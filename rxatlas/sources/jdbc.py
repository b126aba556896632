"""Loading the result of a SQL query from the source database, in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """Run ``query`` on the database at ``url`` (JDBC) and return its rows as a DataFrame.

    Without a partition column the result is read by one task. With ``partition_column`` (a
    numeric or date column of the result) and its bounds, Spark issues ``num_partitions``
    range-restricted queries in parallel; the bounds only decide the split points, no row is
    filtered out. Filters and column selections applied to the returned DataFrame are pushed
    into the database query where the dialect allows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )
