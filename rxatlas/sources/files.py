"""File exports: headed CSV with a leading row id, and GeoJSON features in year folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxatlas.operators.ids import add_serial_id


# Both sides of a CSV: text keeps its outer blanks, quotes, line breaks and the difference of empty and NULL.
FAITHFUL = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_indexed_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ``df`` as headed CSV whose first, blank-named column is a row id (0, 1, ... in ``order``).

    This is the layout of a data-frame export with its index; the ids are assigned on the
    cluster (no row passes through the driver).
    """
    numbered = add_serial_id(df, order, start=-1, name="_row_id")
    numbered.select(F.col("_row_id").alias(""), *df.columns).write.mode("errorifexists").options(**FAITHFUL, nullValue="", emptyValue='""').csv(path)


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType | str, id_name: str = "row_id") -> DataFrame:
    """Read a headed CSV with a leading row-id column, using a declared schema.

    With a schema the header line is skipped rather than trusted: text keys keep their leading
    zeros and a blank header never becomes a column name. ``schema`` omits the id column, which
    is read as ``id_name`` (bigint).
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    full = StructType.fromDDL(f"`{id_name}` BIGINT").fields + fields.fields
    # a blank without quotes is NULL and one in quotes is empty text, so what stands for NULL in between must be neither
    return spark.read.schema(StructType(full)).options(
        **FAITHFUL, nullValue="\0", emptyValue="", multiLine=True, mode="FAILFAST"
    ).csv(path)


def write_geojson_features(features: DataFrame, path: str, partition_by: str = "year") -> None:
    """Write one GeoJSON Feature per line (text) into one folder per ``partition_by`` value."""
    features.select(partition_by, F.col("feature").alias("value")).write.mode("errorifexists").partitionBy(
        partition_by
    ).text(path)
