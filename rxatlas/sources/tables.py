"""Path-based Parquet tables: typed creation, appends with serial ids, and atomic replacement.

Two layouts are used:

* **Append tables** (loads that add rows on every run) are a plain folder of Parquet files.
  ``create_table_if_absent`` writes an empty, typed table; ``append_with_ids`` numbers new rows
  after the highest id present, so ids never repeat across appends.
* **Versioned tables** (results replaced as a whole) write each run into a new ``v=<n>`` folder
  and then record ``n`` in a small commit log (``_log``). Readers take the highest committed
  version, so a run that fails part way leaves the previous complete table readable, and no
  reader ever sees a half-written table. Old versions are left in place for the operator's
  retention policy.

Folder names starting with ``_`` are ignored by Spark's file listing, so the log never mixes
with data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def create_table_if_absent(spark: SparkSession, path: str, schema) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists; True if created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], _schema(schema)).write.mode("errorifexists").parquet(path)
    return True


def read_append_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(_schema(schema)).parquet(path)


def with_fresh_ids(rows: DataFrame, after: int = 0, id_col: str = "id") -> DataFrame:
    """Number ``rows`` above ``after``, each task in a range of its own: distinct, with gaps, and without a sort or shuffle."""
    return rows.withColumn(id_col, F.monotonically_increasing_id() + F.lit(after + 1))


def append_with_ids(spark: SparkSession, rows: DataFrame, path: str, schema, id_col: str = "id") -> int:
    """Append ``rows`` to the table at ``path`` with fresh ids after the highest present one.

    Returns the highest id before the append. The table is created first if it does not exist.
    """
    schema = _schema(schema)
    create_table_if_absent(spark, path, schema)
    top = read_append_table(spark, path, schema).agg(F.max(id_col)).first()[0] or 0
    numbered = with_fresh_ids(rows, top, id_col)
    numbered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(path)
    return top


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("version BIGINT, batch BIGINT").parquet(f"{path}/_log")


def current_version(spark: SparkSession, path: str) -> int | None:
    """The highest committed version of a versioned table, or None if nothing is committed."""
    if not path_exists(spark, f"{path}/_log"):
        return None
    return _versions(spark, path).agg(F.max("version")).first()[0]


def replace_table(spark: SparkSession, df: DataFrame, path: str, batch: int | None = None,
                  after: int | None = None) -> int:
    """Write ``df`` as the new content of the versioned table at ``path``; returns the version.

    The data is fully written before the version is committed to the log. A folder left by a
    run that failed before committing is skipped (never reused or deleted), so a replayed run
    writes to a fresh version. ``batch`` (a stream's batch id) is recorded with the version, so
    a replayed batch can tell that it was already applied (``committed``). ``after`` is the
    current version when the caller, the table's only writer, already knows it (0 for none); the
    log is then not read again, which keeps a long-running stream from re-reading a log that
    grows by one file per batch.
    """
    version = ((current_version(spark, path) or 0) if after is None else after) + 1
    while path_exists(spark, f"{path}/v={version}"):
        version += 1
    df.write.mode("errorifexists").parquet(f"{path}/v={version}")
    spark.createDataFrame([(version, batch)], "version BIGINT, batch BIGINT").write.mode("append").parquet(
        f"{path}/_log"
    )
    return version


def committed(spark: SparkSession, path: str) -> tuple[int | None, int | None]:
    """The highest committed version and the highest committed batch id of the versioned table
    at ``path`` (None for either when there is none), from one read of the log."""
    if not path_exists(spark, f"{path}/_log"):
        return None, None
    row = _versions(spark, path).agg(F.max("version"), F.max("batch")).first()
    return row[0], row[1]


def read_versioned_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The content of ``version``, by default the highest committed one."""
    version = current_version(spark, path) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path}/v={version}")
