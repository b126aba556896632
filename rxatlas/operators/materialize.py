"""Materialising an intermediate result once, in the cluster's shared folder.

Used where a plan reads the same intermediate several times and re-running it would either cost
a re-scan of the input or, worse, give a different answer (partition ids taken from a range
partitioning that is sampled anew). ``checkpoint`` writes the rows to the checkpoint folder
(``spark.checkpoint.dir``, shared storage on a cluster) and cuts the lineage, so a lost executor
re-reads the files instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxatlas.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, store it in the checkpoint folder and return a DataFrame reading it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
