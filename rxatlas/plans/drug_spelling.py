"""Drug names that the catalogue lacks, with the catalogue name that each may be a misspelling of.

Names are compared through an index of their runs of three letters. A few changed letters leave some run as it was, so
the nearest name shares one unless it is far off. The best name that shares a run thus tells how far the nearest one
can be, and whether it must share a run at all. Only where it need not, names of a fitting length are compared too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.materialize import materialize
from rxatlas.plans.deliveries import name_key
from rxatlas.tables import Tables

RUN = 3


def letter_runs(name: str) -> Column:
    """The distinct runs of three characters of a name, with marks around it so that its ends count as much as its middle."""
    marked = F.concat(F.lit("\x01" * (RUN - 1)), F.col(name), F.lit("\x02" * (RUN - 1)))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + RUN - 1), lambda i: F.substring(marked, i, F.lit(RUN))))


def nearest_names(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each ``name``, the ``key`` in ``catalogue`` with the smallest edit ``distance`` and its ``suggestion``, which also decides ties.

    An edit touches at most three runs. So a name at distance d shares a run if d is below a third of the runs that there are.
    """
    best = F.min(F.struct(F.levenshtein("name", "key").alias("distance"), "suggestion")).alias("best")
    runs = catalogue.withColumn("run", F.explode(letter_runs("key")))
    met = names.withColumn("run", F.explode(letter_runs("name"))).join(runs, "run").select("name", "key", "suggestion").distinct()
    first = materialize(names.join(met.groupBy("name").agg(best), "name", "left"))
    sure = F.coalesce(RUN * F.col("best.distance") < F.length("name") + RUN - 1, F.lit(False))
    # without a shared run, no name can be farther than the longer of both is long
    shortest = catalogue.agg(F.min(F.length("key"))).first()[0] or 0
    reach = F.coalesce("best.distance", F.greatest(F.length("name"), F.lit(shortest)))
    rest = first.where(~sure).select("name", F.explode(F.sequence(F.greatest(F.lit(0), F.length("name") - reach), F.length("name") + reach)).alias("length"))
    others = rest.join(catalogue.withColumn("length", F.length("key")), "length").groupBy("name").agg(best)
    found = first.where(sure).union(first.where(~sure).select("name").join(others, "name", "left"))
    return found.select("name", "best.suggestion", "best.distance")


def unknown_drug_names(t: Tables) -> DataFrame:
    """Names in either delivery that the catalogue lacks: their rows and claims, and the nearest catalogue name.

    Names are compared in lower case without outer spaces. Rows are counted by name before anything else, so only distinct names are looked up.
    """
    rows = t.prescription.select("drug_name", "total_claim_count").union(t.prescription_yearly.select("drug_name", "total_claim_count"))
    used = rows.where("drug_name IS NOT NULL").groupBy(name_key("drug_name").alias("name")).agg(
        F.count("*").alias("row_count"), F.coalesce(F.sum("total_claim_count"), F.lit(0)).alias("claims")
    )
    catalogue = t.drug.where("drug_name IS NOT NULL").groupBy(name_key("drug_name").alias("key")).agg(F.min("drug_name").alias("suggestion"))
    unknown = materialize(used.join(catalogue, F.col("name") == F.col("key"), "left_anti"))
    return unknown.join(nearest_names(unknown.select("name"), catalogue), "name").select("name", "row_count", "claims", "suggestion", "distance")
