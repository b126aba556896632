"""From raw documents to a mixed, deduplicated and tokenised training corpus, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. ``docs`` is what the stage before
it kept, and ``folder`` holds the tables that do not change, such as the benchmark. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.llm.decontaminate import contaminated, mark_benchmark_text
from rxatlas.llm.frames import without
from rxatlas.llm.language import keep_known_languages
from rxatlas.llm.mixing import count_words, mix
from rxatlas.llm.simhash_dedup import drop_near_duplicates
from rxatlas.llm.token_store import store_and_index
from rxatlas.session import fresh_output_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without text or letters go."""
    return keep_known_languages(docs, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark questions and answers."""
    marked = mark_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.where(~contaminated()).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to twice each."""
    mixed = mix(docs, count_words(F.col("text")), [F.col("doc_id"), F.xxhash64("text")])
    again = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], again.alias("__copy")).drop("__copy")


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids in the files written."""
    return store_and_index(without(docs, "start", "n_tokens", "ids"))


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each),
    ("decontamination", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_ids", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_output_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
