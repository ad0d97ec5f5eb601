"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and mix.

``run`` applies :data:`STAGES` to the ``documents`` table in order.  Every stage's result is
written to the shared work folder and read back, so a lost executor never repeats an earlier
stage.  All stages keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import benchmark_matches
from tripkit.llm.mixing import mixed
from tripkit.llm.near_duplicates import first_of_each, near_duplicates
from tripkit.llm.queries import MIX, TOXIC_FROM, toxicity_model
from tripkit.llm.secrets import redacted, scan_secrets
from tripkit.llm.tables import stored, table
from tripkit.llm.toxicity import toxicity_score
from tripkit.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose likelihood of the toxic label is below the limit."""
    score = toxicity_score(spark, toxicity_model(docs, table(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80% or more."""
    return first_of_each(docs, near_duplicates(docs, width=5, percent=80))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item.  They are told apart by their text, so rows
    without an id, or with one that others have, too, are judged on their own."""
    text = F.xxhash64(F.col("text").cast("string"))
    searched = docs.select(text.alias("doc_id"), "text")
    leaks = benchmark_matches(searched, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, text == leaks["leaking"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` brought up to date."""
    clean = redacted(docs, scan_secrets(docs, new_run_dir(spark, "llm-secret-ledger")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources have their weighted shares of the words."""
    return mixed(docs, **MIX)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
