"""Intermediate tables in the shared work folder.

A stored table cuts lineage: executors lost later cost a reread, not a
recomputation, and a table used several times is computed once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import new_run_dir


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back."""
    path = new_run_dir(df.sparkSession, f"llm-{label}")
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: splits rows into fixed folds.
    Rows without an id are in no fold (null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to every executor once; tasks get it by calling the result.  Its class
    travels along, so executors need no installed copy of this package."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
