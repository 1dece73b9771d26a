"""Corpus table loading and settings shared by the named queries and pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tastegraph.operators.groups import number_rows


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Return ``(source, weight)``, cycling weights from 1 to ``period`` over sources in code point order, null last."""
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    return sources.select(
        "source", ((col("position") - 1) % period + 1).alias("weight")
    )
