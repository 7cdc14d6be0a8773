"""Reading the corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.warehouse import fresh_path

SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of input tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so that neither a second use nor a lost executor
    repeats the work before it. The reread table carries no partitioning, which
    lets adaptive execution split hot keys in later joins. Smaller row groups
    than usual take less memory while wide rows are written.
    """
    spark = df.sparkSession
    path = fresh_path(spark, f"llm/{name}")
    options = {} if row_group_bytes is None else {"parquet.block.size": row_group_bytes}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def without_spaces(text: Column) -> Column:
    """``text`` without its ASCII white space."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text
