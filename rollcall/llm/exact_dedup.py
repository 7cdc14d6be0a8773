"""Exact deduplication by sorting the corpus on its content.

Texts are equal when they agree after all ASCII white space is deleted. The
corpus is range-partitioned on content by sampled splitters and sorted, which
places equal texts next to each other; neighbours are then compared in full.
Of equal texts the longest original stays, then the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, shuffle_partitions, without_spaces

HEAD_CHARS = 32


def _crowded_texts(texts: DataFrame, most_rows: int) -> DataFrame:
    """Texts with more than ``most_rows`` copies: their number and the best copy."""
    return (
        texts.groupBy(F.col("digest").alias("crowded"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("rank").alias("best"))
        .where(F.col("copies") > most_rows)
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with what became of it.

    Adds keep_id (id of the copy that stays), group_size, kept and
    text_sha256 (of the text without white space). A null text counts as empty,
    so null, empty and blank texts are copies of each other. A null id sorts
    last. Of repeated rows exactly one is kept. An empty table gives no rows.

    The range key is a short head of the content and its digest, so that the
    splitters sampled by the driver stay small; the sort compares whole texts.
    A text with more copies than a quarter of an average partition is dealt to
    several sorted runs. At most four such texts exist for each partition,
    which bounds the broadcast table that holds them.
    """
    spark = docs.sparkSession
    partitions = shuffle_partitions(spark)
    most_rows = max(1, docs.count() // (4 * partitions))
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rank = F.struct((-F.char_length(text)).alias("shorter"), F.col(f"row.{id_col}").isNull(), F.col(f"row.{id_col}").alias("id"))
    texts = docs.select(F.struct("*").alias("row")).select(
        "row",
        rank.alias("rank"),
        F.sha2(without_spaces(text), 256).alias("digest"),
        F.left(without_spaces(text), F.lit(HEAD_CHARS)).alias("head"),
    )
    crowded = F.broadcast(_crowded_texts(texts, most_rows))
    runs = F.ceil(F.col("copies") / most_rows)
    dealt = texts.join(crowded, F.col("digest") == F.col("crowded"), "left").withColumn(
        "run", F.coalesce(F.pmod(F.xxhash64("rank.id"), runs), F.lit(0))
    )
    keys = ["head", "digest", "run"]
    equal = Window.partitionBy(*keys, "content")
    return (
        dealt.repartitionByRange(*keys)
        .withColumn("content", without_spaces(text))
        .withColumn("place", F.row_number().over(equal.orderBy("rank")))
        .withColumn("first", F.coalesce("best", F.min("rank").over(equal)))
        .select(
            "row",
            F.col("first.id").alias("keep_id"),
            F.coalesce("copies", F.count(F.lit(1)).over(equal)).alias("group_size"),
            ((F.col("place") == 1) & F.col("rank").eqNullSafe(F.col("first"))).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return mark_copies(docs, id_col, text_col).where("kept").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
