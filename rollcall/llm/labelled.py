"""Choosing labelled examples to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def half_positive(labels: DataFrame, label: str, most: int) -> tuple[DataFrame, float]:
    """At most ``most`` of the labels, and the share of positive ones among all.

    Half of the chosen labels are positive if there are as many, so that rare
    kinds of positive texts are met; what one side lacks the other fills.
    """
    known = labels.where(F.col(label).isNotNull())
    positive = F.col(label).cast("int") > 0
    total, positives = known.agg(F.count(F.lit(1)), F.count_if(positive)).first()
    wanted = min(positives, max(most // 2, most - (total - positives)))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where(positive).orderBy(*by_hash).limit(wanted).union(known.where(~positive).orderBy(*by_hash).limit(most - wanted))
    return chosen, positives / max(1, total)


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(id, text, label) of at most ``most`` labelled documents, chosen by a hash of their ids.

    Only the ids of the chosen rows are broadcast. Rows whose label is null are
    left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
