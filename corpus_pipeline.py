"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of input tables) and works on all that
the stage before it kept. All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.exact_dedup import drop_copies
from rollcall.llm.ngram_join import drop_near_duplicates
from rollcall.llm.packing import pack_documents, word_tokenizer
from rollcall.llm.secret_scan import redact_secrets
from rollcall.llm.tables import read_table, saved
from rollcall.llm.toxicity import document_index, drop_toxic


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go; the examples to learn from come from the folder's labels."""
    return drop_toxic(docs, document_index(spark, folder))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the longest original stays."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, one document stays."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents stay, with a mark in place of each secret."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
