"""Scanning every version of a corpus for secrets, each distinct text once.

A ledger keeps, under the digest of each text (a blob), which rules have scanned
it and what they found. A run scans only pairs of blob and rule that the ledger
lacks, adds them to it, and joins the findings back to every path that holds the
blob. Changing a rule means giving it a new version, which makes all blobs
unseen for that rule alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, saved
from rollcall.plans.warehouse import fresh_path


class Rule(NamedTuple):
    """A pattern for one kind of secret; ``group`` must have ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, "[0-9a-f]{24,}", 0, 24),
)

SPAN = "struct<start:int,end:int,rule:string>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's leftmost non-overlapping matches, in code points, end exclusive.

    Spark tells matches but not their places. These follow from the lengths of
    the matches and of the stretches between them.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(found.alias("hit"), between.alias("gap"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        value = F.regexp_extract(pair["hit"], rule.pattern, rule.group)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule"))
        spans = F.when(F.char_length(value) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None before its first run."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``versions`` (blob, text) that the ledger lacks, and add them to it."""
    spark = versions.sparkSession
    blobs = versions.groupBy("blob").agg(F.any_value("text").alias("text"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = read_ledger(spark, ledger)
    if seen is None:
        blobs = blobs.withColumn("rules", wanted)
    else:
        done = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        blobs = (
            blobs.join(done, "blob", "left")
            .withColumn("rules", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
            .where(F.size("rules") > 0)
        )
    spans = F.concat(
        *[
            F.when(F.array_contains("rules", r.key), find_spans(F.col("text"), r)).otherwise(F.array().cast(f"array<{SPAN}>"))
            for r in rules
        ]
    )
    blobs.select("blob", "rules", spans.alias("spans")).write.mode("append").parquet(ledger)


def find_secrets(
    versions: DataFrame,
    ledger: str | None = None,
    rules: tuple[Rule, ...] = RULES,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Every row of ``versions`` with the struct ``row`` and the spans of its secrets.

    ``row`` has the columns in ``keep``, or all; without the text, findings are
    joined to small rows.

    ``spans`` is sorted by start, then by the order of ``rules``; it is empty for
    texts without secrets. A null text counts as empty. Repeated rows are all
    returned. Without a ledger path, the run keeps a ledger of its own.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text, 256).alias("blob")
    named = versions.select(F.struct(*(keep or versions.columns)).alias("row"), blob)
    ledger = ledger or fresh_path(spark, "llm/secret-ledger")
    update_ledger(versions.select(blob, text.alias("text")), ledger, rules)
    order = F.array(*[F.lit(r.key) for r in rules])
    placed = F.transform(
        F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(order, s["rule"])),
        lambda s: F.struct(s["start"], F.array_position(order, s["rule"]).alias("nth"), s["end"], s["rule"]),
    )
    found = saved(
        read_ledger(spark, ledger)
        .where(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_sort(placed).alias("spans")),
        "secrets",
    )
    spans = F.transform(
        "spans",
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.substring_index(s["rule"], "/", 1).alias("kind")),
    )
    # merged at every size: a broadcast that only small inputs allow would make costs jump
    return named.join(found.hint("merge"), "blob", "left").select(
        "row", "blob", F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,kind:string>>")).alias("spans")
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by spans replaced by ``mark``; spans are sorted by start."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["done"])
            .otherwise(F.concat(state["done"], gap, F.lit(mark)))
            .alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    end = F.aggregate(spans, start, step)
    return F.when(F.size(spans) > 0, F.concat(end["done"], F.substring(text, end["at"] + 1, F.char_length(text)))).otherwise(text)


def redact_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows of ``docs`` (text, perhaps n_chars) with a mark in place of each secret."""
    found = find_secrets(docs, ledger, rules).select("row.*", "spans")
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many secrets of each kind it holds, and where."""
    found = find_secrets(read_table(spark, folder, "documents"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "row.doc_id",
        *[count(rule.kind) for rule in RULES],
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )
