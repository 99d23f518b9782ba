"""Secret scanning with an incremental ledger of blobs.

A text is known by its SHA-256, so each distinct text is one blob however many documents, paths or
historical versions hold it.  The ledger lists which blobs were scanned with which version of which
rule and what was found; a run scans only the pairs that it lacks and joins the findings back to all
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditgraph.llm.corpus import read_documents
from creditgraph.session import fresh_folder, staged


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `least` characters; raise `version` with any change."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        1,
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=8,
    ),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)
LEDGER = "blob binary, rule string, version int, matches array<struct<gap:int,size:int,found:boolean>>"
SPREAD = 16


def matches(text: Column, rule: Rule) -> Column:
    """Every match in order: characters since the one before, its own, and whether it counts."""
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"),
    )
    measured = F.transform(
        F.filter(parts, lambda m: m["all"].isNotNull()),  # the last gap has no match after it
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"), (F.length(m["part"]) >= rule.least).alias("found")
        ),
    )
    return F.when(text.rlike(rule.pattern), measured).otherwise(F.array().cast("array<struct<gap:int,size:int,found:boolean>>"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def extend_ledger(blobs: DataFrame, docs: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> None:
    """Scan the pairs of blob and rule version that the folder `ledger` lacks and append them to it.

    `blobs` and `docs` have `id` and `blob`; `docs` has the texts too.  A run that fails half-way leaves
    the ledger as it was.
    """
    spark = blobs.sparkSession
    wanted = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    holders = blobs.groupBy("blob").agg(F.min("id").alias("id"))
    pairs = holders.select("id", "blob", F.inline(wanted))
    todo = pairs.join(read_ledger(spark, ledger), ["blob", "rule", "version"], "left_anti")
    todo = todo.groupBy("id", "blob").agg(F.collect_set("rule").alias("rules")).withColumnsRenamed({"id": "holder", "blob": "todo"})
    texts = docs.join(todo.hint("shuffle_hash"), docs["id"].eqNullSafe(F.col("holder")) & (docs["blob"] == F.col("todo")))
    scans = [
        F.when(
            F.array_contains("rules", r.name),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), matches(F.col("text"), r).alias("matches")),
        )
        for r in rules
    ]
    found = texts.select("blob", F.inline(F.filter(F.array(*scans), lambda s: s.isNotNull())))
    found.dropDuplicates(["blob", "rule"]).write.mode("append").parquet(ledger)


def findings(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """`blob` and its `found` spans (`start`, `rank` of the rule, `kind`, `end`) in code points, in order."""
    ranks = spark_map({r.name: i for i, r in enumerate(rules)})
    current = F.concat_ws(":", "rule", "version").isin([f"{r.name}:{r.version}" for r in rules])
    each = ledger.where(current & (F.size("matches") > 0)).select("blob", "rule", F.posexplode("matches").alias("nth", "m"))
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("blob", "rule").orderBy("nth"))
    spans = each.withColumn("end", end).where("m.found")
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), ranks[F.col("rule")].alias("rank"), F.col("rule").alias("kind"), "end")
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("found"))


def spark_map(values: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def find_secrets(
    docs: DataFrame,
    ledger: str,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    places: tuple[str, ...] = (),
) -> DataFrame:
    """Per row: its id, its columns `places` and `found`, the array of secrets in its text, empty where there are none.

    `ledger` is a folder that this run extends and later runs can use again.  `places` names columns that tell
    where a text lies, such as its path and version, so that a secret is reported at every place that holds it.
    Matches are leftmost and do not overlap within a rule.  A null text counts as empty.  Rows with equal ids or
    texts each give a row; an empty table gives none.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    blob = F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob")
    place = [F.struct(*[docs[c] for c in places]).alias("place")] if places else []
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"), blob, *place)
    blobs = staged(rows.drop("text"), "blobs")
    extend_ledger(blobs, rows, ledger, rules)
    found = findings(read_ledger(docs.sparkSession, ledger), rules)
    # a text that very many documents share is spread over several join keys
    spread = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    salted = blobs.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    none = F.array().cast(found.schema["found"].dataType)
    listed = salted.join(spread, ["blob", "salt"], "left")
    return listed.select(F.col("id").alias(id_col), *(["place.*"] if places else []), F.coalesce("found", none).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents: how many of each kind, and where.

    Given the folder `ledger` of earlier runs, it scans only texts that are new since then; without one it scans all.
    """
    found = find_secrets(read_documents(spark, data_dir), ledger or fresh_folder(spark, "secret-ledger"))
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.name))).cast("long").alias(f"n_{r.name}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"))
