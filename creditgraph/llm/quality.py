"""Quality filtering by weak supervision instead of rules that must all pass.

Every rule votes that a document is good or bad, or abstains.  Expectation-maximisation finds how often
each rule is right from the way the rules agree over all documents, and the votes then give
each document a probability of being good.  Votes have few possible combinations, so only the number of
documents with each combination is gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents
from creditgraph.session import staged

BREAKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Rule: (votes bad, votes good); neither means that it abstains.
RULES = {
    "length": ("false", "n_words >= 50"),
    "word_length": ("word_chars not between 2 * n_words and 20 * n_words", "word_chars between 3 * n_words and 12 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "lines": ("10 * n_dup_lines > 3 * n_lines", "20 * n_dup_lines <= n_lines"),
    "repetition": ("100 * n_repeat_words > 15 * n_words", "100 * n_repeat_words <= 5 * n_words"),
    "letters": ("10 * n_letters < 6 * word_chars", "10 * n_letters >= 8 * word_chars"),
}
KEEP_FROM = 0.5
#: A rule votes good on at least this share of good documents, which fixes what "good" means, and at most that.
RIGHT = (0.998, 0.9999)
ROUNDS = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside any WINDOW-word window that the array has at least twice."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, k, j: F.coalesce(F.get(s, k)["h"] == F.get(s, j)["h"], F.lit(False))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: same(s, k, k - 1) | same(s, k, k + 1)))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        empty = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        add = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
        return F.aggregate(starts, empty, add, lambda a: a["n"])

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)])
        )

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    count = let(hashes, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def text_measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts of each whole text that the rules look at."""
    text = F.coalesce(docs[text_col], F.lit(""))
    split = docs.select(docs[id_col].alias("id"), text.alias("text"), F.array_remove(F.split(text, BREAKS), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.size(F.split("text", "[#*$%&|<>]")) - 1,
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_letters": F.length(F.regexp_replace("text", r"\P{L}+", "")),
    }
    return split.select("id", *[v.cast("long").alias(k) for k, v in long.items()])


def learn_posteriors(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Votes (1 good, -1 bad, 0 abstains) -> probability of being good, from how many documents have them.

    A document is good, or bad in the way that one of the rules looks for.  Each of these classes has its own
    share of documents and, for each rule, its own share of good votes where that rule votes at all.
    The first guess is that documents with a vote against them are mostly bad in that way.
    """
    rules = range(len(next(iter(counts), ())))
    guess = {}
    for votes in counts:
        against = [v == -1 for v in votes]
        good = 0.2 if any(against) else 0.98
        guess[votes] = [good, *[(1 - good) * x / (sum(against) or len(votes)) for x in against]]
    for _ in range(ROUNDS):
        shares, votes_good = [], []
        for c in range(len(rules) + 1):
            shares.append(1 + sum(n * guess[v][c] for v, n in counts.items()))
            asked = [2 + sum(n * guess[v][c] for v, n in counts.items() if v[i]) for i in rules]
            agreed = [1 + sum(n * guess[v][c] for v, n in counts.items() if v[i] == 1) for i in rules]
            votes_good.append([min(RIGHT[1], max(RIGHT[0] if c == 0 else 1 - RIGHT[1], a / b)) for a, b in zip(agreed, asked)])
        before = guess
        guess = {}
        for votes in counts:
            odds = [
                share * math.prod(p if v == 1 else 1 - p for p, v in zip(chances, votes) if v)
                for share, chances in zip(shares, votes_good)
            ]
            guess[votes] = [x / sum(odds) for x in odds]
        if max((abs(guess[v][0] - before[v][0]) for v in guess), default=0) < 1e-6:
            break
    return {votes: classes[0] for votes, classes in guess.items()}


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the measures, `base_failed`, `p_good` and `kept`.

    `base_failed` marks under 10 words, or over a fifth of them in repeated windows; the others are kept
    where the probability of being good is at least KEEP_FROM.  A null text has no words.  Rows
    with equal ids each give a row; an empty table gives none.
    """
    votes = [F.when(F.expr(bad), -1).when(F.expr(fine), 1).otherwise(0) for bad, fine in RULES.values()]
    measured = text_measures(docs, id_col, text_col).withColumn("votes", F.array(*votes))
    measured = staged(measured.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "measures")
    # at most 3 ** len(RULES) combinations, whatever the number of documents
    counts = {tuple(r["votes"]): r["count"] for r in measured.groupBy("votes").count().collect()}
    learned = [(list(votes), p) for votes, p in learn_posteriors(counts).items()]
    table = docs.sparkSession.createDataFrame(learned, "votes array<int>, p_good double")
    judged = measured.join(F.broadcast(table), "votes")
    kept = ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM)
    return judged.withColumn("kept", kept).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with the counts it rests on."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept p_good".split()
    return judge_quality(read_documents(spark, data_dir)).select(*columns)
