"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was measured and one bit for
each failed rule, so a policy, which is a set of rules, is a mask over these bits: changing it, or
asking what a rule contributes, needs no second look at the texts. All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.llm.plans import computed_once

# ASCII white space; words are the runs between it.
SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 3

# In the order of their bits. A bit keeps its meaning: new rules go to the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * (m["n_symbols"] - m["n_bars"]) > m["n_words"],
    "duplicate_lines": lambda m: 10 * m["n_dup_lines"] > 4 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
}
# A document passes a policy when it fails none of its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "2": ("too_few_words", "repeated_words", "symbols", "duplicate_lines", "word_length"),
}


def with_ledger(docs: DataFrame, text: str = "text", to: str = "ledger") -> DataFrame:
    """``docs`` with a struct ``to``: measurements of ``text``, and ``failed`` with a bit for each rule.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_bars`` (those between the columns of tables),
      ``n_lines`` (lines with a word);
    * ``n_dup_lines``: lines with a word that are equal to an earlier line;
    * ``n_repeat_words``: words in runs of three that occur again in the text, the first included.

    A null text has no words. A column that is already called ``to`` is replaced.
    """
    columns = [c for c in docs.columns if c != to]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row") if columns else F.lit(None).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select(
        "row", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.expr("char_length(text) - char_length(replace(text, '|', ''))").cast("bigint").alias("n_bars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"))
    at = lambda i: F.get("words", i)
    rows = rows.withColumn("runs", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (RUN - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(at(i + k) for k in range(1, RUN)))))
    again = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("sorted", F.when(again, F.sort_array(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    beside = lambda i: F.get("sorted", i)["run"]
    starts = F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: (x["run"] == beside(i - 1)) | (x["run"] == beside(i + 1))), lambda x: x["at"]))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    repeated = F.aggregate(starts, none, lambda seen, start: F.struct(
        (seen["n"] + start + RUN - F.greatest(seen["end"], start)).alias("n"), (start + RUN).alias("end")))["n"]
    rows = rows.select("row", F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        "n_bars",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("bigint").alias("n_repeat_words")).alias("measured"))
    rows = computed_once(rows, "measured")
    failed = sum((F.when(rule(F.col("measured")), F.lit(1 << bit)).otherwise(F.lit(0))
                  for bit, rule in enumerate(RULES.values())), F.lit(0)).cast("bigint")
    return rows.select(*(F.col("row")[c].alias(c) for c in columns),
                       F.struct("measured.*", failed.alias("failed")).alias(to))


def mask(policy: str | tuple[str, ...]) -> int:
    """The failure bits that ``policy``, a version or a tuple of rules, rejects."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def passes(policy: str | tuple[str, ...], failed: str = "ledger.failed") -> Column:
    """Whether a document of the ledger passes ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: str, failed: str = "ledger.failed") -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that pass without this rule.

    Columns ``rule``, ``n_failed`` and ``n_only``. Documents are first counted by their failure
    bits, so the rules are compared on at most as many rows as there are sets of failures.
    """
    names, rejected = list(RULES), mask(policy)
    sets = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(rejected).cast("bigint")).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("bigint").alias("bit"))
                                for r in POLICIES[policy])))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return sets.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"))
