"""Quality rules whose cutoffs are chosen on labelled texts with a bounded error.

Each rule scores one sign of junk (symbols, repeated lines, repeated word triples,
capitals, exclamation marks) in whole thousandths.  ``junk`` puts them on one scale: the
highest score in hundredths of the rule's customary limit.  Lowering one cutoff on it
tightens all rules together, along an order fixed before any label is seen.

For each language the labelled good texts fix how low that cutoff may go: with n good
texts, at most k of them may lie above it, where k is the largest number for which a
binomial count with rate ``max_false_rejection`` stays at or below k with probability
``(1 - confidence) / strata``.  As the cutoffs are tested in a fixed order, up to the
first that fails, they need no further correction: with the stated confidence no stratum
loses more than ``max_false_rejection`` of its good texts to all rules together.  Of the
cutoffs allowed, the one that best parts bad from good labels is taken.

Everything is a DataFrame expression.  Labels are counted per score before any
ordering, so at most a few thousand scores per stratum are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import saved

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The share, in thousandths, from which filters of web text usually call a text junk.
RULES = {
    "symbol_share": 100,
    "repeated_line_share": 300,
    "repeated_word_share": 200,
    "capital_share": 300,
    "exclamations_per_word": 100,
}
#: A good text rejected weighs as much as so many bad texts kept.
GOOD_WEIGHT = 5


def _count_of(text: Column, other_characters: str) -> Column:
    return F.length(F.regexp_replace(text, other_characters, ""))


def _thousandths(part: Column, whole: Column) -> Column:
    return F.least(F.lit(1000), F.floor(1000 * part / F.greatest(whole, F.lit(1)))).cast("int")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, counts over the whole text, one score column per rule, and ``junk``.

    A null text counts as empty.  ``n_repeat_words`` counts the words that stand in a
    three-word window found at least twice in the text, the first one included.
    Columns of ``docs`` other than doc_id, text and lang are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = split.select(
        "*",
        F.size("words").alias("n_words"),
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
            F.lit(1),
            F.greatest(F.size("words") - 2, F.lit(0)),
        ).alias("window"),
    )
    # Only texts that repeat a window have their windows sorted to find which.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("window")) < F.size("window"),
            F.sort_array(F.transform("window", lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        ),
    )

    def same(i: Column, x: Column) -> Column:
        return F.coalesce(F.get("ordered", i)["h"] == x["h"], F.lit(False))

    repeated = F.filter("ordered", lambda x, i: same(i - 1, x) | same(i + 1, x))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    counts = ordered.select(
        "doc_id",
        "lang",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _count_of(F.col("text"), r"[^A-Z]+").alias("n_capitals"),
        _count_of(F.col("text"), r"[^!]+").alias("n_exclamations"),
    )
    scored = counts.select(
        "*",
        _thousandths(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        _thousandths(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_share"),
        _thousandths(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_word_share"),
        _thousandths(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"),
        _thousandths(F.col("n_exclamations"), F.col("n_words")).alias("exclamations_per_word"),
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )
    shares = [F.floor(100 * F.col(rule) / limit) for rule, limit in RULES.items()]
    return scored.withColumn("junk", F.greatest(*shares).cast("int"))


def allowed_rejections(n: Column, rate: float, log_chance: Column) -> Column:
    """Largest k with P(Binomial(n, rate) <= k) at or below exp(log_chance); -1 if none.

    The tail is summed in logarithms, term by term, so large n do not underflow.
    """
    odds = math.log(rate / (1 - rate))
    none = F.struct(
        (n * math.log1p(-rate)).alias("term"), (n * math.log1p(-rate)).alias("total"), F.lit(-1).alias("k")
    )

    def step(s: Column, i: Column) -> Column:
        term = F.when(i == 0, s["term"]).otherwise(s["term"] + F.log((n - i + 1) / F.greatest(i, F.lit(1))) + odds)
        high, low = F.greatest(s["total"], term), F.least(s["total"], term)
        total = F.when(i == 0, term).otherwise(high + F.log1p(F.exp(low - high)))
        return F.struct(
            term.alias("term"), total.alias("total"), F.when(total <= log_chance, i).otherwise(s["k"]).alias("k")
        )

    tries = F.sequence(F.lit(0), F.ceil(n * rate).cast("int"))
    return F.aggregate(tries, none, step, lambda s: s["k"])


def cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """stratum, cutoff: texts whose ``junk`` lies above the cutoff are rejected.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with another value are left
    out, and repeats of a doc_id count once, with their best label.  A stratum with too
    few good labels to bound any cutoff has no row, and only the fixed rules reject there.
    """
    best = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    by_score = (
        measured.filter(~F.col("base_failed"))
        .join(best, "doc_id")
        .groupBy(F.coalesce("lang", F.lit("")).alias("stratum"), "junk")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    group = Window.partitionBy("stratum")
    above = group.orderBy(F.desc("junk")).rowsBetween(Window.unboundedPreceding, -1)
    tested = by_score.select(
        "stratum",
        "junk",
        F.sum("good").over(group).alias("n_good"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"),
    )
    strata = by_score.agg(F.count_distinct("stratum").alias("strata"))
    log_chance = F.log((1 - confidence) / F.col("strata"))
    bounds = (
        tested.groupBy("stratum")
        .agg(F.max("n_good").alias("n"))
        .join(F.broadcast(strata))  # one row
        .select("stratum", allowed_rejections(F.col("n"), max_false_rejection, log_chance).alias("k"))
    )
    gain = F.col("bad_above") - GOOD_WEIGHT * F.col("good_above")
    return (
        tested.join(bounds, "stratum")
        .filter(F.col("good_above") <= F.col("k"))
        .groupBy("stratum")
        .agg(F.max_by("junk", F.struct(gain.alias("g"), F.col("junk"))).alias("cutoff"))
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false for texts that fail the fixed rules or lie above their cutoff.

    ``limits`` is the result of ``cutoffs``: at most one row per stratum.
    """
    passes = ~F.col("base_failed") & F.coalesce(F.col("junk") <= F.col("cutoff"), F.lit(True))
    return (
        measured.join(limits, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
        .withColumn("kept", passes)
        .drop("stratum", "cutoff")
    )


def assess(docs: DataFrame, labels: DataFrame, **bounds: float) -> DataFrame:
    """Measure every text once, learn the cutoffs from the labelled ones, and judge all."""
    measured = saved(measure(docs), "quality")
    return judge(measured, cutoffs(measured, labels, **bounds))
