"""Quality rules for texts, compiled from a threshold table into columns.

Every measure is an expression of built-in functions, so Spark evaluates the
rules where it reads the text. Each step of the measures is its own column of
one projection after another, so that no step is worked out twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with as by on this are be it at from or an "
    "der die das und von den zu mit ist im auf nicht ein eine des dem "
    "le la les de des et en du un une que qui dans pour par est sur "
    "el los las y una por con del se su al no lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least <= measure <= most``; None sets no bound."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Length, repetition, symbols, stop words and lines. The bounds are wide: they
#: are meant for lists, tables, markup and word salad, not for odd prose.
RULES = (
    Rule("n_words", least=50),
    Rule("repeated_word_share", most=0.5),
    Rule("mean_word_length", least=2, most=20),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)

#: Rules that decide ``base_failed``.
BASE_MEASURES = ("n_words", "repeated_word_share")


def _repeated_words(windows: str) -> Column:
    """Words inside three-word windows that the text has at least twice.

    ``windows`` holds (hash, position) pairs in order, so equal windows are
    neighbours. Positions that repeat, in order, then cover up to three words
    each, without those that the position before covered.
    """
    again = F.expr(
        f"sort_array(transform(filter({windows}, (x, i) -> "
        f"coalesce(x.h = get({windows}, i - 1).h, false) or "
        f"coalesce(x.h = get({windows}, i + 1).h, false)), x -> x.p))"
    )
    return F.aggregate(
        again,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, p: F.struct(
            (seen["n"] + p + 3 - F.greatest(p, seen["upto"])).alias("n"), (p + 3).alias("upto")
        ),
        lambda seen: seen["n"].cast("long"),
    )


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each whole text; a null text has none.

    Counts (long): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows that the text holds
    twice or more). Shares (double, 0 for a text without words):
    ``repeated_word_share``, ``mean_word_length``, ``symbols_per_word``,
    ``stop_word_share``, ``repeated_line_share``. Windows are compared by a
    64-bit hash within one text.
    """
    text = F.coalesce("text", F.lit(""))
    blank = F.lit(SEPARATORS)
    bare = F.btrim(text, blank)
    split = docs.select(
        "doc_id",
        F.when(bare == "", F.array().cast("array<string>"))
        .otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
        .alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, blank) != "").alias("lines"),
        F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop"),
        F.expr(
            "sort_array(transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)), "
            "i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as p)))"
        ).alias("windows"),
    ).withColumn("n_repeat_words", _repeated_words("windows"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
    )


def fails(rules: tuple[Rule, ...]) -> Column:
    """Whether a row of ``measures`` breaks one of the rules."""
    broken = F.lit(False)
    for rule in rules:
        if rule.least is not None:
            broken = broken | (F.col(rule.measure) < rule.least)
        if rule.most is not None:
            broken = broken | (F.col(rule.measure) > rule.most)
    return broken


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``base_failed`` (too short or repetitive) and ``kept``.

    One row per row of ``docs``, repeated and id-less rows included. A null or
    empty text is too short. Other columns of ``docs`` are ignored.
    """
    base = tuple(r for r in rules if r.measure in BASE_MEASURES)
    return measures(docs).withColumn("base_failed", fails(base)).withColumn("kept", ~fails(rules))
