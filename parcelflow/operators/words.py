"""Word counting over raw text and over tab-separated pair files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import (
    has_tab,
    pair_key,
    pair_value,
    split_words,
    strip_ws,
)

VALID_COUNT = "\\A[+-]?[0-9]+\\z"


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per white-space separated token: word."""
    return lines.select(F.explode(split_words(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Exact, case-sensitive occurrences per word."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_pairs_map(lines: DataFrame) -> DataFrame:
    """'word<TAB>1' per token, with its line and position in the line."""
    return lines.select(
        "line_id", F.posexplode(split_words("value")).alias("word_pos", "word")
    ).select("line_id", "word_pos", F.concat("word", F.lit("\t1")).alias("value"))


def scan_pairs(lines: DataFrame) -> DataFrame:
    """line_id, key, value from 'key<TAB>value' lines (no quoting rules)."""
    s = strip_ws("value")
    return lines.select("line_id", pair_key(s).alias("key"), pair_value(s).alias("value"))


def tab_pairs(lines: DataFrame) -> DataFrame:
    """Stripped lines that hold a tab, split at the first one."""
    s = strip_ws("value")
    return lines.where(has_tab(s)).select(
        "line_id", pair_key(s).alias("key"), pair_value(s).alias("value")
    )


def word_count_from_pairs(lines: DataFrame) -> DataFrame:
    """Sum of the valid integer counts per word of a pair file."""
    pairs = tab_pairs(lines)
    count_text = strip_ws("value")
    valid = pairs.where(count_text.rlike(VALID_COUNT)).select(
        F.col("key").alias("word"), count_text.try_cast("bigint").alias("c")
    )
    return valid.where(F.col("c").isNotNull()).groupBy("word").agg(F.try_sum("c").alias("n"))


def multi_zone_from_pairs(lines: DataFrame) -> DataFrame:
    """Keys of a 'key<TAB>zone' file with more than one distinct zone."""
    pairs = tab_pairs(lines).where(F.col("value") != "")
    per_zone = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_zone.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_zones"))
        .where(F.col("n_zones") > 1)
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n"
    )


def distinct_words_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens, with the exact token count."""
    return tokens(lines).agg(
        F.approx_count_distinct("word", rsd).alias("n_words"),
        F.count(F.lit(1)).alias("n_tokens"),
    )
