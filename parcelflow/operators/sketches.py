"""Frequent words in bounded memory.

Spark's ``approx_top_k`` sketch names the words that may be frequent; they are
then counted exactly. However many different words there are, only the sketch
and the few candidates are held.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(
    tokens: DataFrame, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Words that make up at least ``support`` of all tokens: word, n_est.

    The sketch tracks ``10 / error`` words, which keeps its counts within
    ``error`` of all tokens. So at most ``1 / (support - error)`` words can look
    frequent, and that many candidates are counted. The reported counts are exact.
    """
    candidates = math.ceil(1 / (support - error)) + 1
    tracked = max(math.ceil(10 / error), candidates)
    found = tokens.agg(
        F.count("word").alias("total"),
        F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"),
    ).select("total", F.explode("top.item").alias("word"))
    return (
        tokens.join(F.broadcast(found), "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_est"), F.first("total").alias("total"))
        .where(F.col("n_est") >= F.lit(support) * F.col("total"))
        .select("word", "n_est")
    )
