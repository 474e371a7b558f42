"""Word-count jobs over free text and over word/zone pair files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import words
from parcelflow.operators.ordering import with_positions
from parcelflow.operators.sketches import frequent_items
from parcelflow.plans.sql_views import WS, pairs_cte, strip_sql, tokens_cte
from parcelflow.sources import tables


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every exact token of the note lines."""
    return words.word_count(tables.note_lines(spark, folder))


def word_pairs_map(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count map output: 'word<TAB>1' per token."""
    return words.word_pairs_map(tables.note_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words in rank order."""
    return words.top_words(word_count(spark, folder), k)


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return words.distinct_words_estimate(tables.note_lines(spark, folder))


def frequent_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least one in a thousand tokens, bounded memory."""
    return frequent_items(words.tokens(tables.note_lines(spark, folder)))


def word_count_from_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of valid counts per word of the word-pair file."""
    return words.word_count_from_pairs(tables.word_pairs(spark, folder))


def scan_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The word-pair file as line_id, key, value."""
    return words.scan_pairs(tables.word_pairs(spark, folder))


def sorted_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs in key order, ties by line_id, numbered from 1."""
    pairs = words.tab_pairs(tables.word_pairs(spark, folder)).select(
        "line_id", "key", F.col("value").alias("count")
    )
    ranked = with_positions(pairs, [F.col("key"), F.col("line_id")])
    return ranked.select("position", "line_id", "key", "count")


def sorted_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Zone pairs in key order, ties by line_id, numbered from 1."""
    pairs = words.tab_pairs(tables.zone_pairs(spark, folder)).select(
        "line_id", "key", F.col("value").alias("zone")
    )
    ranked = with_positions(pairs, [F.col("key"), F.col("line_id")])
    return ranked.select("position", "line_id", "key", "zone")


def multi_zone_from_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the zone-pair file with more than one distinct zone."""
    return words.multi_zone_from_pairs(tables.zone_pairs(spark, folder))


# Reference SQL (DuckDB) for the jobs above; see parcelflow.plans.sql_views.

WORD_COUNT_SQL = f"""WITH {tokens_cte()}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM word_tokens GROUP BY word"""

WORD_PAIRS_MAP_SQL = f"""
SELECT line_id, word_pos, word || chr(9) || '1' AS value FROM (
  SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY i) - 1 AS INTEGER)
           AS word_pos, word
  FROM (
    SELECT line_id, unnest(regexp_split_to_array(value, '{WS}+')) AS word,
           generate_subscripts(regexp_split_to_array(value, '{WS}+'), 1) AS i
    FROM note_lines
  ) WHERE word <> ''
)"""

TOP_WORDS_SQL = f"""WITH {tokens_cte()}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n FROM word_tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 100"""

WORD_COUNT_FROM_PAIRS_SQL = f"""WITH {pairs_cte('word_pairs')}
SELECT key AS word, CAST(sum(TRY_CAST({strip_sql('value')} AS BIGINT)) AS BIGINT) AS n
FROM tab_pairs WHERE regexp_full_match({strip_sql('value')}, '[+-]?[0-9]+')
GROUP BY key"""

SCAN_WORD_PAIRS_SQL = f"""
SELECT line_id, split_part(s, chr(9), 1) AS key,
       CASE WHEN position(chr(9) IN s) > 0 THEN substring(s, position(chr(9) IN s) + 1) END
         AS value
FROM (SELECT line_id, {strip_sql('value')} AS s FROM word_pairs)"""

SORTED_WORD_PAIRS_SQL = f"""WITH {pairs_cte('word_pairs')}
SELECT row_number() OVER (ORDER BY key, line_id) AS position, line_id, key, value AS count
FROM tab_pairs"""

SORTED_ZONE_PAIRS_SQL = f"""WITH {pairs_cte('zone_pairs')}
SELECT row_number() OVER (ORDER BY key, line_id) AS position, line_id, key, value AS zone
FROM tab_pairs"""

MULTI_ZONE_FROM_PAIRS_SQL = f"""WITH {pairs_cte('zone_pairs')}
SELECT key, CAST(count(DISTINCT value) AS BIGINT) AS n_zones
FROM tab_pairs WHERE value <> '' GROUP BY key HAVING count(DISTINCT value) > 1"""
