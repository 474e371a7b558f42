"""Writers for job results: text lines, tab pairs, CSV and partitioned tables.

Sorted writers sort with ``orderBy`` (a range-partitioned sort), so part
files ``part-00000 ...`` hold consecutive key ranges and reading them in name
order gives the lines in sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    mode: str = "overwrite",
    order: list[Column] | None = None,
) -> None:
    """Write one text line per row."""
    if order:
        df = df.orderBy(*order)
    df.select(line.alias("value")).write.mode(mode).text(path)


def tab_line(key: Column | str, value: Column | str) -> Column:
    """'key<TAB>value'; null parts are written as empty text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.coalesce(k.cast("string"), F.lit("")),
        F.lit("\t"),
        F.coalesce(v.cast("string"), F.lit("")),
    )


def write_pairs(
    df: DataFrame,
    key: Column | str,
    value: Column | str,
    path: str,
    mode: str = "overwrite",
    order: list[Column] | None = None,
) -> None:
    """Write 'key<TAB>value' lines."""
    write_lines(df, tab_line(key, value), path, mode, order)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with Spark's defaults: no header, fail if the folder exists."""
    df.write.mode("errorifexists").csv(path)


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """Parquet table split into one folder per value of ``by``."""
    df.write.mode(mode).partitionBy(by).parquet(path)
