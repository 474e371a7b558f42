"""Global row positions after a distributed sort.

A 1-based position over a whole table cannot come from ``row_number()`` over
an unpartitioned window without moving every row into one task. Instead the
table is range-sorted, each row is tagged with its partition and its
in-partition ordinal (``monotonically_increasing_id`` counts consecutively
within a partition), and the sorted result is checkpointed so both passes see
the same rows. The row counts per partition - one small row per partition -
give each partition's offset, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_root


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a bigint column numbering rows 1..N in ``order``.

    ``order`` must be a total order (end it with a unique column).
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    saved = tagged.checkpoint(eager=True)
    counts = saved.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # one row per partition: bounded by the partition count, not the data
    offsets = counts.select(
        "_part",
        "_first",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("_n")
        ).alias("_offset"),
    )
    position = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return (
        saved.join(F.broadcast(offsets), "_part")
        .select(*df.columns, position.alias(name))
    )
