"""Latest non-null value per field, the shape of every lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  fields: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key; each field is its value from the latest row where it is not null.

    ``order`` lists the sort columns, most significant first; they must not be null
    (use :func:`nulls_first` for a nullable one).  Among rows of equal order the
    greatest value wins.  Each field is a ``max`` over a struct of (order, value), so
    the result does not depend on row order and partial aggregation runs before the
    shuffle: a hot key costs one partial row per task.
    """
    aggs = []
    for f in fields:
        parts = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(f).alias("_v")]
        packed = F.when(F.col(f).isNotNull(), F.struct(*parts))
        aggs.append(F.max(packed).getField("_v").alias(f))
    return df.groupBy(*keys).agg(*aggs, *extra)


def nulls_first(c: Column) -> list[Column]:
    """Two sort keys that order a nullable numeric column with nulls before all values."""
    return [c.isNotNull(), F.coalesce(c, F.lit(0))]
