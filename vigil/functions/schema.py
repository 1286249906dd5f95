"""Schema-level transforms: flattening nested records and conforming records to a
declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named by joining the path with
    ``sep``; a null struct gives nulls.  One ``select`` built from a schema walk."""
    cols: list[Column] = []

    def walk(prefix: list[str], dtype: StructType) -> None:
        for f in dtype.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                walk(path, f.dataType)
            else:
                cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)))

    walk([], df.schema)
    return df.select(*cols)


def conform(df: DataFrame, target: StructType, defaults: dict | None = None,
            required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): records read under the ``target`` schema.

    Columns are cast to their declared types; absent optional columns and nulls
    with a declared default are filled; columns the target lacks are dropped.  A
    record whose required field is null or absent is rejected with the sorted list
    of missing names.  Nothing is inferred.
    """
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for f in target.fields:
        col = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if f.name in defaults:
            col = F.coalesce(col, F.lit(defaults[f.name]).cast(f.dataType))
        out.append(col.alias(f.name))
    typed = df.select(*out)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(required)]))
    checked = typed.withColumn("missing_fields", missing)
    accepted = checked.where(F.size("missing_fields") == 0).drop("missing_fields")
    rejected = checked.where(F.size("missing_fields") > 0)
    return accepted, rejected
