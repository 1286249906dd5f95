"""JSON fields by their JSON type, on Spark's variant type.

A field of the wrong JSON type reads as null: a number written as text is not a
number, and text that looks like a number is not text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of ``path`` in a variant, null when absent or JSON null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def as_string(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def as_integer(v: Column, path: str) -> Column:
    return F.when(json_type(v, path).isin(INTEGER_TYPES), F.variant_get(v, path, "bigint"))


def is_number_type(t: Column) -> Column:
    return t.isin(INTEGER_TYPES) | t.isin("FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def as_double(v: Column, path: str) -> Column:
    return F.when(is_number_type(json_type(v, path)), F.variant_get(v, path, "double"))
