"""Column expressions: threshold ladders, decisions, distances and text formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def ladder(value: Column, steps: Sequence[tuple[float, object]], default: object = 0,
           op: str = ">") -> Column:
    """First-match threshold ladder: the result of the first ``value <op> bound``.

    A null value matches no step and gives ``default``.
    """
    expr = None
    for bound, result in steps:
        test = {">": value > bound, ">=": value >= bound, "<": value < bound}[op]
        expr = F.when(test, F.lit(result)) if expr is None else expr.when(test, F.lit(result))
    return expr.otherwise(F.lit(default))


def decide(score: Column, block: float = 70, review: float = 50,
           challenge: float | None = 30) -> Column:
    """Decision bands over a score; orders use no CHALLENGE band."""
    expr = F.when(score >= block, "BLOCK").when(score >= review, "REVIEW")
    if challenge is not None:
        expr = expr.when(score >= challenge, "CHALLENGE")
    return expr.otherwise("APPROVE")


def is_true(c: Column) -> Column:
    """Null-safe truth test: null counts as false."""
    return F.coalesce(c, F.lit(False))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi], keeping nulls."""
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula, argument clamped to [0, 1]."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * radius) * F.asin(F.sqrt(clamp(a, 0.0, 1.0)))


def spherical_cosine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                        radius: float = EARTH_RADIUS_KM) -> Column:
    """Distance by the spherical law of cosines, the arccos argument clamped to [-1, 1]."""
    r1, r2 = F.radians(lat1), F.radians(lat2)
    cosang = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon2 - lon1))
    return F.lit(radius) * F.acos(clamp(cosang, -1.0, 1.0))


def money2(c: Column) -> Column:
    """Two-decimal text, half-even on the exact double, without thousands separators."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def tags(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Names of the true tests, in order, with no nulls."""
    return F.array_compact(F.array(*[F.when(is_true(t), F.lit(n)) for n, t in pairs]))


def seconds_ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def calendar_time(ms: Column) -> Column:
    """The instant of a number of milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))


def epoch_window(ts_millis: Column, size_ms: int) -> tuple[Column, Column]:
    """Epoch-aligned half-open window bounds (start, end) of a millisecond time, as timestamps."""
    start = F.floor(ts_millis / F.lit(size_ms)) * F.lit(size_ms)
    return F.timestamp_millis(start.cast("long")), F.timestamp_millis((start + F.lit(size_ms)).cast("long"))


def bucket(ts_millis: Column, size_ms: int) -> Column:
    """Index of the epoch-aligned window of a millisecond time."""
    return F.floor(ts_millis / F.lit(size_ms)).cast("long")
