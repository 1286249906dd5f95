"""Skew-safe per-key window operators.

A plain ``Window.partitionBy(user_id)`` sends every row of a key to one task, so a
key holding a third of the rows holds a third of the job.  The operators here cut
each key's timeline into fixed slices and partition by (key, slice):

* :func:`with_previous` carries the last ``k`` rows of each slice forward to the
  following non-empty slices, so ``lag`` up to ``k`` is exact however far back the
  previous row lies.
* :func:`by_size` keeps slices of running sums to the keys that need them: the rows of any other
  key are shuffled once and worked on in one piece.
* :func:`sweep` answers "sum of event values ordered before this row" for any
  keyed event stream, with per-slice running sums plus a small per-slice prefix
  table.  Counts, totals and distinct counts over trailing frames, history
  membership tests and running statistics are all sweeps, each O(n) instead of
  rows x frame size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
HALO = "_halo"
LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1

#: A key with more rows than this is cut into slices.
WHOLE_KEY_ROWS = 100_000


def by_size(df: DataFrame, keys: Sequence[str], whole: Callable[[DataFrame], DataFrame],
            sliced: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``whole`` of the rows of ordinary keys, each in one task, and ``sliced`` of those of
    keys with more than ``WHOLE_KEY_ROWS`` rows; both return the same columns.

    Most keys have few rows in any slice, so slices would be nearly as many as rows, and
    their summaries as large to shuffle as the rows themselves.
    """
    busy = F.broadcast(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                         .where(F.col("_rows") > WHOLE_KEY_ROWS).select(*keys))
    few = df.join(busy, list(keys), "left_anti").repartition(*keys)
    return whole(few).unionByName(sliced(df.join(busy, list(keys), "left_semi")))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  slice_len: int, k: int) -> DataFrame:
    """Add ``_slice`` and ``_halo`` so that ``lag(..., j)`` for ``j <= k`` over
    ``Window.partitionBy(*keys, "_slice").orderBy(*order)`` equals the lag over the
    whole key, for every non-halo row.

    The last ``k`` rows of each (key, slice) are copied into the next non-empty
    slices that still need them.  Finding those slices is a window over the
    copied tails only (at most ``k`` rows per key and slice).
    """
    sliced = df.withColumn(SLICE, F.floor(F.col(time_col) / F.lit(slice_len)))
    desc = [F.col(c).desc() for c in order]
    tails = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*desc)))
                   .where(F.col("_r") <= k).drop("_r"))
    w = Window.partitionBy(*keys).orderBy(F.col(SLICE), *[F.col(c) for c in order])
    later = F.array(*[F.lead(SLICE, j).over(w) for j in range(1, k + 1)])
    targets = F.array_distinct(F.filter(later, lambda s: s.isNotNull() & (s != F.col(SLICE))))
    halo = (tails.withColumn("_targets", targets)
                 .withColumn(SLICE, F.explode("_targets")).drop("_targets")
                 .withColumn(HALO, F.lit(True)))
    return sliced.withColumn(HALO, F.lit(False)).unionByName(halo)


def sweep_rows(rows: DataFrame, keys: Sequence[str], values: Sequence[str], slice_len: int) -> DataFrame:
    """Running sums of ``values`` per key in (``_t``, ``_u``, ``_k``) order, returned
    for the rows with ``_k = 1``.

    ``rows`` mixes events and queries of one stream: every row adds its
    ``values`` (queries usually carry zeros), events have ``_k = 0`` and so sort
    before a query at the same (``_t``, ``_u``), and any other columns ride along
    as payload.  One shuffle on (key, slice of ``_t``) puts each slice of each key
    in one task; the totals of earlier slices come from a prefix table of one row
    per (key, slice), computed without another pass over the rows.  Work per task
    is bounded by a slice of a key, so a hot key spreads over many tasks, and the
    whole computation is linear in the rows.
    """
    payload = [c for c in rows.columns if c not in (*keys, "_t", "_u", "_k", *values)]
    sliced = rows.withColumn(SLICE, F.floor(F.col("_t") / F.lit(slice_len)))
    w = (Window.partitionBy(*keys, SLICE).orderBy("_t", "_u", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys, SLICE)
    running = sliced.select(*keys, SLICE, "_k", *payload, *[F.sum(v).over(w).alias(v) for v in values],
                            *[F.sum(v).over(whole).alias(f"_tot_{v}") for v in values])
    totals = running.groupBy(*keys, SLICE).agg(*[F.first(f"_tot_{v}").alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, SLICE, *[F.sum(f"_tot_{v}").over(before).alias(f"_off_{v}") for v in values])
    out = running.where(F.col("_k") == 1).join(offsets, [*keys, SLICE], "left")
    return out.select(*keys, *payload, *[
        (F.col(v) + F.coalesce(F.col(f"_off_{v}"), F.lit(0).cast(rows.schema[v].dataType))).alias(v)
        for v in values])


def sweep(events: DataFrame, queries: DataFrame, keys: Sequence[str], values: Sequence[str],
          slice_len: int) -> DataFrame:
    """For every query row, the sums of ``values`` over events of the same key that
    sort at or before it (``_t``, then ``_u``; an event at the same position as a
    query counts).  ``queries`` carries any payload columns.  Prefer building one
    frame for :func:`sweep_rows` when events and queries come from the same rows,
    which reads the input once."""
    payload = [c for c in queries.columns if c not in (*keys, "_t", "_u")]
    ev = events.select(*keys, "_t", "_u", *values, F.lit(0).alias("_k"),
                       *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in payload])
    qs = queries.select(*keys, "_t", "_u", *[F.lit(0).cast(events.schema[v].dataType).alias(v) for v in values],
                        F.lit(1).alias("_k"), *payload)
    return sweep_rows(ev.unionByName(qs), keys, values, slice_len)


def event_rows(*items: dict) -> Column:
    """``inline`` argument turning each input row into several sweep rows; each item
    maps output column names to expressions (all items share the same names)."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for n, c in item.items()]) for item in items]))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                 values: dict[str, Column], slice_len: int) -> DataFrame:
    """Inclusive running sums per key in ``order`` (a total order of two long
    columns: time, tie-break), every row returned with its other columns."""
    t, u = order

    def whole(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(t, u).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", *[F.sum(c).over(w).alias(n) for n, c in values.items()])

    def sliced(rows: DataFrame) -> DataFrame:
        marked = rows.select("*", F.col(t).alias("_t"), F.col(u).alias("_u"), F.lit(1).alias("_k"),
                             *[c.alias(n) for n, c in values.items()])
        return sweep_rows(marked, keys, list(values), slice_len)

    return by_size(df, keys, whole, sliced)


def greatest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str,
                    slice_len: int) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among the key's rows before each row in
    ``order``, whose first column (a number) cuts the key into slices.  What earlier
    slices contribute comes from a table of one row per (key, slice)."""
    sliced = df.withColumn(SLICE, F.floor(F.col(order[0]) / F.lit(slice_len))).withColumn("_v", value)
    before = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = (sliced.groupBy(*keys, SLICE).agg(F.max("_v").alias("_v"))
                   .select(*keys, SLICE, F.max("_v").over(slices).alias("_carry")))
    return (sliced.withColumn("_v", F.max("_v").over(before)).join(carry, [*keys, SLICE], "left")
                  .select(*df.columns, F.greatest("_v", "_carry").alias(name)))


def asof_latest(queries: DataFrame, versions: DataFrame, keys: Sequence[str], query_time: str,
                version_time: str, version_order: Sequence[str], fields: Sequence[str],
                slice_len: int) -> DataFrame:
    """Point-in-time lookup: adds to every query row, for each field, the latest
    non-null value among versions of the same key with ``version_time <=
    query_time``, versions ordered by ``version_order`` (non-null columns).

    Among versions of equal order the greatest value wins.  Rows and versions are partitioned by (key, time slice);
    what earlier slices contribute comes from a per-(key, slice) summary carried
    forward by a window over the summaries only, so a hot key is split by time.
    """
    packs = {f: F.when(F.col(f).isNotNull(), F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(version_order)], F.col(f).alias("_v")))
        for f in fields}
    pcols = [f"_p_{f}" for f in fields]
    v = (versions.select(*keys, F.col(version_time).alias("_t"), *[packs[f].alias(f"_p_{f}") for f in fields])
                 .withColumn(SLICE, F.floor(F.col("_t") / F.lit(slice_len))))
    summary = v.groupBy(*keys, SLICE).agg(*[F.max(p).alias(p) for p in pcols]).withColumn("_k", F.lit(1))
    q = (queries.withColumn("_t", F.col(query_time))
                .withColumn(SLICE, F.floor(F.col("_t") / F.lit(slice_len))))
    marks = q.select(*keys, SLICE).distinct().withColumn("_k", F.lit(0))
    wk = Window.partitionBy(*keys).orderBy(SLICE, "_k").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    carry = (marks.unionByName(summary, allowMissingColumns=True)
                  .select(*keys, SLICE, "_k", *[F.max(p).over(wk).alias(f"_c{p}") for p in pcols])
                  .where(F.col("_k") == 0).drop("_k"))
    payload = [c for c in q.columns]
    both = (q.withColumn("_k", F.lit(1))
             .unionByName(v.withColumn("_k", F.lit(0)), allowMissingColumns=True))
    ws = Window.partitionBy(*keys, SLICE).orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    run = (both.select(*payload, "_k", *[F.max(p).over(ws).alias(p) for p in pcols])
               .where(F.col("_k") == 1).drop("_k"))
    out = run.join(carry, [*keys, SLICE], "left")
    return out.select(*[c for c in queries.columns],
                      *[F.greatest(F.col(p), F.col(f"_c{p}")).getField("_v").alias(f)
                        for p, f in zip(pcols, fields)])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_len: int) -> DataFrame:
    """Adds ``_n``: the 0-based position of each row within its key, in ``order``
    (two long columns forming a total order).

    A global ``row_number`` would sort each key in one task; this is a running
    count over slices of the first order column, so numbering a key of any size
    stays parallel.
    """
    t, u = order
    out = running_sums(df, keys, [t, u], t, {"_n": F.lit(1).cast("long")}, slice_len)
    return out.withColumn("_n", F.col("_n") - 1)
