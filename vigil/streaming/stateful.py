"""Stateful streaming: order scores with per-location history, running velocity for
continuous decisions, and per-user behaviour features.  Every row is scored against
the earlier events that have arrived, also if it comes late.  So a key's state holds
its look-back and ``LATE_MS`` more, and lasts as long without new rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.session import scoped_path
from vigil.streaming.runner import batch_folder_writer, read_batches, read_stream, run_available

WINDOW_MS = 300000
EARTH_RADIUS_KM = 6371.0

#: Rows that come this late still find the whole history before them.
LATE_MS = 3 * 3600 * 1000
ARRIVAL_DELAY = "1 minute"


def _keep_while_active(state: GroupState, rows: pd.DataFrame, look_back_ms: int) -> None:
    """Drop a key's state once no row has arrived for it for its look-back and ``LATE_MS``.

    Timers run on arrival time (the ``_arrival`` column, watermarked), not on
    event time: rows reach the keyed function however late their event time is,
    so late rows are still scored against what the state holds, while event-time
    pruning inside each update keeps the state small."""
    arrived = int(pd.to_datetime(rows["_arrival"]).max().value // 1_000_000)
    state.setTimeoutTimestamp(max(arrived + look_back_ms + LATE_MS, state.getCurrentWatermarkMs() + 1))


def _arrival_watermarked(df: DataFrame, arrival: F.Column) -> DataFrame:
    return df.withColumn("_arrival", arrival).withWatermark("_arrival", ARRIVAL_DELAY)


def arrival_time() -> F.Column:
    """Arrival time of a row: the time of the micro-batch that reads it.  Spark
    records it with the batch, so a replayed batch sees the same value."""
    return F.current_timestamp()


HISTORY_OUT = ("orderid long, ordertime long, itemid string, orderunits double, city string, state string, "
               "zipcode long, location_key string, prior_count long, prior_total double")
HISTORY_STATE = "t array<long>, id array<long>, units array<double>"


def _location_history(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per location: count and total of earlier orders less than five minutes older,
    over the orders kept in state plus this micro-batch; then prune the state to
    what later orders can still need.  Only times, ids and units are put together and
    sorted; a busy location's orders come out in the batches in which they came."""
    if state.hasTimedOut:
        state.remove()
        return
    parts = list(batches)
    new = pd.concat([part[["ordertime", "orderid", "orderunits", "_arrival"]] for part in parts], ignore_index=True)
    fresh = new["ordertime"], new["orderid"], new["orderunits"].fillna(0.0)
    seen = state.get if state.exists else ([], [], [])
    t, ids, units = (np.concatenate([np.array(old, kind), own.to_numpy(dtype=kind)])
                     for old, own, kind in zip(seen, fresh, (np.int64, np.int64, float), strict=True))
    order = np.lexsort((ids, t))
    t, csum, pos = t[order], np.concatenate([[0.0], np.cumsum(units[order])]), np.arange(len(t))
    lo = np.searchsorted(t, t - WINDOW_MS, side="right")
    counts, totals = np.empty(len(t), np.int64), np.empty(len(t))
    counts[order], totals[order] = pos - lo, csum[pos] - csum[lo]
    keep = t > t[-1] - WINDOW_MS - LATE_MS
    state.update((t[keep].tolist(), ids[order][keep].tolist(), units[order][keep].tolist()))
    _keep_while_active(state, new, WINDOW_MS)
    at = len(seen[0])
    for part in parts:
        own = slice(at, at := at + len(part))
        yield part.assign(prior_count=counts[own], prior_total=totals[own])[
            ["orderid", "ordertime", "itemid", "orderunits", "city", "state", "zipcode", "location_key", "prior_count", "prior_total"]]


def order_score_stream(messages: DataFrame) -> DataFrame:
    """Live order scores: decode, drop redeliveries, keep five-minute history per
    location as state, then apply the same score and reasons as the batch job."""
    from vigil.plans.orders import location_key, score_orders
    from vigil.sources.orders import decode_orders
    good, _ = decode_orders(messages)
    orders = _arrival_watermarked(good.where(F.col("ordertime").isNotNull()).dropDuplicates(["orderid"])
                                       .withColumn("location_key", location_key()), arrival_time())
    hist = (orders.select("orderid", "ordertime", "itemid", "orderunits", "city", "state", "zipcode",
                          "location_key", "_arrival")
                  .groupBy("location_key")
                  .applyInPandasWithState(_location_history, HISTORY_OUT, HISTORY_STATE, "append",
                                          GroupStateTimeout.EventTimeTimeout))
    return score_orders(hist)


def streaming_order_scores(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    from vigil.plans.orders import SCORE_COLUMNS
    stream = order_score_stream(read_stream(spark, tables_dir, "order_messages", max_files))
    run_available(stream.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out_root)), checkpoint)
    return read_batches(spark, out_root).select(*SCORE_COLUMNS)


def streaming_order_scores_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_order_scores(spark, tables_dir, scoped_path(spark, tables_dir, "stream", "order_scores"),
                                  scoped_path(spark, tables_dir, "checkpoints", "stream_order_scores"))


VELOCITY_OUT = ("transaction_id long, user_id long, merchant_id long, amount decimal(15,2), device_id string, "
                "created_at long, txn_count_5m long")
VELOCITY_STATE = "user array<long>, t array<long>, id array<long>, at array<long>"

#: Users share so many states.  Most users bring a few rows, and one call for many users
#: costs hardly more than one for a single user.
USER_GROUPS = 4096


def user_group() -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("_group")


def _running_5m(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user of a group: rows seen so far in each row's own 5-minute window, by (time,
    id), the row included; state keeps the windows that late rows can still reach, of the
    users who are active (``at`` is when a user's latest row arrived)."""
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(list(batches), ignore_index=True)
    arrived = np.full(len(new), pd.to_datetime(new["_arrival"]).max().value // 1_000_000)
    fresh = [*(new[c].to_numpy(dtype=np.int64) for c in ("user_id", "created_at", "transaction_id")), arrived]
    seen = [np.array(c, dtype=np.int64) for c in (state.get if state.exists else ([], [], [], []))]
    rows = [np.concatenate(pair) for pair in zip(seen, fresh, strict=True)]
    order = np.lexsort((rows[2], rows[1], rows[0]))
    user, t, ids, at = (c[order] for c in rows)
    window, place = t // WINDOW_MS, np.arange(len(t))
    other_user = np.append(True, user[1:] != user[:-1])
    first = other_user | np.append(True, window[1:] != window[:-1])
    counts = np.empty_like(place)
    counts[order] = place - np.maximum.accumulate(np.where(first, place, 0)) + 1

    starts, own = np.flatnonzero(other_user), np.cumsum(other_user) - 1
    newest, latest = np.maximum.reduceat(t, starts)[own], np.maximum.reduceat(at, starts)[own]
    keep = (window >= (newest - LATE_MS) // WINDOW_MS) & (latest + WINDOW_MS + LATE_MS > state.getCurrentWatermarkMs())
    state.update(tuple(c[keep].tolist() for c in (user, t, ids, latest)))
    _keep_while_active(state, new, WINDOW_MS)
    yield new.assign(txn_count_5m=counts[len(seen[0]):])[
        ["transaction_id", "user_id", "merchant_id", "amount", "device_id", "created_at", "txn_count_5m"]]


def decision_stream(txns: DataFrame) -> DataFrame:
    """Transactions with their running 5-minute count, from keyed state."""
    base = _arrival_watermarked(txns.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                                    .dropDuplicates(["transaction_id"]), arrival_time())
    return (base.select("transaction_id", "user_id", "merchant_id", "amount", "device_id", "created_at", "_arrival",
                        user_group())
                .groupBy("_group")
                .applyInPandasWithState(_running_5m, VELOCITY_OUT, VELOCITY_STATE, "append",
                                        GroupStateTimeout.EventTimeTimeout))


def streaming_decisions(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Continuous scores and decisions.  Each micro-batch reloads the profile and
    device lookups as they stand, so changed lookups apply to later transactions;
    outputs are written per batch id, so a restart neither loses nor repeats."""
    from vigil.plans.enrichment import join_device, join_profile
    from vigil.plans.scoring import SCORE_COLUMNS, fraud_scores
    from vigil.tables import Tables

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        t = Tables(spark, tables_dir)
        enriched = join_device(join_profile(batch, t.profiles, ["account_age_days", "kyc_verified", "risk_score"]),
                               t.devices, ["is_vpn", "is_proxy", "is_tor"])
        return fraud_scores(enriched)

    stream = decision_stream(read_stream(spark, tables_dir, "payment_txns", max_files))
    run_available(stream.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out_root, score)),
                  checkpoint)
    return read_batches(spark, out_root).select(*SCORE_COLUMNS)


def streaming_decisions_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_decisions(spark, tables_dir, scoped_path(spark, tables_dir, "stream", "decisions"),
                               scoped_path(spark, tables_dir, "checkpoints", "stream_decisions"))


FEATURE_OUT = ("transaction_id long, user_id long, created_at long, prev_time long, distance_km double, "
               "speed_kmh double, count_5m long, count_1h long, is_new_merchant boolean, is_new_device boolean")
FEATURE_STATE = ("user array<long>, sec array<long>, id array<long>, lat array<double>, lon array<double>, at array<long>, "
                 "merchant_user array<long>, merchant array<long>, merchant_runs array<array<long>>, "
                 "device_user array<long>, device array<string>, device_runs array<array<long>>")
HOUR_S = 3600
MONTH_S = 30 * 24 * HOUR_S


def _distance_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))


def _is_new(runs: dict, value, second: int) -> bool:
    """Whether ``value`` was not seen in the 30 days up to ``second``; it counts as seen
    from then on.  ``runs`` has the first and last second of each value's latest two runs of
    sightings no more than 30 days apart.  A late row is judged by what lies before it,
    and can join both runs."""
    known = runs.get(value, ())
    pairs, joined = list(zip(known[::2], known[1::2], strict=True)), []
    for first, last in sorted([*pairs, (second, second)]):
        if joined and first <= joined[-1] + MONTH_S:
            joined[-1] = max(last, joined[-1])
        else:
            joined += [first, last]
    runs[value] = joined[-4:]
    return not any(first <= second <= last + MONTH_S for first, last in pairs)


def _user_features(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user of a group, in (second, id) order: previous time, distance and speed, trailing
    5-minute and 1-hour counts, and whether the merchant and the device are new within
    30 days.  A late row takes its place in that order: it sees no later rows, and later
    rows keep theirs.  State holds each active user's last hour and ``LATE_MS`` of positions,
    the one before them, and the merchants and devices of 30 days (``at`` is when a row arrived)."""
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(list(batches), ignore_index=True)
    new = new.assign(sec=new["created_at"] // 1000, _new=True, at=pd.to_datetime(new["_arrival"]).max().value // 1_000_000)
    order, columns = ["user_id", "sec", "transaction_id"], ["user_id", "sec", "transaction_id", "latitude", "longitude", "at"]
    new = new.sort_values(order)
    stored = state.get if state.exists else ([],) * 12
    merchants, devices = ({(u, v): list(r) for u, v, r in zip(*stored[i: i + 3], strict=True)} for i in (6, 9))
    old = pd.DataFrame({c: list(v) for c, v in zip(columns, stored[:6], strict=True)}).assign(_new=False)
    rows = (pd.concat([old, new[[*columns, "_new"]]], ignore_index=True) if len(old) else new).sort_values(order)
    user, sec, arrived = (rows[c].to_numpy(dtype=np.int64) for c in ("user_id", "sec", "at"))
    lat, lon = (rows[c].to_numpy(dtype=float) for c in ("latitude", "longitude"))
    follows = np.append(False, user[1:] == user[:-1])
    # One clock for all users: pauses, also those between users, last just over an hour.
    clock = np.cumsum(np.where(follows, np.minimum(np.diff(sec, prepend=sec[0]), HOUR_S + 1), HOUR_S + 1))
    at = np.flatnonzero(rows["_new"].to_numpy(dtype=bool))
    before, some = np.maximum(at - 1, 0), follows[at]
    distance = np.where(some & ~np.isnan(lat[before]), _distance_km(lat[before], lon[before], lat[at], lon[at]), 0.0)
    gap = np.where(some, sec[at] - sec[before], 0)
    seen = list(zip(new["user_id"].tolist(), new["merchant_id"].tolist(), new["device_id"].tolist(), new["sec"].tolist(), strict=True))
    out = new[["transaction_id", "user_id", "created_at"]].assign(
        prev_time=pd.array(np.where(some, sec[before] * 1000, 0), dtype="Int64"),
        distance_km=distance, speed_kmh=np.where(gap > 0, distance / (np.maximum(gap, 1) / HOUR_S), 0.0),
        count_5m=at + 1 - np.searchsorted(clock, clock[at] - 300), count_1h=at + 1 - np.searchsorted(clock, clock[at] - HOUR_S),
        is_new_merchant=[pd.notna(m) and _is_new(merchants, (u, int(m)), s) for u, m, _, s in seen],
        is_new_device=[pd.notna(d) and _is_new(devices, (u, d), s) for u, _, d, s in seen])
    out.loc[~some, "prev_time"] = pd.NA

    starts, own = np.flatnonzero(~follows), np.cumsum(~follows) - 1
    newest, latest = np.maximum.reduceat(sec, starts), np.maximum.reduceat(arrived, starts)
    active = latest + MONTH_S * 1000 + LATE_MS > state.getCurrentWatermarkMs()
    near = sec >= newest[own] - HOUR_S - LATE_MS // 1000
    kept = rows[active[own] & (near | np.append(near[1:] & follows[1:], False))]
    oldest = dict(zip(user[starts][active].tolist(), (newest[active] - MONTH_S - LATE_MS // 1000).tolist(), strict=True))
    values = []
    for runs in (merchants, devices):
        last = [(u, v, r) for (u, v), r in runs.items() if u in oldest and r[-1] >= oldest[u]]
        values += [[x[i] for x in last] for i in range(3)]
    state.update((*(kept[c].astype(float if c in ("latitude", "longitude") else "int64").tolist() for c in columns), *values))
    _keep_while_active(state, new, MONTH_S * 1000)
    yield out


def feature_stream(txns: DataFrame) -> DataFrame:
    base = _arrival_watermarked(txns.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                                    .dropDuplicates(["transaction_id"]), arrival_time())
    return (base.select("transaction_id", "user_id", "merchant_id", "device_id", "latitude", "longitude",
                        "created_at", "_arrival", user_group())
                .groupBy("_group")
                .applyInPandasWithState(_user_features, FEATURE_OUT, FEATURE_STATE, "append",
                                        GroupStateTimeout.EventTimeTimeout))


def stream_feature_state(spark: SparkSession, tables_dir: str, out_root: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    stream = feature_stream(read_stream(spark, tables_dir, "payment_txns", max_files))
    run_available(stream.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out_root)), checkpoint)
    return read_batches(spark, out_root)


def stream_feature_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_feature_state(spark, tables_dir, scoped_path(spark, tables_dir, "stream", "features"),
                                scoped_path(spark, tables_dir, "checkpoints", "stream_features"))
