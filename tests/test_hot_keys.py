"""A user holding a third of all rows: the sliced operators must give the same
answers as brute force, including rows sharing a second, repeated values, nulls
and long gaps between a user's rows."""

import random

import pytest
from pyspark.sql import functions as F

from vigil.operators import windows
from vigil.plans import detectors, velocity

START = 1_800_000_000_000


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out, tid = [], 1
    for user, n in [(1, 1800), (2, 900), (3, 900), (4, 600)]:
        t = START
        for _ in range(n):
            # Bursts within a second, then gaps from seconds to two days.
            t += rng.choice([0, 0, 400, 1500, 61_000, 299_000, 3_600_000, 90_000_000, 172_800_000])
            out.append((tid, user, rng.choice([10, 11, 12, 13]), float(rng.choice([5, 50, 500, 5000])),
                        rng.choice(["ip-a", "ip-b", None]), rng.choice(["dev-a", "dev-b", "dev-c", None]), t))
            tid += 1
    return out


@pytest.fixture(scope="module")
def base(spark, rows):
    return spark.createDataFrame(rows, "transaction_id long, user_id long, merchant_id long, amount double, "
                                       "ip_address string, device_id string, created_at long") \
                .withColumn("amount", F.col("amount").cast("decimal(15,2)"))


@pytest.fixture(autouse=True)
def busy_from_700_rows(monkeypatch):
    """Users 1 to 3 are busy and worked on in slices, user 4 is not."""
    monkeypatch.setattr(windows, "WHOLE_KEY_ROWS", 700)


def brute_trailing(rows):
    out = {}
    for r in rows:
        s = r[6] // 1000
        peers = [o for o in rows if o[1] == r[1] and s - 3600 <= o[6] // 1000 <= s]
        c5 = [o for o in peers if o[6] // 1000 >= s - 300]
        out[r[0]] = (len(c5), len({o[2] for o in c5}), len({o[2] for o in peers}),
                     len({o[4] for o in peers if o[4] is not None}))
    return out


def test_trailing_velocity_hot_user(base, rows):
    got = {r.transaction_id: (r.count_5m, r.distinct_merchants_5m, r.distinct_merchants_1h, r.distinct_ips_1h)
           for r in velocity.trailing_velocity(base, slice_seconds=600).collect()}
    assert got == brute_trailing(rows)


def test_account_takeover_hot_user(base, rows):
    expected = set()
    for r in rows:
        s = r[6] // 1000
        hist = [o for o in rows if o[1] == r[1] and s - 2592000 <= o[6] // 1000 <= s - 86401]
        devs = [o[5] for o in hist]
        new = not hist or (r[5] is not None and None not in devs and r[5] not in devs)
        if r[3] > 100 and new:
            expected.add(r[0])
    got = {r.transaction_id for r in detectors.account_takeover(base, slice_s=3600).collect()}
    assert got == expected and expected


def test_lags_hot_user(base, rows):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[6] // 1000, r[0])):
        by_user.setdefault(r[1], []).append(r)
    expected = {}
    for seq in by_user.values():
        for i, r in enumerate(seq):
            prev = [seq[i - j][3] if i - j >= 0 else None for j in (1, 2, 3)]
            expected[r[0]] = tuple(None if p is None else float(p) for p in prev)
    got = {r.transaction_id: tuple(None if v is None else float(v) for v in
                                   (r.prev_amount_1, r.prev_amount_2, r.prev_amount_3))
           for r in detectors.amount_escalation(base, slice_s=600).collect()}
    assert got == expected


def test_running_amounts_hot_user(base, rows):
    expected = {}
    for user in {r[1] for r in rows}:
        seen = {}
        for r in sorted((r for r in rows if r[1] == user), key=lambda r: (r[6], r[0])):
            month = seen.setdefault(r[6] // detectors.DAYS30_MS, [])
            month.append(r[3])
            expected[r[0]] = (len(month), round(sum(month) / len(month), 6))
    got = {r.transaction_id: (r.txn_count, round(r.avg_amount, 6)) for r in detectors.running_amount_stats(base, slice_ms=600_000).collect()}
    assert got == expected


def rows_shuffled(df):
    """How many rows all shuffles of a query write."""
    df.collect()

    def below(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(plan.children().apply(i)) for i in range(plan.children().size()))

    return below(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("work", [detectors.running_amount_stats])
def test_rows_of_ordinary_users_are_shuffled_once(spark, work):
    """A user's rows are days apart, so that slices would be as many as rows."""
    base = spark.range(4000).selectExpr(
        "id as transaction_id", "id % 20 as user_id", "cast(id % 90 as decimal(15,2)) as amount", "1d as latitude", "2d as longitude",
        f"{START} + id * 10000000 as created_at")
    assert rows_shuffled(work(base)) < 1.3 * 4000
