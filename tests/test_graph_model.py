import datetime as dt

from vigil.plans import graph
from vigil.plans.alerts import ml_feature_table
from vigil.tables import Tables


def brute_force_clusters(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for user, device in edges:
        find(("u", user))
        by_device.setdefault(device, []).append(user)
    for users in by_device.values():
        for u in users[1:]:
            parent[find(("u", u))] = find(("u", users[0]))
    groups = {}
    for user, _ in edges:
        groups.setdefault(find(("u", user)), set()).add(user)
    devices = {}
    for user, device in edges:
        devices.setdefault(find(("u", user)), set()).add(device)
    out = {}
    for root, users in groups.items():
        if len(users) >= 2:
            for u in users:
                out[u] = (min(users), len(users), len(devices[root]))
    return out


def test_clusters_match_union_find(spark, sf001):
    base = Tables(spark, sf001).base_txns
    edges = [(r.user_id, r.device_id) for r in graph.user_device_edges(base).collect()]
    expected = brute_force_clusters(edges)
    got = {r.user_id: (r.cluster_id, r.cluster_size, r.device_count)
           for r in graph.shared_device_clusters(base).collect()}
    assert got == expected and len(got) > 0


def test_clusters_follow_long_chains(spark):
    # A chain of 1000 users, each sharing one device with the next.
    rows = [(u, f"d{u}") for u in range(1000)] + [(u + 1, f"d{u}") for u in range(999)] + [(5000, "solo")]
    base = spark.createDataFrame(rows, "user_id long, device_id string")
    got = {r.user_id: (r.cluster_id, r.cluster_size, r.device_count)
           for r in graph.shared_device_clusters(base).collect()}
    assert got == {u: (0, 1000, 1000) for u in range(1000)}
