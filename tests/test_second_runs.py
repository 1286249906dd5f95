"""Stored outputs after a second run with other input, and requests for nobody's data."""

from vigil.plans import delivery
from vigil.sinks.tables import replace_snapshot


def test_rows_that_left_a_snapshot_are_gone(spark, scratch):
    for ids in ([1, 2, 3], [2, 4]):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        assert sorted(r.id for r in replace_snapshot(spark, rows, "", root=f"{scratch}/snapshot").collect()) == ids


def test_appended_tables_stay_apart(spark, scratch):
    for run in range(2):
        for name in delivery.WAREHOUSE_TABLES.values():
            delivery.append_table(spark, spark.createDataFrame([(name, run)], "name string, run int"), f"{scratch}/{name}")
    for name in delivery.WAREHOUSE_TABLES.values():
        back = delivery.read_table_merged(spark, f"{scratch}/{name}").collect()
        assert sorted(map(tuple, back)) == [(name, 0), (name, 1)]
