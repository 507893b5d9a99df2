"""Joins and components on small made-up inputs with one very frequent key."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.joins import lookup_join, skew_join, work_grid


def test_a_key_heavy_on_both_sides_is_spread_over_tasks(spark):
    left = spark.range(600).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("long").alias("a"), F.col("id").alias("x"))
    right = spark.range(400).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast("long").alias("b"), F.col("id").alias("y"))
    [(key, rows, columns)] = work_grid(left, right, "a", "b", 40)
    assert key == 0 and rows >= 5 and columns >= 5
    plain = left.join(right, F.col("a") == F.col("b"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        split = skew_join(left, right, "a", "b", ["x"], ["y"], target_rows=40)
        tasks = split.where("a = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(split.collect()) == sorted(plain.collect())
    assert len(tasks) >= 6 and max(row["count"] for row in tasks) < plain.where("a = 0").count() / 2


def test_lookup_of_a_frequent_key(spark):
    rows = spark.range(500).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 > 0, F.col("id")).cast("long").alias("k"), "id")
    table = spark.range(0, 500, 7).select(F.col("id").alias("k"), (F.col("id") * 2).alias("double"))
    assert sorted(lookup_join(rows, table, "k", target_rows=100).collect(), key=str) == sorted(rows.join(table, "k", "left").collect(), key=str)


@pytest.mark.parametrize("target_rows", [None, 50])
def test_a_long_chain_settles_in_few_rounds(spark, target_rows):
    chance, n = random.Random(1), 4096
    ids = list(range(n))
    chance.shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(n + 5, n + i) for i in range(300)] + [(9000, 9000), (None, 3)]
    arcs = spark.createDataFrame(links, "src long, dst long")
    rounds = []

    class Counted:
        def resume(self):
            return None

        def save(self, number, state, last_change):
            rounds.append(number)
            return state.checkpoint()

        def changed(self, state):
            return state.where("changed").count()

    found = connected_components(arcs, spark.createDataFrame([(9001,), (None,)], "id long"), store=Counted(), target_rows=target_rows)
    expected = {i: 0 for i in range(n)} | {n + i: n for i in range(300)} | {9000: 9000, 9001: 9001}
    assert {row.id: row.label for row in found.collect()} == expected
    assert rounds[-1] <= 24
