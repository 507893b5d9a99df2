"""Negative cycles that some sources reach and others do not."""

from tessera.operators.cycles import negative_cycle_check


def flags(spark, edges, sources):
    table = spark.createDataFrame(edges, "src long, weight long, dst long")
    requests = spark.createDataFrame(list(enumerate(sources)), "query_id long, source long")
    return {row.source: row.negative_cycle for row in negative_cycle_check(table, requests).collect()}


def test_long_ways_without_a_cycle_take_few_rounds(spark):
    edges = [(i, 3, i + 1) for i in range(150)] + [(150, -2, 0), (20, -1, 21)]
    spark.sparkContext.setJobGroup("long way", "negative cycles")
    assert flags(spark, edges, [0, 70, 999]) == {0: False, 70: False, 999: False}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long way")
    spark.sparkContext.setJobGroup("tests", "")
    assert len(jobs) < 60


def test_each_cycle_counts_for_those_that_reach_it(spark):
    small = [(1, 2, 2), (2, -3, 1), (5, 1, 1)]
    large = [(10 + i, 1 if i else -12, 10 + (i + 1) % 12) for i in range(12)] + [(30, 7, 10)]
    even = [(40, 4, 41), (41, -4, 40), (1, 0, 40)]
    edges = small + large + even + [(50, -1, 50), (None, -5, 1)]
    expected = {1: True, 5: True, 30: True, 15: True, 40: False, 41: False, 50: True, 7: False}
    assert flags(spark, edges, expected) == expected
