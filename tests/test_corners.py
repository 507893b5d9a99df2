"""Corner cases of readers, tables and joins on small made-up input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators.graph import PreparedArcs
from tessera.operators.matrix import join_entries, join_entries_broadcast
from tessera.sources.adjacency import read_adjacency
from tessera.sources.lines import line_table, read_text_lines
from tessera.sources.tables import MATRIX_DDL, save_as_table
from tessera.plans import jobs, queries


def test_a_line_break_inside_an_adjacency_field_is_no_number(spark):
    lines = spark.createDataFrame([("a", 1, "1,2\r,3"), ("a", 2, "4,5\r")], "path string, line_no long, line string")
    assert [row["id"] for row in read_adjacency(lines).collect()] == [4]


def test_paths_of_text_files_are_relative_to_their_base(spark, tmp_path):
    for name in ("M", "N"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_text("1,2,3\n4,5,6\n")
    rows = read_text_lines(spark, str(tmp_path / "*"), base=str(tmp_path)).collect()
    assert sorted((r["path"], r["line_no"]) for r in rows) == [(f"{n}/part.txt", i) for n in "MN" for i in (1, 2)]


def test_text_tables_keep_a_cell_of_nulls(spark, tmp_path):
    rows = spark.createDataFrame([(None, None, None), (1, 2, 0.5)], MATRIX_DDL)
    saved = save_as_table(spark, "cells_with_nulls", rows, str(tmp_path), fmt="csv", sep="\t")
    assert sorted(map(tuple, saved.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_a_broadcast_in_pieces_gives_the_same_rows(spark):
    m = spark.range(300).select((F.col("id") % 7).alias("i"), (F.col("id") % 11).alias("j"), F.col("id").cast("double").alias("v"))
    for side in ("m", "n"):
        pieces = join_entries_broadcast(m, m, side=side, max_bytes=2000)
        assert sorted(pieces.collect()) == sorted(join_entries(m, m).collect())
        assert "Exchange hashpartitioning" not in pieces._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hub", [0, 900])
def test_prepared_arcs_are_not_shuffled_again(spark, hub):
    arcs = spark.range(1000).select(F.when(F.col("id") < hub, 0).otherwise(F.col("id")).alias("src"), (F.col("id") * 3).alias("dst"))
    prepared = PreparedArcs(arcs)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = prepared.expand(spark.range(500).select("id", F.lit(1).alias("x")))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == arcs.where("src < 500").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1


def test_jobs_that_fail_on_a_bad_line_write_nothing(spark, small, tmp_path):
    for name, table in (("multiply_text_files", "coo_lines"), ("component_sizes_job", "adj_lines"), ("shortest_distances_job", "link_lines")):
        with pytest.raises(PySparkException, match="bad .* line"):
            getattr(jobs, name)(line_table(spark, f"{small}/{table}.parquet"), str(tmp_path / name))
        assert not [file for file in (tmp_path / name).rglob("part-*")]
