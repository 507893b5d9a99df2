"""Named input tables of a data folder, read with only the columns each job needs.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Reading
through these accessors keeps column pruning and filter push-down in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.matrix import operand
from tessera.sources.adjacency import read_adjacency
from tessera.sources.lines import line_table


class Tables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def links(self) -> DataFrame:
        return self.read("links").select("src", "weight", "dst")

    def weighted_links(self) -> DataFrame:
        return self.links().where(F.col("weight").isNotNull())

    def link_events(self) -> DataFrame:
        return self.read("link_events")

    def sources(self) -> DataFrame:
        return self.read("sources").select("query_id", "source", "max_rounds")

    def coo_entries(self) -> DataFrame:
        return self.read("coo_entries").select("matrix", "i", "j", "v")

    def operands(self) -> tuple[DataFrame, DataFrame]:
        entries = self.coo_entries()
        return operand(entries, "M"), operand(entries, "N")

    def lines(self, name: str) -> DataFrame:
        return line_table(self.spark, self.path(name))

    def adjacency(self) -> DataFrame:
        return read_adjacency(self.lines("adj_lines"))
