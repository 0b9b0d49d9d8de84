"""Lines that many documents share, found with a store of sorted runs and taken out.

Boilerplate such as menus, licences and footers stands in many documents as whole lines.
``LineRuns`` keeps how many documents hold each line, by the line's hash.  Documents come
in batches.  The lines of a batch are counted, merge-anti-joined with the lines that the
runs already know to be common, which need no more counting, and the rest is added as a
new run.  A run is a table cut into buckets by hash and sorted inside them, so joining a
batch with it moves and sorts nothing but the batch.  ``FAN_IN`` runs of one level are
merged into one run of the next, so a store of n batches has about log(n) levels and each
count is rewritten once a level.

Everything is a DataFrame expression.  Lines are compared by a 64-bit hash: a line that
few documents hold is taken for one of c common lines with a chance of c / 2**64.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import SPACE, lower_ascii
from larder.llm.staging import saved
from larder.session import run_folder

FAN_IN = 4
MIN_DOCUMENTS = 10


def line_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and the hash of each line of its text, in order; null for blank lines.

    White space around a line and the case of A-Z do not count.  A null text is empty
    and has one blank line.
    """
    lines = F.split(lower_ascii(F.coalesce("text", F.lit(""))), "\n")
    blank = F.xxhash64(F.lit(""))
    hashes = F.transform(lines, lambda x: F.nullif(F.xxhash64(F.btrim(x, F.lit(SPACE))), blank))
    return docs.select("doc_id", hashes.alias("lines"))


class LineRuns:
    """Documents counted per line, in levels of sorted runs.

    The runs are tables of the session's catalogue, stored below its shared folder;
    ``close`` takes their names out of the catalogue again.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark = spark
        self.min_documents = min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = run_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.names: list[str] = []

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write ``counts`` as a run of ``level``; merge the level once it holds ``FAN_IN`` runs.

        ``counts`` is grouped by line, so every bucket comes from one task, as one file.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        (
            counts.write.bucketBy(self.buckets, "line")
            .sortBy("line")
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        self.names.append(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FAN_IN:
            merged = self._total(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    def _total(self, runs: list[str]) -> DataFrame:
        """Add up several runs, read as plain files: a union of bucketed tables can be grouped wrongly."""
        paths = [f"{self.folder}/{run}" for run in runs]
        rows = self.spark.read.schema("line long, documents long").parquet(*paths)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, hashes: DataFrame) -> None:
        """Count a batch of documents, the result of ``line_hashes``; each row is a document."""
        held = hashes.select(F.explode(F.array_distinct("lines")).alias("line")).dropna()
        counts = held.groupBy("line").agg(F.count("*").alias("documents"))
        for run in [run for level in self.levels for run in level]:
            common = self.spark.table(run).filter(F.col("documents") >= self.min_documents)
            counts = counts.join(common.hint("merge"), "line", "left_anti")
        self._store(counts, 0)

    def common(self) -> DataFrame:
        """The hashes of all lines that at least ``min_documents`` documents hold."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return self.spark.createDataFrame([], "line long")
        return self._total(runs).filter(F.col("documents") >= self.min_documents).select("line")

    def close(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_lines(docs: DataFrame, hashes: DataFrame, common: DataFrame) -> DataFrame:
    """doc_id, text without its common lines, n_lines (before) and n_dropped.

    The places of common lines are found by hash alone, and only then joined to the texts,
    which move once.
    """
    places = hashes.select("doc_id", F.posexplode("lines").alias("place", "line")).dropna(subset=["line"])
    found = places.join(common, "line", "left_semi").groupBy("doc_id")
    dropped = saved(found.agg(F.collect_set("place").alias("dropped")), "common-lines").withColumnRenamed("doc_id", "id")
    split = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    both = split.join(dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "lines", F.size("lines").alias("n_lines"), "dropped"
    )
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return both.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(rest).alias("text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 5) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` of them hold.

    Returns doc_id, text, n_lines (before) and n_dropped, one row per row of ``docs``; its
    other columns are ignored.  A null text counts as empty: one blank line.  Blank lines
    stay.  Rows must not share a doc_id, null included, unless they are copies.  An empty
    table gives an empty result.  The documents are counted in ``batches`` batches.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    hashes = saved(line_hashes(docs).withColumn("batch", batch), "line-hashes")
    runs = LineRuns(spark, min_documents)
    for i in range(batches):
        runs.add(hashes.filter(F.col("batch") == i))
    common = saved(runs.common(), "common")
    runs.close()
    return drop_lines(docs, hashes, common)
