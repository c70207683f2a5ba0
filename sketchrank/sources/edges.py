"""Edge-list text files: one ``from_page to_page`` line per link, plain or compressed.

Gzip and other whole-file codecs cannot be split, so a large compressed file arrives as
one partition; the reader spreads its lines over the cluster before any parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".zstd", ".snappy", ".lz4", ".deflate")


def read_edge_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read edge-list text as a ``line`` column, rebalanced when input is unsplittable."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if any(f.lower().endswith(UNSPLITTABLE_SUFFIXES) for f in df.inputFiles()):
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n)
    return df


def read_edges(spark: SparkSession, path: str, strict: bool = False, partitions: int | None = None) -> DataFrame:
    """``src, dst`` from an edge-list file; lines without exactly two tokens are skipped,
    or, with ``strict=True``, fail the job with the offending line."""
    from sketchrank.operators.graph import parse_link_lines, tokens

    lines = read_edge_lines(spark, path, partitions)
    if strict:
        bad = F.size(tokens("line")) != 2
        lines = lines.select(
            F.when(bad, F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("line"))))
            .otherwise(F.col("line"))
            .alias("line")
        )
    return parse_link_lines(lines)
