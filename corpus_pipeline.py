"""From raw documents to the token ids of a clean training corpus.

Each stage takes the documents that the stage before it kept, stored as Parquet. ``docs`` has the
columns ``doc_id`` and ``text``, and any others, which stay as they are, whatever their names.
Repeated rows are treated alike, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm import byte_bpe, decontamination, near_duplicates, quality, repeated_passages
from sketchrank.llm.texts import rows_of


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and mostly content rather than boilerplate.

    Null and empty texts go.
    """
    return quality.without_low_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts without words are like no other and stay, as do rows without an id.
    """
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages that an earlier one has; where text goes, ``n_chars`` follows.

    A document that is nothing but such passages stays with an empty text, a null text stays null.
    """
    cut = repeated_passages.remove_repeats(docs, characters=True, carry=True)
    length = {"n_chars": F.when(F.col("n_removed") > 0, F.length(F.col("kept_text").cast("string")))
              .otherwise(F.col("row.others").getField("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.select(*rows_of(docs, F.col("kept_text"), **length))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item, neither verbatim nor with changed parameters; null and empty texts hold none."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their byte-level BPE ids (``token_ids``, little-endian 32-bit).

    A null or empty text has none. A column that is already named ``token_ids`` is replaced.
    """
    rows = rows_of(docs.drop("token_ids"))
    return byte_bpe.encode(docs, carry=True).select(*rows, "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/stage-{step}")
        docs = spark.read.parquet(f"{folder}/stage-{step}")
    return docs
