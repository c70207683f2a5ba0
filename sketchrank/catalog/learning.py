"""Model queries: learning recognition from strokes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchrank.operators.cleaning import clean_records
from sketchrank.plans.classifier import train_and_score
from sketchrank.sources.tables import read_table


def recognition_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out clean drawings scored by a classifier trained on the other keys:
    ``key_id, word, recognized, probability, predicted``."""
    clean = clean_records(read_table(spark, tables_dir, "drawings"))
    _, scored = train_and_score(clean)
    return scored
