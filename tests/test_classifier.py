"""The recognition classifier scores held-out drawings better than chance."""

from pyspark.sql import functions as F

from sketchrank.catalog import learning
from sketchrank.plans.classifier import area_under_roc, held_out
from sketchrank.sources.tables import read_table
from tests.conftest import tables


def test_held_out_scores(spark):
    folder = tables("sf0.1")
    scored = learning.recognition_classifier(spark, folder).cache()
    assert scored.columns == ["key_id", "word", "recognized", "probability", "predicted"]
    held = read_table(spark, folder, "drawings").where(held_out()).select("key_id").distinct()
    assert scored.join(held, "key_id", "left_anti").count() == 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert area_under_roc(scored) > 0.55
