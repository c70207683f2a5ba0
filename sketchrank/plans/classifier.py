"""A recognition classifier: predict whether a drawing was recognized from its strokes.

Features are computed with built-in array expressions (stroke and point counts, bounding
box, start point, stroke lengths) plus the word, so feature extraction stays in the JVM.
The model is a Spark ML pipeline (logistic regression by default), trained on a
deterministic hash split of the drawing keys and scored on the held-out keys.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.geometry import bbox, n_points, n_strokes, origin_distance, start_x, start_y

NUMERIC_FEATURES = [
    "n_strokes", "n_points", "width", "height", "x0", "y0", "start_distance",
    "points_per_stroke", "first_stroke_points", "last_stroke_points",
]


#: Words are hashed into this many features; words that share one share its weight.
WORD_FEATURES = 1 << 12


def drawing_features(records: DataFrame) -> DataFrame:
    """Numeric stroke features per record (nulls as 0) next to the input columns."""
    b = bbox("drawing")
    first = F.array_size(F.get(F.get(F.col("drawing"), 0), 0))
    last = F.array_size(F.get(F.element_at(F.col("drawing"), -1), 0))
    f = records.where(F.col("drawing").isNotNull() & (F.size("drawing") > 0)).select(
        "*",
        n_strokes("drawing").cast("double").alias("n_strokes"),
        n_points("drawing").cast("double").alias("n_points"),
        (b["max_x"] - b["min_x"]).cast("double").alias("width"),
        (b["max_y"] - b["min_y"]).cast("double").alias("height"),
        start_x("drawing").cast("double").alias("x0"),
        start_y("drawing").cast("double").alias("y0"),
        origin_distance(start_x("drawing"), start_y("drawing")).alias("start_distance"),
        first.cast("double").alias("first_stroke_points"),
        last.cast("double").alias("last_stroke_points"),
    )
    f = f.withColumn("points_per_stroke", F.col("n_points") / F.col("n_strokes"))
    return f.fillna(0.0, NUMERIC_FEATURES)


def held_out(key: str = "key_id", fraction: float = 0.2, seed: int = 11) -> F.Column:
    """A deterministic split by key: about ``fraction`` of the keys are held out."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000)) < F.lit(int(fraction * 1000))


def build_pipeline(model: str = "logistic") -> Pipeline:
    # Hashing needs no list of all words, which would have to fit on the driver.
    hasher = FeatureHasher(inputCols=["word"], outputCol="word_vec", numFeatures=WORD_FEATURES)
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["word_vec"], outputCol="features")
    if model == "gbt":
        clf = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=3)
    else:
        clf = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[hasher, assembler, clf])


def train_and_score(clean: DataFrame, model: str = "logistic") -> tuple[PipelineModel, DataFrame]:
    """Fit on the training keys and score the held-out keys.

    Returns the fitted pipeline and ``key_id, word, label, probability, prediction`` for
    the held-out records.
    """
    data = drawing_features(clean).withColumn("label", F.col("recognized").cast("double"))
    train = data.where(~held_out())
    test = data.where(held_out())
    fitted = build_pipeline(model).fit(train)
    scored = fitted.transform(test).select(
        "key_id", "word", F.col("label").cast("boolean").alias("recognized"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )
    return fitted, scored


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of held-out scores."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return ev.evaluate(scored.select("probability", F.col("recognized").cast("double").alias("label")))
