"""Stance classification from comment n-grams with Spark MLlib.

Features are the comment's unigrams, bigrams and trigrams hashed into a fixed-width
sparse vector (``HashingTF``), so no vocabulary is collected to the driver, weighted by
inverse document frequency. One multinomial logistic regression per stance label is
trained on the labelled comments (rows whose label is not null); MLlib fits it with
distributed gradient aggregation. All labels share the features, so scoring is one
narrow pass over the comments, whatever the number of labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.session import ensure_checkpoint_dir

# Stance codes in class-index order: class 0 is -1 (against), 1 is 0, 2 is +1 (for).
STANCES = [-1, 0, 1]
NUM_FEATURES = 1 << 18


class StanceModel(NamedTuple):
    features: PipelineModel
    labels: dict[str, LogisticRegressionModel]


def train(labelled: DataFrame, labels: Sequence[str], grams_col: str = "grams",
          reg: float = 0.01, max_iter: int = 25) -> StanceModel:
    """Fit the features, and a logistic regression for each label column (-1, 0, 1) with any example."""
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(F.col(grams_col).alias("_grams"), *labels).checkpoint(eager=True)
    features = Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
    ]).fit(rows)
    known = features.transform(rows).select("_features", *labels)
    models = {}
    for label in labels:
        examples = known.where(F.col(label).isNotNull()).withColumn("_y", (F.col(label) + 1).cast("double"))
        if not examples.isEmpty():
            models[label] = LogisticRegression(
                featuresCol="_features", labelCol="_y", family="multinomial", regParam=reg, maxIter=max_iter,
                predictionCol=f"_pred_{label}", probabilityCol=f"_prob_{label}", rawPredictionCol=f"_raw_{label}").fit(examples)
    return StanceModel(features, models)


def score(model: StanceModel, docs: DataFrame, keep: Sequence[str], grams_col: str = "grams") -> DataFrame:
    """``keep`` columns, ``label_name``, predicted ``stance`` and class probabilities: a row per comment and trained label."""
    scored = model.features.transform(docs.select(*keep, F.col(grams_col).alias("_grams")))
    told = []
    for label, fitted in model.labels.items():
        scored = fitted.transform(scored)
        prob = vector_to_array(F.col(f"_prob_{label}"))
        share = lambda i, prob=prob: F.when(F.size(prob) > i, prob[i]).otherwise(F.lit(0.0))
        told.append(F.struct(
            F.lit(label).alias("label_name"), (F.col(f"_pred_{label}") - 1).cast("int").alias("stance"),
            share(0).alias("p_against"), share(1).alias("p_neutral"), share(2).alias("p_for")))
    if not told:
        raise ValueError("no label column has a usable row to learn from")
    return scored.select(*keep, F.inline(F.array(*told)))


def accuracy(scored: DataFrame, truth: str) -> DataFrame:
    """One row: the share of rows whose predicted stance equals ``truth``."""
    return scored.agg(F.avg((F.col("stance") == F.col(truth)).cast("double")).alias("accuracy"))
