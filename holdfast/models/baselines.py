"""Bag-of-words classifiers from Spark ML, used as baselines that a fine-tuned language model should beat."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    element_at,
    expr,
    lit,
    nullif,
    transform,
)

from holdfast.functions.words import hashed_words
from holdfast.tasks import Task

HASHED_WORDS = 1 << 18

# Each class gets one empty placeholder example with this weight, so classes with no examples keep their index.
_PLACEHOLDER_WEIGHT = 1e-3


def naive_bayes() -> Estimator:
    """Create a naive Bayes estimator. It trains in a single pass, but its probabilities are overconfident."""
    return NaiveBayes(smoothing=0.1, labelCol="target", weightCol="weight")


def logistic_regression() -> Estimator:
    """Create a logistic regression estimator. It takes one pass per iteration and gives calibrated probabilities."""
    return LogisticRegression(
        maxIter=10, regParam=0.1, labelCol="target", weightCol="weight"
    )


def class_index(task: Task, label: Column) -> Column:
    """Return the index of a canonical label in the task's classes, or null for any other value."""
    return nullif(array_position(lit(task.classes), label), lit(0)) - 1


def with_hashed_words(examples: DataFrame, task: Task) -> DataFrame:
    """Add a ``words`` column with the hashed words of all the task's input columns."""
    return examples.withColumn(
        "words", hashed_words(concat_ws(" ", *task.inputs), 2**31)
    )


def fit_baseline(train: DataFrame, task: Task, classifier: Estimator) -> PipelineModel:
    """Fit ``classifier`` on the ``words`` of rows with a non-null ``target``."""
    placeholders = train.sparkSession.range(0, len(task.classes), 1, 1).selectExpr(
        "CAST(array() AS array<int>) AS words",
        "id AS target",
        f"double({_PLACEHOLDER_WEIGHT}) AS weight",
    )
    examples = (
        train.where("target IS NOT NULL")
        .selectExpr("words", "target", "1D AS weight")
        .union(placeholders)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=HASHED_WORDS, binary=True
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def predict(model: PipelineModel, examples: DataFrame, task: Task) -> DataFrame:
    """Replace ``words`` with the class ``probabilities`` and the most likely class as ``prediction``."""
    passthrough_cols = [name for name in examples.columns if name != "words"]
    # Round off the last digits, which vary with task completion order during fitting.
    probabilities = transform(
        vector_to_array("probability"), lambda value: F.round(value, 6)
    )
    scored = model.transform(examples).select(
        *passthrough_cols, probabilities.alias("probabilities")
    )
    argmax_position = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return scored.withColumn(
        "prediction", element_at(lit(task.classes), argmax_position)
    )
