"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from holdfast.errors import InputError, require_columns
from holdfast.llm import ordinal
from holdfast.llm.arrays import (
    apply_sliced,
    binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    struct_array,
    unpack_binary_array,
)
from holdfast.llm.text_features import (
    N_FEATURES,
    SparseFeatures,
    hashed_features,
    rarity,
)
from holdfast.sources.storage import materialize, scratch_scope

MAX_EXAMPLES = 20_000
MAX_GRADES = 32
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: one weight per hashed feature, shared by all ``grades``, and thresholds between adjacent grades.

    A model trained on fewer than two distinct grades is uninformative and accepts every document.
    """

    grades: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of ``score``, ``expected_grade`` and ``tail_probability``, i.e. ``P(grade >= min_grade)``."""
        level = (
            int(np.searchsorted(self.grades, min_grade)) if len(self.thresholds) else 0
        )

        def predict(texts: pa.Array) -> pa.Array:
            features = hashed_features(texts)
            weights = np.zeros(N_FEATURES)
            weights[self.columns] = self.weights
            scores = np.bincount(
                features.rows, weights[features.columns] * features.values, len(texts)
            ).astype(float)
            tail_probs = ordinal.sigmoid(
                scores[:, None] - [-np.inf, *self.thresholds, np.inf]
            )
            expected = (
                -np.diff(tail_probs) @ self.grades
                if len(self.grades)
                else pa.nulls(len(texts), pa.float64())
            )
            return struct_array(
                score=scores,
                expected_grade=expected,
                tail_probability=tail_probs[:, level],
            )

        return_type = (
            "struct<score double, expected_grade double, tail_probability double>"
        )
        return apply_sliced(predict, return_type, _SLICE_BYTES, text)

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, the fields of :meth:`assess`, and a ``keep`` flag for every row, including duplicates.

        A null text is treated as empty. The ``min_probability`` threshold is inclusive. Texts are never truncated,
        and grading uses about five bytes of memory per byte of text.
        """
        assessed = docs.select(
            "doc_id", self.assess("text", min_grade).alias("result")
        ).select("doc_id", "result.*")
        return assessed.withColumn("keep", col("tail_probability") >= min_probability)

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`grade` keeps, preserving all columns. Requires no shuffle."""
        return docs.where(
            self.assess("text", min_grade)["tail_probability"] >= min_probability
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.3,
    tolerance: float = 0.05,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id``, ``grade``; higher is better) using the full texts of ``docs``.

    At most ``max_examples`` ratings are sampled by a hash of the id, and only their features are collected.
    Ratings with a null field or no matching document are ignored, exact duplicates count once, and conflicting
    ratings of a document each count. See :func:`ordinal.fit` for ``penalty`` and ``tolerance``.
    Common words are penalised more heavily, since spurious weights would accumulate in a long text. The number of
    weights is limited only by the number of hashed columns.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    labels = require_columns(ratings, ["doc_id", "grade"], "the ratings").select(
        "doc_id", col("grade").cast("double")
    )
    sampled = (
        labels.dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        examples = docs.select("doc_id", "text").join(
            broadcast(materialize(sampled)), "doc_id"
        )
        deduplicated = examples.groupBy("doc_id", "grade").agg(F.max("text"))
        # Sort the examples so that the fit is independent of how the documents are partitioned.
        ordered = deduplicated.orderBy("doc_id", "grade").drop("doc_id")
        table = ordered.mapInArrow(
            _featurize, "grade double, columns binary, values binary"
        ).toArrow()

    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise InputError(
            f"the ratings have {len(grades)} different grades; at most {MAX_GRADES} are supported"
        )
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0, np.int64), np.empty(0), np.empty(0))
    batches, blocks = table.to_batches(), []
    for batch, first_row in zip(batches, lengths_to_offsets(list(map(len, batches)))):
        (columns, offsets), (values, _) = unpack_binary_array(
            batch["columns"]
        ), unpack_binary_array(batch["values"])
        rows = np.arange(
            first_row, first_row + len(batch), dtype=np.min_scalar_type(len(table))
        )
        blocks.append(
            SparseFeatures(
                np.repeat(rows, np.diff(offsets) // 4),
                columns.view(np.int32),
                values.view(np.float32),
            )
        )
    return QualityModel(
        grades,
        *ordinal.fit(blocks, levels, penalty / rarity(blocks, len(levels)), tolerance),
    )


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grades, texts in slice_by_bytes(batch.columns, _SLICE_BYTES):
            features = hashed_features(texts)
            order = np.argsort(features.rows, kind="stable")
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=len(texts))
            )
            columns = binary_array(features.columns[order].astype(np.int32), offsets)
            values = binary_array(features.values[order], offsets)
            yield pa.record_batch(
                [grades, columns, values], ["grade", "columns", "values"]
            )
