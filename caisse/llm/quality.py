"""Quality classifier: ordinal regression of graded ratings on hashed text features.

One weight vector is shared by all grades; ordered thresholds cut its score into
grades, so that P(grade >= k) = sigmoid(score - threshold k). Features are hashed
words (case and place do not matter) and hashed word shapes (runs of capitals,
letters, digits and each punctuation mark), which carry how a text is typeset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from caisse.llm.tokens import word_hashes

FEATURES = 1 << 18
SHAPE_SCALE = 10.0
SAMPLE_ROWS = 4000
EPOCHS = 12
BATCH_ROWS = 64
KEEP_PROBABILITY = 0.5


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: feature numbers, their values, and where each row begins and ends.

    Every word gives its own feature, which weighs 1 / sqrt(words), and one for
    its shape and whether it repeats the word before, which weighs 1 / words.
    """
    half = np.uint64(FEATURES // 2)
    for (_, words, at), (_, shapes, _) in zip(word_hashes(column), word_hashes(column, shapes=True), strict=True):
        repeats = np.zeros(len(words), np.uint64)
        repeats[1:] = words[1:] == words[:-1]
        count = np.repeat(np.diff(at), np.diff(at)).astype(float)
        numbers = np.stack([words % half, half + (shapes + repeats * np.uint64(0x9E3779B97F4A7C15)) % half], 1).astype(np.int64)
        yield numbers.ravel(), np.stack([count ** -0.5, SHAPE_SCALE / count], 1).ravel(), 2 * at


@dataclass
class QualityModel:
    """Weights shared by all grades and the ordered thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score and each k from 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of each text; a text without words scores 0."""
        out = []
        for numbers, values, at in text_features(column):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers] * values)])
            out.append(sums[at[1:]] - sums[at[:-1]])
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[str], grades: np.ndarray) -> QualityModel:
    """Maximum likelihood by AdaGrad steps over small batches, in a fixed order."""
    levels = int(grades.max(initial=0))
    model = QualityModel(np.zeros(FEATURES), np.linspace(-1, 1, levels))
    features = [(n, v) for t in texts for n, v, _ in text_features(pa.array([t], pa.large_string()))]
    slopes, slope_thresholds = np.full(FEATURES, 1e-6), np.full(levels, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS if levels else 0):
        for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // BATCH_ROWS)):
            numbers = np.concatenate([features[i][0] for i in rows])
            values = np.concatenate([features[i][1] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[i][0]) for i in rows])
            chances = model.probabilities(np.bincount(row, model.weights[numbers] * values, minlength=len(rows)))
            errors = chances - (grades[rows][:, None] > np.arange(levels))
            slope = np.bincount(numbers, values * errors.sum(1)[row], minlength=FEATURES) / len(rows)
            slopes += slope**2
            model.weights -= 0.5 * slope / np.sqrt(slopes)
            slope = -errors.mean(0)
            slope_thresholds += slope**2
            model.thresholds = np.maximum.accumulate(model.thresholds - 0.1 * slope / np.sqrt(slope_thresholds))
    return model


def fit_quality(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most sample_rows rated documents, those of least id hash.

    ratings(doc_id, grade) has grades from 0, the worst. Null grades and
    documents without a rating are left out; a document rated twice counts with
    its lower grade. Without ratings every document gets the best grade there is.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit(rated["text"].fillna("").tolist(), rated["grade"].to_numpy(int))


def rate_documents(spark: SparkSession, documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add expected_grade and tail, the probability of the highest grade, to documents(text).

    Every text is read whole. Null and empty texts score 0, between the extremes.
    """
    documents = documents.drop("expected_grade", "tail")
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.probabilities(shared.value.scores(batch.column("text")))
            tail = chances[:, -1] if chances.shape[1] else np.ones(len(chances))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances.sum(1)), pa.array(tail)],
                                             [*batch.schema.names, "expected_grade", "tail"])

    added = [StructField("expected_grade", DoubleType()), StructField("tail", DoubleType())]
    return documents.mapInArrow(run, StructType([*documents.schema.fields, *added]))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from two marks: 0 for low quality, 1 for good but toxic, 2 for good and clean texts."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, tail probability and keep decision of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, graded(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return rate_documents(spark, documents, model).select("doc_id", "expected_grade", "tail", (F.col("tail") >= KEEP_PROBABILITY).alias("keep"))
