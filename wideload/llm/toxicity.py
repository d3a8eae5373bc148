"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed words and stems, word pairs and skip-grams (word pairs with one
word between them), each counted once per text. A stem is a word's first four
bytes; it carries what is learnt about one ending over to others. Every coordinate has its own learning
rate, and the L1 penalty keeps most weights at exactly zero. What remains is a
short list of (feature, weight) that travels to all scoring tasks.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wideload.llm.common import text_bytes
from wideload.sources.tables import scan_table

FEATURE_BITS = 20
STEM_BYTES = 4
MAX_TRAINING_ROWS = 16_384
HELD_OUT_FOLDS = 5
# ASCII punctuation and control characters separate words.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Rates(NamedTuple):
    """Settings of the FTRL-proximal update."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 5


class Model(NamedTuple):
    """Non-zero weights by ascending feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: bytes) -> np.ndarray:
    """Hashed words, stems, word pairs and skip-grams of a text, repeats included."""
    words = text.lower().translate(SEPARATORS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    stems = np.fromiter((zlib.crc32(w[:STEM_BYTES]) for w in words), np.uint64, len(words))
    grams = [h * np.uint64(0x9E3779B97F4A7C15), (stems + np.uint64(STEM_BYTES)) * np.uint64(0x27D4EB2F165667C5)]
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        grams.append((h[:-gap] * np.uint64(salt) + h[gap:]) * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def train(rows: list[tuple[np.ndarray, int]], rates: Rates) -> Model:
    """Fit the weights on (distinct features, label) rows, in their order."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    intercept = 1 << FEATURE_BITS

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - rates.l1, 0)
        return -shrunk / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)

    for _ in range(rates.epochs):
        for found, label in rows:
            at = np.append(found, intercept)
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at)
            gradient = sigmoid(w.sum()) - label
            squared = gradient * gradient
            z[at] = z_at + gradient - (np.sqrt(n_at + squared) - np.sqrt(n_at)) / rates.alpha * w
            n[at] = n_at + squared
    w = weights(z, n)
    kept = np.flatnonzero(w[:-1])
    return Model(kept.astype(np.uint32), w[kept], float(w[-1]))


def training_task(rates: Rates):
    """A task that reads all training rows, a bounded number, and emits the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.unique(np.frombuffer(f.as_py(), np.uint32)), label.as_py())
            for b in batches for f, label in zip(b["features"], b["label"])
        ]
        if rows:
            model = train(rows, rates)
            yield pa.RecordBatch.from_pydict({
                "feature": np.append(model.features, -1).astype(np.int64),
                "weight": np.append(model.weights, model.intercept),
            })

    return run


@F.arrow_udf(BinaryType())
def packed_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([np.unique(features(t.as_py())).tobytes() for t in texts], pa.binary())


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, rates: Rates = Rates()) -> Model | None:
    """Train on documents with a label, at most ``max_rows`` of them.

    ``labels`` has doc_id and toxic (0 or 1); nulls are passed over, and an id
    with several labels counts as toxic if any says so. The rows are a random
    sample by hash of the id. No labelled document gives no model.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit("train"), "doc_id")).orderBy("draw", "doc_id").limit(max_rows)
    )
    # The sample has at most max_rows rows of three numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "draw", "label", packed_features(text_bytes()).alias("features"))
    found = (
        rows.repartition(1).sortWithinPartitions("draw")
        .mapInArrow(training_task(rates), "feature long, weight double").toPandas()
    )
    if found.empty:
        return None
    return Model(found.feature.to_numpy()[:-1].astype(np.uint32), found.weight.to_numpy()[:-1],
                 float(found.weight.iloc[-1]))


def scores(text: Column, model: Model | None) -> Column:
    """The probability, from 0 to 1, that texts given as bytes are toxic."""

    @F.arrow_udf("double")
    def per_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model is not None:
            weight = np.zeros(1 << FEATURE_BITS)
            weight[model.features] = model.weights
            used = weight != 0
        for texts in batches:
            out = np.zeros(len(texts))
            for i, t in enumerate(texts if model is not None else ()):
                found = features(t.as_py())
                out[i] = sigmoid(model.intercept + weight[np.unique(found[used[found]])].sum())
            yield pa.array(out)

    return per_batch(text)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add the column ``score`` to the documents.

    A null or empty text gets the score of a text without known features.
    Repeated rows get equal scores. Without a model all scores are 0. An own
    column named ``score`` is replaced.
    """
    return docs.withColumn("score", scores(text_bytes(), model))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model trained on four of five folds by id."""
    docs = scan_table(spark, base, "documents").select("doc_id", "text")
    labels = scan_table(spark, base, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
