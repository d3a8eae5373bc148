"""Quality rules from compression: text that compresses far better or far worse
than prose of its length is repetitive or noise.

A document is judged on the zstandard ratio (compressed size over size) of its
whole text and of fixed chunks. The accepted band depends on the length, because
short texts compress less. Wide bands hold for any text. Where some documents are
labelled as good or low quality, a curve over the length is fitted between the
ratios of the two, and texts below it are rejected as well. Two plain checks come
first: fewer than 50 words, or more than half of the words inside repeated
three-word windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import saved, text_bytes
from wideload.sources.tables import scan_table


class Band(NamedTuple):
    """Accepted ratios of texts shorter than ``below`` bytes."""

    below: float
    lowest: float
    highest: float


# Prose in European languages lies between 0.5 and 0.75 at 300 bytes and between
# 0.35 and 0.5 from 4 KB; random letters and digits stay above 0.75 at any length.
BANDS = (
    Band(128, 0.35, 1.60),
    Band(256, 0.33, 1.05),
    Band(512, 0.31, 0.90),
    Band(1024, 0.29, 0.80),
    Band(4096, 0.26, 0.74),
    Band(float("inf"), 0.22, 0.70),
)
CHUNK_BYTES = 4096
# Low-quality documents are the rarer ones; each counts as much as this many good ones.
LOW_QUALITY_WEIGHT = 4.0
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("ratio", pa.float64()), ("n_chunks", pa.int64()), ("n_bad_chunks", pa.int64()), ("in_band", pa.bool_()),
])
MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, in_band boolean"
)


class Floor(NamedTuple):
    """The least ratio of good texts of ``shortest`` to ``longest`` bytes, as
    ``level + fourth * size ** -0.25 + half * size ** -0.5``.

    It says nothing about other lengths. Longer texts are judged by their chunks.
    """

    shortest: int
    longest: int
    level: float
    fourth: float
    half: float

    def at(self, size: int) -> float:
        if not self.shortest <= size <= self.longest:
            return 0.0
        return self.level + self.fourth * size**-0.25 + self.half * size**-0.5


def in_band(ratio: float, size: int, bands: tuple[Band, ...], floor: Floor | None = None) -> bool:
    """Whether a text of ``size`` bytes may have this compression ratio."""
    band = next(b for b in bands if size < b.below)
    return band.lowest <= ratio <= band.highest and (floor is None or ratio >= floor.at(size))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = reach = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: bytes, compressor, chunk_bytes: int, bands: tuple[Band, ...], floor: Floor | None = None) -> dict:
    """Word, line and compression measures of one text."""
    # bytes.split() and strip() cut at exactly the ASCII white space
    # characters 0x09 to 0x0D and 0x20.
    words = text.split()
    white = len(text) - sum(map(len, words))
    characters = len(text.decode("utf-8", "replace"))
    ratio = len(compressor.compress(text)) / len(text) if text else 0.0
    if len(text) <= chunk_bytes:
        sizes = [(ratio, len(text))] if text else []
    else:
        pieces = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
        sizes = [(len(compressor.compress(p)) / len(p), len(p)) for p in pieces]
    bad = sum(not in_band(r, n, bands, floor) for r, n in sizes)
    return {
        "n_words": len(words),
        "word_chars": characters - white,
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(words),
        "ratio": ratio,
        "n_chunks": len(sizes),
        "n_bad_chunks": bad,
        "in_band": bool(text) and in_band(ratio, len(text), bands, floor) and 2 * bad <= len(sizes),
    }


def measures(text: Column, chunk_bytes: int = CHUNK_BYTES, bands: tuple[Band, ...] = BANDS,
             floor: Floor | None = None) -> Column:
    """A struct column with the measures of each text, given as bytes."""

    @F.arrow_udf(MEASURES_DDL)
    def per_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            rows = [measure(t.as_py(), compressor, chunk_bytes, bands, floor) for t in texts]
            yield pa.array(rows, MEASURES)

    return per_batch(text)


def judge(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bands: tuple[Band, ...] = BANDS,
          floor: Floor | None = None) -> DataFrame:
    """Add a struct column ``quality`` to the documents.

    Its fields are the measures, ``base_failed`` (too short, or mostly repeated
    windows) and ``kept``: the base checks passed, the whole text lies in its
    band and above the floor, and at most half of its chunks do not. A null or empty text has
    no words and is rejected. Repeated rows get equal verdicts. An own column
    named ``quality`` is replaced.
    """
    m = docs.withColumn("quality", measures(text_bytes(), chunk_bytes, bands, floor))
    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > 50 * q.n_words)
    return m.withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", ~failed & q.in_band)
    )


def fit_floor(docs: DataFrame, labels: DataFrame) -> Floor | None:
    """Fit the floor that best parts good from low-quality documents.

    ``labels`` has doc_id and quality (1 good, 0 low); nulls are passed over, and an
    id with several labels is low if any says so. Documents that fail the base
    checks need no floor and are left out. Without labels of both kinds, or if low
    quality does not go with low ratios, there is none.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    size = F.octet_length("text").alias("size")
    ratios = judge(docs.select("doc_id", "text")).where("not quality.base_failed").select(
        "doc_id", size, F.col("quality.ratio").alias("ratio"))
    rows = saved(ratios.join(known, "doc_id").select("label", "size", "ratio"), "labelled_ratios")
    kinds, shortest, longest = rows.agg(F.count_distinct("label"), F.min("size"), F.max("size")).first()
    if kinds < 2:
        return None
    vector = array_to_vector(F.array("ratio", F.pow("size", F.lit(-0.25)), F.pow("size", F.lit(-0.5))))
    weight = F.when(F.col("label") == 0, LOW_QUALITY_WEIGHT).otherwise(1.0)
    model = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", regParam=1e-4).fit(
        rows.select("label", vector.alias("vector"), weight.alias("weight")))
    by_ratio, fourth, half = (float(c) for c in model.coefficients)
    if by_ratio <= 0:
        return None
    return Floor(shortest, longest, -model.intercept / by_ratio, -fourth / by_ratio, -half / by_ratio)


def floor_from_labels(spark: SparkSession, docs: DataFrame, base: str) -> Floor | None:
    """The floor for ``docs`` from the table ``labels``; none if there is no such table."""
    try:
        labels = scan_table(spark, base, "labels")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return fit_floor(docs, labels)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "base_failed", "kept", "ratio", "n_chunks", "n_bad_chunks")
    docs = scan_table(spark, base, "documents").select("doc_id", "text")
    judged = judge(docs, floor=floor_from_labels(spark, docs, base))
    return judged.select("doc_id", *[F.col("quality")[f].alias(f) for f in fields])
