"""Compress vectors to short codes: one codebook entry for each part of a vector.

Vectors are scaled to integers and cut into equal parts, and each part position has
a codebook of its own. The nearest entry is found by Orchard's search. It keeps, for
every entry, the list of all entries sorted by their distance from it. A search walks
the list of the best entry so far, jumps to the list of an entry that is nearer, and
stops where the list passes twice the current distance: by the triangle inequality
nothing beyond can be nearer. All arithmetic is on integers, so results do not depend
on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import join_split, saved
from wideload.sources.tables import scan_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components are held within this size, so that sums of squares fit 64 bits.
LARGEST = 1 << 24


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the index of its nearest entry, the lowest among equals, and the
    squared distance. All points search side by side, one list step at a time."""
    gaps = np.square(entries[:, None] - entries[None]).sum(axis=2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, neighbours, axis=1)
    best = np.zeros(len(points), np.int64)
    distance = np.square(points - entries[0]).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    step = np.zeros(len(points), np.int64)
    searching = np.arange(len(points))
    while True:
        searching = searching[step[searching] < len(entries)]
        at, place = best[searching], step[searching]
        within = gaps[at, place] <= 4 * distance[searching]
        searching, at, place = searching[within], at[within], place[within]
        if not len(searching):
            return best, distance
        entry = neighbours[at, place]
        step[searching] += 1
        new = ~seen[searching, entry]
        who, entry = searching[new], entry[new]
        seen[who, entry] = True
        found = np.square(points[who] - entries[entry]).sum(axis=1)
        nearer = (found < distance[who]) | ((found == distance[who]) & (entry < best[who]))
        who = who[nearer]
        best[who], distance[who], step[who] = entry[nearer], found[nearer], 0


def scaled(vectors: pa.ChunkedArray | pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors of equal length as integers, with the axes (vector, part, place)."""
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), parts, -1)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def part_sums(codebooks: list[np.ndarray], scale: int):
    """A task that adds up the vector parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(entries) for entries in codebooks]
        counts = [np.zeros(len(entries), np.int64) for entries in codebooks]
        for batch in batches:
            points = scaled(batch["vector"], len(codebooks), scale)
            for part, entries in enumerate(codebooks):
                chosen, _ = nearest_entries(points[:, part], entries)
                np.add.at(sums[part], chosen, points[:, part])
                counts[part] += np.bincount(chosen, minlength=len(entries))
        part, entry, place = np.indices(np.shape(sums)).reshape(3, -1)
        n = np.repeat(np.ravel(counts), np.shape(sums)[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, place, np.ravel(sums), n)], ["part", "entry", "place", "total", "n"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> list[np.ndarray]:
    """One codebook per part position, from the column ``vector`` of all rows.

    The entries start as the parts of the vectors with the smallest ids. Each round
    moves every entry to the mean of the parts nearest to it, rounded down; an entry
    that no part chooses stays. Only the codebooks and sums of their size come here.
    """
    first = vectors.orderBy("id", "vector").limit(entries).toArrow()
    start = scaled(first["vector"].combine_chunks(), parts, scale)
    codebooks = [np.ascontiguousarray(start[:, part]) for part in range(parts)]
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(
            part_sums(codebooks, scale), "part long, entry long, place long, total long, n long")
        whole = sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0").collect()
        for part, entry, place, total, n in whole:
            codebooks[part][entry, place] = total // n
    return codebooks


def coded(codebooks: list[np.ndarray], scale: int):
    """A task that adds ``code`` and ``error`` to the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(batch["vector"], len(codebooks), scale)
            found = [nearest_entries(points[:, part], entries) for part, entries in enumerate(codebooks)]
            digits = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["group"], pa.array([row.tobytes().hex() for row in digits]), pa.array(error)],
                ["id", "group", "code", "error"])

    return run


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal text."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
             group_column: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors, and the codebooks to read them with.

    The codes have the columns id, group, code (two hex digits for each part) and
    error, the squared distance between a scaled vector and what its code stands for.
    Vectors that are null or hold a null or non-finite component are left out, as are
    those whose length differs from that of the vector with the smallest id. Repeated
    rows and rows with a null or repeated id are coded one by one. Components beyond
    2**24 after scaling count as 2**24. Other columns are ignored. With no vectors
    there are no rows and no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    kept = vectors.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"),
                          F.col(vector_column).alias("vector")).where(finite("vector"))
    first = kept.orderBy("id", "vector").select(F.size("vector")).first()
    if first is None:
        return kept.select("id", "group", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    if not first[0] or first[0] % parts:
        raise ValueError(f"vectors of length {first[0]} cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == first[0])
    codebooks = fit_codebooks(kept, parts, entries, rounds, scale)
    types = {name: kept.schema[name].dataType.simpleString() for name in ("id", "group")}
    return kept.mapInArrow(
        coded(codebooks, scale), f"id {types['id']}, group {types['group']}, code string, error long"), codebooks


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error of each and of its label."""
    codes, codebooks = compress(scan_table(spark, base, "embeddings"))
    codes = saved(codes.select("id", F.struct("group").alias("group"), "code", "error"), "codes")
    errors = saved(codes.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "errors")
    return join_split(codes, errors, "group", "n").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
