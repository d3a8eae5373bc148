"""Near-duplicate documents by SimHash, compared exactly within a bit distance.

Fingerprints are compared tile by tile with exclusive-or and bit counts. A tile
pair whose population counts differ by more than the radius cannot hold a link
and is skipped. To spread the work, each fingerprint is dealt by its bit quarters:
two fingerprints that differ in at most three bits agree in one of four quarters,
so every link is found in the tiles of some quarter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import block_pairs, group_starts, saved, text_bytes, whole_groups
from wideload.llm.components import connected_components
from wideload.sources.tables import scan_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_ROWS = 16_384
TILE_ROWS = 1024
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: bit by bit, the majority of its shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of texts given as bytes, as a signed 64-bit column."""

    @F.arrow_udf("long")
    def per_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return per_batch(text)


def tile_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all values within ``max_bits`` of each other.

    The values are sorted by population count and cut into tiles. For each tile
    pair, the linked values hang below the least one that they reach in it, so
    a group of near copies gives as many links as it has values, not pairs.
    """
    weights = np.bitwise_count(values)
    order = np.argsort(weights, kind="stable")
    values, weights = values[order], weights[order].astype(np.int64)
    for i in range(0, len(values), TILE_ROWS):
        left = values[i:i + TILE_ROWS]
        last = weights[min(i + TILE_ROWS, len(values)) - 1]
        for j in range(i, len(values), TILE_ROWS):
            if weights[j] - last > max_bits:
                break
            right = values[j:j + TILE_ROWS]
            a, b = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits)
            if len(a) == len(left) and i == j:
                continue
            least_left, least_right = left.copy(), right.copy()
            while True:
                before = least_left.copy(), least_right.copy()
                np.minimum.at(least_right, b, least_left[a])
                np.minimum.at(least_left, a, least_right[b])
                if (before[0] == least_left).all() and (before[1] == least_right).all():
                    break
            for own, least in ((left, least_left), (right, least_right)):
                moved = own != least
                if moved.any():
                    yield own[moved], least[moved]


def link_groups(max_bits: int):
    """A task that compares the fingerprints of each (quarter, block pair)."""
    keys = ["quarter", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, BLOCK_ROWS):
            values = table["fp"].to_numpy().view(np.uint64)
            bounds = np.append(group_starts(table, keys), len(values))
            found = [
                link for k in np.flatnonzero(np.diff(bounds) > 1)
                for link in tile_links(values[bounds[k]:bounds[k + 1]], max_bits)
            ]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def fingerprint_classes(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``node`` and ``root`` for each fingerprint ``fp`` that is linked to
    another one: chains of links of at most ``max_bits`` bits share a root."""
    parts = max_bits + 1
    width = -(-64 // parts)
    bits = F.array(*[
        F.shiftrightunsigned("fp", q * width).bitwiseAND(F.lit((1 << width) - 1)) * parts + q for q in range(parts)
    ])
    dealt = block_pairs(fps.select("fp").distinct().select("fp", F.explode(bits).alias("quarter")), "quarter",
                        BLOCK_ROWS)
    keys = ["quarter", "block_a", "block_b"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link_groups(max_bits), "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, text_hash, fp and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id in reach, the document itself
    included. Texts without words, null ones among them, have fingerprint zero
    and are linked like others. Repeated rows share a component. A null doc_id
    never names a component unless all ids in it are null. ``text_hash`` tells
    apart rows with equal ids. Other columns are ignored.
    """
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             fingerprints(text_bytes(), shingle_words).alias("fp")), "fingerprints")
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    classes = fingerprint_classes(rows, max_bits).withColumnRenamed("node", "fp")
    rooted = firsts.join(classes, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fp = rooted.select("fp", "root").join(names, "root")
    return rows.join(by_fp, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each component the row with the
    smallest doc_id stays (null ids last), with all its columns."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    kept = found.groupBy("root").agg(first).select(
        F.struct(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")).alias("kept_row"))
    keyed = docs.withColumn("kept_row", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")))
    return keyed.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(scan_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
