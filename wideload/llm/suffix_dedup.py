"""Remove passages that occur elsewhere in a corpus, byte by byte and exactly.

A byte goes if it lies in a string of ``length`` bytes that also starts at another
place. Two steps find these strings.

1. Every window of ``length`` bytes picks an anchor: the short gram inside it with
   the least hash. Equal windows pick equal grams at equal offsets, so only places
   around a gram that occurs again need a comparison.
2. The places around such grams are lined up at the gram, and their common
   suffix order is built column by column, from the last to the first. In each
   round every place adds one symbol. The round updates the order of the suffixes
   that start in this column, whose symbols are one column of the collection's
   Burrows-Wheeler transform, and the prefix length that neighbours share.
   Neighbours that share ``length`` bytes are repeats.

Places are lined up, so the suffixes of one column never mix with those of others,
and a round costs time in proportion to the number of places alone.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wideload.llm.common import (
    block_pairs,
    filter_before_joins,
    group_starts,
    join_split,
    row_key,
    saved,
    text_bytes,
    whole_groups,
)
from wideload.sources.tables import scan_table

LENGTH = 400
GRAM = 48
SEGMENT = 1 << 20
BLOCK_ROWS = 8192
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
ANCHORS_TYPE = pa.list_(pa.struct([
    ("at", pa.int64()), ("gram", pa.int64()), ("around", pa.int64()), ("first", pa.int64()), ("end", pa.int64()),
]))
ANCHORS_DDL = "array<struct<at:long, gram:long, around:long, first:long, end:long>>"
OUTSIDE = 256


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Picks the anchors of texts; holds the tables that all texts share."""

    def __init__(self, length: int, gram: int, segment: int = SEGMENT):
        self.length, self.gram, self.span, self.segment = length, gram, length - gram + 1, segment
        self.up = powers(BASE, segment + length)
        self.down = powers(pow(BASE, -1, 1 << 64), segment + length)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of the gram at each place, by differences of running sums."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        h = (sums[self.gram:] - sums[:-self.gram]) * self.down[:len(data) - self.gram + 1]
        h ^= h >> np.uint64(32)
        h *= MIX
        h ^= h >> np.uint64(32)
        return h * MIX

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least value in each run of ``span`` values."""
        n, span = len(values), self.span
        padded = np.full(-(-n // span) * span, np.iinfo(np.uint64).max)
        padded[:n] = values
        rows = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(back[:n - span + 1], ahead[span - 1:n])

    def of(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(place, gram hash) of every anchor. Long texts are read in segments."""
        last = -1
        low = np.uint64((1 << 21) - 1)
        for start in range(0, max(0, len(text) - self.length + 1), self.segment):
            data = np.frombuffer(text, np.uint8, min(self.segment + self.length - 1, len(text) - start), start)
            h = self.hashes(data)
            # The low bits hold the place, so that equal grams tie to the first.
            picked = (self.least((h & ~low) | np.arange(len(h), dtype=np.uint64)) & low).astype(np.int64)
            picked = picked[np.append(True, picked[1:] != picked[:-1])]
            for i in picked[picked + start > last].tolist():
                last = start + i
                yield last, int(h[i].view(np.int64))


def around(text: bytes, at: int, length: int, gram: int) -> tuple[int, int]:
    """The part of a text in which windows that contain the gram at ``at`` lie."""
    return max(0, at - (length - gram)), min(len(text), at + length)


def anchors(text: Column, length: int, gram: int) -> Column:
    """The anchors of texts given as bytes: place, gram hash, and the hash and range
    of the part of the text around it."""

    @F.arrow_udf(ANCHORS_DDL)
    def per_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        picker = Anchors(length, gram)
        for texts in batches:
            out = []
            for t in texts:
                data = t.as_py()
                found = []
                for at, h in picker.of(data):
                    a, b = around(data, at, length, gram)
                    part = xxhash.xxh3_64_intdigest(data[a:b], at - a) - (1 << 63)
                    found.append({"at": at, "gram": h, "around": part, "first": a, "end": b})
                out.append(found)
            yield pa.array(out, ANCHORS_TYPE)

    return per_batch(text)


def least_between(shared: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """min(shared[first..last]) for each pair, from minima over powers of two."""
    levels = [shared]
    width = int((last - first).max(initial=0)) + 1
    for k in range(width.bit_length() - 1):
        low = levels[-1].copy()
        np.minimum(low[:-(1 << k)], low[1 << k:], out=low[:-(1 << k)])
        levels.append(low)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For lined-up strings, one column of ``symbols`` each, where a window starts
    that another string has in the same place.

    ``symbols`` has a row per column of the line-up; OUTSIDE marks places beyond
    a text's ends, which match nothing. Returns booleans of the same shape.
    """
    n_columns, n = symbols.shape
    found = np.zeros((n_columns, n), bool)
    order = np.arange(n)
    # shared[i]: the prefix length that the suffixes at i - 1 and i have in common.
    shared = np.zeros(n, np.int32)
    for column in range(n_columns - 1, -1, -1):
        transform = symbols[column][order]
        moved = np.argsort(transform, kind="stable")
        sorted_symbols = transform[moved]
        same = np.zeros(n, bool)
        same[1:] = (sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] != OUTSIDE)
        at = np.flatnonzero(same)
        grown = np.zeros(n, np.int32)
        if len(at):
            grown[at] = 1 + least_between(shared, moved[at - 1] + 1, moved[at])
        order, shared = order[moved], grown
        repeats = np.flatnonzero(shared >= length)
        found[column, order[repeats]] = True
        found[column, order[repeats - 1]] = True
    return found


def layers(table: pa.Table, keys: list[str]) -> Iterator[pa.Table]:
    """Split a sorted table so that no part has two groups of the same gram.

    A frequent gram has its places in several groups, and a place must not be
    compared with itself. Mostly there is one part.
    """
    rows = np.arange(table.num_rows)
    groups, grams = group_starts(table, keys), group_starts(table, ["gram"])
    first = grams[np.searchsorted(grams, rows, "right") - 1]
    layer = np.searchsorted(groups, rows, "right") - np.searchsorted(groups, first, "right")
    for i in range(layer.max() + 1):
        yield table.filter(pa.array(layer == i))


def compare_places(length: int, gram: int):
    """A task that compares the places of each gram and emits repeated ranges."""
    keys = ["gram", "block_a", "block_b"]
    left = length - gram

    def compared(table: pa.Table) -> pa.RecordBatch:
        offsets = table["offset"].to_numpy()
        symbols = np.full((table.num_rows, left + length), OUTSIDE, np.uint16)
        for row, part, offset in zip(symbols, table["part"], offsets):
            text = np.frombuffer(part.as_py(), np.uint8)
            row[left - offset:left - offset + len(text)] = text
        found = repeated_starts(np.ascontiguousarray(symbols.T), length).T
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        which, first = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1 + length
        shift = table["at"].to_numpy()[which] - left
        rows = table["row"].combine_chunks().take(pa.array(which))
        return pa.RecordBatch.from_arrays([rows, pa.array(first + shift), pa.array(end + shift)],
                                          ["row", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, BLOCK_ROWS):
            yield from map(compared, layers(table, keys))

    return run


def merged(ranges: DataFrame) -> DataFrame:
    """Join the ranges of each row that overlap or touch: row and ranges, sorted."""
    in_order = W.partitionBy("row").orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    apart = ranges.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    runs = apart.withColumn("run", F.sum("new").over(in_order)).groupBy("row", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("ranges"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Columns row and ranges: what to remove from the documents, for those that
    hold any repeated string of ``length`` bytes."""
    keyed = docs.select(row_key().alias("row"), text_bytes().alias("bytes"))
    found = saved(keyed.select("row", F.inline(anchors(F.col("bytes"), length, gram))), "anchors")
    again = saved(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "grams")
    places = saved(join_split(found, again, "gram", "n"), "places")
    # Places with equal surroundings are repeats of each other as a whole. From here
    # on one of them stands for all.
    kinds = saved(places.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "at", "first", "end")).alias("one")), "surroundings")
    copied = places.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    several = kinds.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    unlike = block_pairs(kinds.select("gram", "one.*").join(several, "gram", "left_semi"), "gram", BLOCK_ROWS)
    by_row = saved(unlike.groupBy("row").agg(
        F.collect_list(F.struct("gram", "block_a", "block_b", "at", "first", "end")).alias("places"),
        F.count("*").alias("n")), "unlike-places")
    keys = ["gram", "block_a", "block_b"]
    size = (F.col("end") - F.col("first")).cast("int")
    parts = keyed.join(by_row.where("n > 0"), "row").select("row", "bytes", F.inline("places")).select(
        "row", *keys, "at", (F.col("at") - F.col("first")).alias("offset"),
        F.substring("bytes", (F.col("first") + 1).cast("int"), size).alias("part"))
    compared = parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare_places(length, gram), f"row {parts.schema['row'].dataType.simpleString()}, first long, end long")
    return merged(copied.select("row", "first", "end").unionByName(compared))


def without_ranges(text: Column, ranges: Column) -> Column:
    """The bytes of ``text`` outside the sorted, disjoint ranges."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").cast("binary").alias("kept"))

    def cut(s: Column, r: Column) -> Column:
        part = F.substring(text, (s["at"] + 1).cast("int"), (r["first"] - s["at"]).cast("int"))
        return F.struct(r["end"].alias("at"), F.concat(s["kept"], part).alias("kept"))

    rest = F.length(text)
    return F.aggregate(ranges, start, cut, lambda s: F.concat(
        s["kept"], F.substring(text, (s["at"] + 1).cast("int"), rest)))


def cut_documents(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The documents that hold repeats: row (see ``row_key``), removed_ranges and
    kept_bytes. Equal documents give one row."""
    filter_before_joins(docs.sparkSession)
    ranges = saved(repeated_ranges(docs, length, gram).withColumn("n", F.size("ranges")), "ranges")
    cut = docs.select(row_key().alias("row"), text_bytes().alias("bytes")).join(ranges.where("n > 0"), "row")
    return cut.select("row", F.col("ranges").alias("removed_ranges"),
                      without_ranges(F.col("bytes"), F.col("ranges")).alias("kept_bytes")).distinct()


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Cut every repeated string of ``length`` or more bytes out of the documents.

    Strings are judged on the input, and all occurrences go. Adds the columns
    ``removed_ranges`` (sorted, disjoint, as byte places first to end) and
    ``kept_bytes`` (the rest of the UTF-8 text; a cut can fall inside a
    character). A null text is empty, and texts shorter than ``length`` stay
    whole. Repeated rows remove each other. Own columns of these names are
    replaced.
    """
    cut = cut_documents(docs, length, gram)
    none = F.array().cast("array<struct<first:bigint,end:bigint>>")
    return (
        docs.drop("removed_ranges", "kept_bytes").withColumn("row", row_key()).join(cut, "row", "left")
        .withColumn("removed_ranges", F.coalesce("removed_ranges", none))
        .withColumn("kept_bytes", F.coalesce("kept_bytes", text_bytes())).drop("row")
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without repeated strings of 400 bytes, as sizes
    and a hash. Only documents with repeats move their text between machines."""
    docs = scan_table(spark, base, "documents").select("doc_id", "text")
    removed = F.aggregate("removed_ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    cut = cut_documents(docs).select(
        "row", removed.alias("n_removed"), F.size("removed_ranges").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"))
    whole = docs.select("doc_id", row_key().alias("row"), F.length(text_bytes()).cast("long").alias("n_bytes"),
                        F.sha2(text_bytes(), 256).alias("whole_sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
