"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Two steps find all links between the shingle sets of a corpus.

1. Candidates. All shingles stand in one order: a fixed share of them, chosen by hash,
   comes first, the rarest of these at the front. A set can miss few shingles of a
   similar one. So the first shingles of two similar sets have one in common. For most
   texts these occur nowhere else, which ends the matter. Sets that reach each other
   through shared ones form a neighbourhood, and no link leaves it.
2. Comparison. A task partitions the sets of a neighbourhood into groups of similar
   sets and keeps the union of each group's shingles as a matrix of shingles and groups.
   The overlap of a set with a union bounds its overlap with every member. So only the
   groups that reach the bound are opened, and their members compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import filter_before_joins, group_starts, join_split, row_key, saved, text_bytes, whole_groups
from wideload.llm.components import connected_components
from wideload.sources.tables import scan_table

SHINGLE_WORDS = 5
PERCENT = 80
# Sets are compared in blocks of about so many shingles.
BLOCK_SHINGLES = 4_000_000
BLOCK_ROWS = 4096
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Shingles with a lower hash are counted over all sets, three tenths of them.
COUNTED = np.uint64((3 << 32) // 10 << 32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * ODD[0]
    h = (h ^ (h >> np.uint64(29))) * ODD[1]
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes, words: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted. A text with fewer words has one."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    joined = np.full(len(found) - length + 1, length, np.uint64)
    for k in range(length):
        joined = mixed(joined + hashes[k:k + len(joined)])
    return np.unique(joined)


def places(size: int, percent: int) -> int:
    """How many of its first shingles a set needs to meet every similar set: one more
    than a similar set can lack."""
    return size * (100 - percent) // 100 + 1


def sketched(words: int, percent: int):
    """A task that gives each text the hash and size of its shingle set and the shingles
    that can be among the first: those below ``COUNTED``, or more if these are too few.

    Of equal sets in a batch, one gives its shingles. So copies cost little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, counted, ids = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.uint64)
            known, first = set(), []
            for i, text in enumerate(batch["bytes"]):
                own = shingles(text.as_py(), words)
                key = xxhash.xxh3_64_intdigest(own.tobytes())
                sizes[i], counted[i], ids[i] = len(own), np.searchsorted(own, COUNTED), key
                enough = 0 if key in known or not len(own) else max(counted[i], places(len(own), percent))
                first.append(own[:enough])
                known.add(key)
            ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
            every = np.concatenate([np.empty(0, np.uint64), *first]).view(np.int64)
            unfilled = np.array([places(size, percent) for size in sizes.tolist()]) - counted
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sizes), pa.array(unfilled), pa.array(ids.view(np.int64)),
                 pa.ListArray.from_arrays(ends, pa.array(every))],
                ["row", "n_shingles", "unfilled", "set", "first"])

    return run


class TokenGroups:
    """Sets of one task, partitioned into groups of similar ones."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        n = len(sets)
        owners = np.repeat(np.arange(n), self.sizes)
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)
        # Which sets have a shingle, for all shingles in a row.
        self.holders = owners[np.argsort(self.codes, kind="stable")]
        self.holder_ends = np.cumsum(np.bincount(self.codes, minlength=len(values)))
        self.group = np.full(n, -1)
        self.links: list[tuple[int, int]] = []
        n_groups = 0
        for i in range(n):
            if self.group[i] < 0:
                near = self.similar(i, np.bincount(self.rows(self.holders, self.holder_ends, i), minlength=n))
                near = near[self.group[near] < 0]
                self.group[near] = n_groups
                self.links += [(i, j) for j in near.tolist() if j != i]
                n_groups += 1
        self.members = np.split(np.argsort(self.group, kind="stable"), np.cumsum(np.bincount(self.group))[:-1])
        # The union of each group's shingles, kept as the groups of every shingle.
        cells = np.unique(self.codes * n_groups + self.group[owners])
        self.union = cells % n_groups
        self.union_ends = np.cumsum(np.bincount(cells // n_groups, minlength=len(values)))
        self.joined = list(range(n_groups))

    def own(self, i: int) -> np.ndarray:
        return self.codes[self.ends[i] - self.sizes[i]:self.ends[i]]

    def rows(self, values: np.ndarray, ends: np.ndarray, i: int) -> np.ndarray:
        """The entries of ``values`` that belong to the shingles of set ``i``."""
        codes = self.own(i)
        last = ends[codes]
        sizes = last - np.where(codes > 0, ends[codes - 1], 0)
        return values[np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())]

    def similar(self, i: int, overlap: np.ndarray, others: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Which sets, of those that ``overlap`` counts, are similar to set ``i``."""
        union = self.sizes[i] + self.sizes[others] - overlap
        return np.flatnonzero(100 * overlap >= self.percent * union)

    def root(self, group: int) -> int:
        while self.joined[group] != group:
            self.joined[group] = group = self.joined[self.joined[group]]
        return group

    def open(self, i: int, group: int) -> None:
        """Compare set ``i`` with the members of a group and keep the first link."""
        members = self.members[group]
        self.marked[self.own(i)] = True
        overlap = np.array([np.count_nonzero(self.marked[self.own(m)]) for m in members])
        self.marked[self.own(i)] = False
        found = self.similar(i, overlap, members)
        if len(found):
            self.links.append((i, int(members[found[0]])))
            self.joined[self.root(group)] = self.root(self.group[i])

    def link(self) -> list[tuple[int, int]]:
        """Links that join all sets which similar ones connect."""
        for i in range(len(self.sizes) if len(self.joined) > 1 else 0):
            bound = np.bincount(self.rows(self.union, self.union_ends, i), minlength=len(self.joined))
            for group in np.flatnonzero(100 * bound >= self.percent * self.sizes[i]).tolist():
                if self.root(group) != self.root(self.group[i]):
                    self.open(i, group)
        return self.links


def compared(words: int, percent: int):
    """A task that links the similar sets of each block."""
    keys = ["root", "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, BLOCK_ROWS):
            ids = table["set"].to_numpy()
            held, start = [], 0
            for begin, end in pairwise([*group_starts(table, keys).tolist(), table.num_rows]):
                held += [shingles(text.as_py(), words) for text in table["bytes"][begin:end]]
                # Blocks without a common shingle do not disturb each other.
                if sum(map(len, held)) < BLOCK_SHINGLES and end < table.num_rows:
                    continue
                links = np.array(TokenGroups(held, percent).link(), np.int64).reshape(-1, 2) + start
                yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, k]]) for k in (0, 1)], ["a", "b"])
                held, start = [], end

    return run


def first_shared(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Columns set and shingle: the first shingles of each set that other sets have too."""
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("set").alias("least"), F.max("set").alias("most")).where("least < most")
    shared = saved(counts.select("shingle", "n", F.col("n").alias("rank")), "shared")
    is_counted = F.shiftrightunsigned("shingle", 32) < int(COUNTED >> np.uint64(32))
    own = join_split(postings, shared, "shingle", "n").groupBy("set").agg(
        F.collect_set(F.when(is_counted, F.struct("rank", "shingle"))).alias("counted"),
        F.collect_set(F.when(~is_counted, F.col("shingle"))).alias("others"))
    # Of the counted shingles, those of no other set come first and take their places.
    room = F.greatest(F.col("unfilled") + F.size("counted"), F.lit(0)).cast("int")
    first = F.slice(F.array_sort("counted"), F.lit(1), room)["shingle"]
    return own.join(sets, "set").select("set", F.explode(F.concat(first, "others")).alias("shingle"))


def neighbourhoods(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Columns set and root: sets that first shingles connect have the same root."""
    first = saved(first_shared(sketches.select(F.explode("first").alias("shingle"), "set"), sets), "first")
    least = saved(first.groupBy("shingle").agg(F.min("set").alias("near"), F.count("*").alias("n")), "least")
    links = join_split(first, least, "shingle", "n").where("near <> set").select("set", "near").distinct()
    return connected_components(links).withColumnRenamed("node", "set")


def in_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Deal the sets of each root into blocks so that any two meet in one of them."""
    sizes = saved(sets.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"), F.count("*").alias("n")), "sizes")
    own = F.pmod(F.xxhash64("set"), F.col("n_blocks")).cast("int")
    dealt = join_split(sets, sizes, "root", "n").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return dealt.select("root", "set", "row", "n_blocks", F.least("own", "other").alias("block_a"),
                        F.greatest("own", "other").alias("block_b"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles and component_id.

    A document's set holds its distinct shingles of ``words`` words, in lower case; a
    text with fewer words is one shingle. Two documents are linked if the intersection
    of their sets has at least ``percent`` percent of the union's size, and
    ``component_id`` is the smallest doc_id that links reach, the document itself
    included. Null texts and texts without words have empty sets and no links. Repeated
    rows share a component. A null doc_id names a component only if all ids in it are
    null. ``text_hash`` tells apart rows with equal ids. Other columns are ignored.
    Shingles and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    filter_before_joins(spark)
    keyed = docs.select(row_key().alias("row"), text_bytes().alias("bytes"))
    row_type = keyed.schema["row"].dataType.simpleString()
    sketches = saved(keyed.mapInArrow(
        sketched(words, percent),
        f"row {row_type}, n_shingles long, unfilled long, set long, first array<long>"), "sketches")
    full = sketches.where("n_shingles > 0")
    sets = saved(full.groupBy("set").agg(
        F.min("row").alias("row"), F.min("row.id").alias("first_id"), F.max("n_shingles").alias("n_shingles"),
        F.max("unfilled").alias("unfilled"), F.count("*").alias("n_rows")), "sets")
    near = saved(sets.join(neighbourhoods(full, sets), "set"), "neighbours")
    dealt = saved(in_blocks(near, block_shingles), "blocks")
    keys = ["root", "block_a", "block_b"]
    # The condition holds for all, but only a filtered side filters the texts before they move.
    links = keyed.join(dealt.where("n_blocks > 0"), "row").select(*keys, "set", "bytes").repartition(*keys).sortWithinPartitions(*keys)
    classes = connected_components(links.mapInArrow(compared(words, percent), "a long, b long"))
    rooted = saved(sets.join(classes.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first_id", "n_rows", F.coalesce("root", "set").alias("root")), "classes")
    names = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n")), "names")
    named = saved(join_split(rooted, names, "root", "n").select("set", "component_id", "n_rows"), "named")
    own = ["row.id", "row.hash", "n_shingles"]
    return join_split(full, named, "set", "n_rows").select(*own, "component_id").union(
        sketches.where("n_shingles = 0").select(*own, "row.id")).toDF(
        "doc_id", "text_hash", "n_shingles", "component_id")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """The shingle count and the component of similar documents of every document."""
    return similar_documents(scan_table(spark, base, "documents")).select("doc_id", "n_shingles", "component_id")
