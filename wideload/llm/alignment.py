"""Align the tokens of two tokenizers over the same texts.

Both tokenizers encode whole texts. The bytes at which a token of either ends cut a
text into stretches, each of which lies in one token of both: these two are linked.
Where a token of both ends, a group of tokens that stand for the same bytes closes.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wideload.llm.common import join_split, saved, text_bytes
from wideload.sources.tables import scan_table

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: the first id times this, plus the second.
SECOND = 1 << 20
TEXTS_AT_ONCE = 256
# The groups of a long text are written out in windows of so many.
MOST_WINDOWS = 400_000


class Vocabulary:
    """The bytes of each token id, as one long array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, joined."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)]


class ByteTokenizer:
    """Encodes a space and the text; special tokens' names are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = Vocabulary(sorted(ranks, key=ranks.get))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceTokenizer:
    """Encodes the text, in front of which the model puts a space itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.vocabulary = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encoders = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.first, self.second = (e.vocabulary for e in self.encoders)
        # Each id as text, filled up with spaces, and a place for the sign behind it.
        most = max(len(self.first.sizes), len(self.second.sizes))
        width = len(str(most))
        written = "".join(f"{i:>{width}}," for i in range(most)).encode()
        self.written = np.frombuffer(written, np.uint8).reshape(most, width + 1)

    def tokens(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text by both tokenizers; none where these do not spell a
        space and the text.

        Byte-level tokens always spell what was encoded. So only the pieces are compared
        with the text, which also finds texts that are not valid UTF-8.
        """
        none = np.empty(0, np.int32)
        plain = [t.decode("utf-8", "replace") for t in texts]
        for text, a, b in zip(texts, *(encode(plain) for encode in self.encoders)):
            yield (a, b) if text and self.second.spell(b).tobytes() == b" " + text else (none, none)

    def write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups as text, given how many ids of each run lie before the end of each group."""
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        # The ids in the order of the text: a group's first kind, then its second.
        ids = np.empty(len(a) + len(b), np.int32)
        ids[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = b
        ends = a_cuts + b_cuts
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[ends - b_sizes - 1] = ord("|")
        signs[ends - 1] = ord(";")
        parts = []
        for start, end in pairwise([0, *ends[MOST_WINDOWS - 1:-1:MOST_WINDOWS].tolist(), len(ids)]):
            shown = self.written[ids[start:end]]
            shown[:, -1] = signs[start:end]
            parts.append(shown[shown != ord(" ")].tobytes())
        return b"".join(parts)[:-1].decode()

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, groups as text, distinct linked pairs and how often each occurs."""
        if not len(a):
            return 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        ends_a, ends_b = np.zeros((2, a_ends[-1] + 1), bool)
        ends_a[a_ends], ends_b[b_ends] = True, True
        cuts = np.flatnonzero(ends_a | ends_b)
        ends_a, ends_b = ends_a[cuts], ends_b[cuts]
        # How many tokens of each run have ended at a cut; the stretch before it lies in the next.
        a_done, b_done = np.cumsum(ends_a), np.cumsum(ends_b)
        links = a[a_done - ends_a].astype(np.int64) * SECOND + b[b_done - ends_b]
        pairs, times = np.unique(links, return_counts=True)
        shared = ends_a & ends_b
        return int(shared.sum()), self.write(a, b, a_done[shared], b_done[shared]), pairs, times

    def columns(self, texts: list[bytes]) -> list[pa.Array]:
        """Arrow columns n_a, n_b, n_groups, groups and links."""
        a, b = zip(*self.tokens(texts))
        n_groups, groups, pairs, times = zip(*map(self.align, a, b))
        links = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))], ["pair", "times"])
        starts = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
        return [*(pa.array(n, pa.int64()) for n in (list(map(len, a)), list(map(len, b)), n_groups)), pa.array(groups),
                pa.ListArray.from_arrays(starts, links)]


_LOADED: dict[tuple[str, str], Aligner] = {}


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every text: doc_id, n_a, n_b, n_groups, groups and links.

    ``groups`` lists, in order and joined by ``;``, the ids of the first tokenizer and,
    behind a ``|``, those of the second that stand for the same bytes. ``links`` holds
    every distinct linked pair (the first id times 2**20 plus the second) with how often
    it occurs in the text. Null and empty texts, and those that a tokenizer does not
    spell as they are, have no tokens: zeros and empty values. Repeated rows are aligned
    one by one. Other columns are ignored.
    """
    names = ["n_a", "n_b", "n_groups", "groups", "links"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = byte_path, piece_path
        if paths not in _LOADED:
            _LOADED[paths] = Aligner(*paths)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = _LOADED[paths].columns(part["bytes"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *names])

    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
             "links array<struct<pair: long, times: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether that is the most among
    the pairs of its first id: pair, n_docs and best."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    first = F.floor(F.col("pair") / SECOND)
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(W.partitionBy(first)))


def document_alignments(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer align in each document,
    and how well its links agree with those of the corpus."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_documents(scan_table(spark, base, "documents"), os.path.join(folder, BYTE_TOKENIZER),
                            os.path.join(folder, PIECE_TOKENIZER))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = saved(found.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"),
                                 F.monotonically_increasing_id().alias("row")), "aligned")
    counts = saved(pair_counts(aligned).withColumn("n_rows", F.col("n_docs")), "pair-counts")
    links = aligned.select("row", F.inline("links"))
    sums = join_split(links, counts, "pair", "n_rows").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")
