"""Pack tokenized documents into training sequences of a fixed length.

Packing looks only at lengths, and a piece has one of at most ``capacity``
lengths. So the plan is made from the count of pieces per length, a table whose
size does not depend on the corpus: a list of bin patterns with how often each is
used. Each bin is filled greedily with the longest piece that still fits. Then
its smallest piece is replaced by two unpacked pieces if they fill the widened
gap more tightly. Spark numbers the pieces of each length and looks up their
places in the plan.
"""

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wideload.llm.common import saved, text_bytes
from wideload.sources.tables import scan_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
ROWS_PER_PART = 200_000
# What a worker remembers of words: in all, the longest word, and Python's share of each.
MEMORY_BYTES = 48 << 20
LONGEST_KEPT = 64
ENTRY_BYTES = 170
# Texts are encoded together up to this size.
BYTES_AT_ONCE = 8 << 20
# How the vocabulary marks a token that ends a word.
WORD_END = "</w>"
# Latin, Greek, Cyrillic and Armenian with common punctuation, but without what Python sorts
# or lowers in another way than the tokenizer: spaces, digits of other scripts and the capital sigma.
KNOWN = "".join(
    c for c in map(chr, [*range(0x590), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC])
    if not c.isspace() and (c.isascii() or not c.isnumeric()) and c != "\u03a3"
)
# Other characters, and the start of a special token's name.
OTHER = re.compile(rf"[^{re.escape(KNOWN)}]|<\|")
# Signs and digits in a row, with the letters of a contraction if one apostrophe stands before them.
# Known characters stay below 0x3000 when lowered or composed.
SIGNS = re.compile(
    rf"[^\s{''.join(filter(str.isalpha, map(chr, range(0x3000))))}]+(?:(?<=')(?<![^\w\s]')(?<!_')(?:[stmd]|re|ve|ll))?"
)
PIECES_TYPE = pa.list_(pa.struct([
    ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
]))
PIECES_DDL = "array<struct<piece:int, start:long, length:long, ids_crc32:long>>"


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of words between white space.

    Words are encoded once and remembered, unless they are long; the memory is
    emptied at ``most_bytes``.
    """

    def __init__(self, path: str, most_bytes: int = MEMORY_BYTES):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.most_bytes, self.held_bytes = most_bytes, 0

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KEPT:
            size = len(word) + len(ids) + ENTRY_BYTES
            self.held_bytes += size
            if self.held_bytes > self.most_bytes:
                self.clear()
                self.held_bytes = size
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class TextIds:
    """Token ids, as little-endian 32-bit integers, of many texts at once.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in turn, and each distinct word is encoded once.
    The tokenizer joins the bytes of a word by rank, its last byte marked as the end.
    ``tiktoken`` does the same faster, with a space as the mark, once letters, digits
    and signs stand apart. Words with other characters go to the tokenizer itself.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        self.others = WordIds(path)
        # The vocabulary writes each byte as a visible character.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(map(byte.get, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END): rank
            for token, rank in self.others.tokenizer.get_vocab(with_added_tokens=False).items()
        }
        self.encoding = Encoding(os.path.basename(path), pat_str=r"\S+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them those of each word start and how many they are."""
        lines = b"\n".join(words).decode("utf-8", "replace").split("\n")
        others = [i for i, line in enumerate(lines) if OTHER.search(line)]
        for i in others:
            lines[i] = ""
        text = SIGNS.sub(r" \g<0> ", normalize("NFC", " \n".join([*lines, ""])).lower())
        for digit in "0123456789":
            text = text.replace(digit, f" {digit} ")
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        sizes = np.diff(ends, prepend=-1) - 1
        starts = ends - sizes
        if others:
            more = [np.frombuffer(self.others[words[i]], np.uint32) for i in others]
            sizes[others] = [len(m) for m in more]
            starts[others] = len(ids) + np.cumsum(sizes[others]) - sizes[others]
            ids = np.concatenate([ids, *more])
        return ids, starts, sizes

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, given as bytes."""
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = split.flatten().dictionary_encode()
        ids, starts, sizes = self.of_words(words.dictionary.view(pa.binary()).to_pylist())
        used = words.indices.to_numpy()
        n_ids = sizes[used]
        ends = np.cumsum(n_ids)
        ids = ids[np.repeat(starts[used] - ends + n_ids, n_ids) + np.arange(n_ids.sum())]
        for start, end in pairwise(np.append(0, ends)[split.offsets.to_numpy()].tolist()):
            yield ids[start:end].tobytes()


_LOADED: dict[str, TextIds] = {}


def text_ids(path: str) -> TextIds:
    """One encoder per tokenizer and Python worker, kept from task to task."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[path] = TextIds(path)
    return _LOADED[path]


def byte_slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Cut an array of texts where its bytes pass a multiple of ``most_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most_bytes)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY) -> Column:
    """Tokenize texts, given as bytes, and cut those longer than ``capacity``.

    Each text is followed by the end-of-document id, so an empty text has one
    piece of length 1.
    """
    end = array("I", [END_OF_DOCUMENT]).tobytes()
    step = 4 * capacity

    @F.arrow_udf(PIECES_DDL)
    def per_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_ids(tokenizer_path)
        for texts in batches:
            out = []
            for part in byte_slices(texts, BYTES_AT_ONCE):
                for ids in encoder.of(part):
                    ids += end
                    out.append([
                        {"piece": i, "start": at // 4, "length": len(cut) // 4, "ids_crc32": zlib.crc32(cut)}
                        for i, at in enumerate(range(0, len(ids), step)) for cut in (ids[at:at + step],)
                    ])
            yield pa.array(out, PIECES_TYPE)

    return per_batch(text)


def fullest_pair(left: Counter, room: int, more_than: int) -> tuple[int, int] | None:
    """Two remaining lengths with the greatest sum in (more_than, room]."""
    lengths = sorted(k for k, n in left.items() if n and k < room)
    best, pair = more_than, None
    i, j = 0, len(lengths) - 1
    while i <= j:
        total = lengths[i] + lengths[j]
        if total > room:
            j -= 1
            continue
        if total > best and (i < j or left[lengths[i]] > 1):
            best, pair = total, (lengths[i], lengths[j])
        i += 1
    return pair


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Bin patterns as (times used, lengths in the bin) that place every piece.

    A pattern is repeated for as long as its lengths last: with the same lengths
    at hand, filling the next bin would take the same decisions.
    """
    left = Counter({k: n for k, n in counts.items() if n})
    plan = []
    while left:
        room, bin_ = capacity, []
        for length in sorted(left, reverse=True):
            take = min(left[length], room // length)
            bin_ += [length] * take
            room -= take * length
            if not room:
                break
        for length in bin_:
            left[length] -= 1
        smallest = bin_[-1]
        pair = fullest_pair(left, room + smallest, smallest) if room else None
        if pair:
            left[smallest] += 1
            bin_[-1:] = pair
            left.subtract(pair)
        used = Counter(bin_)
        times = 1 + min(left[k] // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= n * (times - 1)
        left = +left
        plan.append((times, sorted(bin_, reverse=True)))
    return plan


def plan_places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as rows (length, first, last, per_bin, first_sequence, offset).

    Pieces ``first`` to ``last`` of a length, ``per_bin`` to a bin, go side by
    side into consecutive sequences from ``first_sequence``, at ``offset``.
    """
    rows, placed, sequence = [], Counter(), 0
    for times, bin_ in plan:
        offset = 0
        for length, per_bin in Counter(bin_).items():
            first = placed[length]
            placed[length] += times * per_bin
            rows.append((length, first, placed[length] - 1, per_bin, sequence, offset))
            offset += length * per_bin
        sequence += times
    return rows


def numbered(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Number the pieces of each length from 0, in column ``number``.

    A length that many pieces share is numbered in parts: rows are dealt by
    hash, counted per part, and numbered within it from the parts before. The
    number of parts follows ``n_pieces``, so a part stays small at any size.
    """
    n_parts = 16 + n_pieces // ROWS_PER_PART
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_parts)))
    parts = dealt.groupBy("length", "part").count()
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    firsts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_number"))
    order = [c for c in pieces.columns if c != "length"]
    within = F.row_number().over(W.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = dealt.withColumn("within", within)
    return (
        ranked.join(firsts, ["length", "part"])
        .withColumn("number", F.col("first_number") + F.col("within"))
        .drop("part", "within", "first_number")
    )


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Only documents longer than a sequence are cut. Null
    and empty texts take one token, the end-of-document id. Repeated rows and
    rows with a null or repeated id are packed one by one. Other columns are
    ignored. No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = saved(
        docs.select("doc_id", F.inline(token_pieces(text_bytes(), tokenizer_path, capacity))), "pieces"
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan_places(plan_bins(counts, capacity)),
        "length long, first long, last long, per_bin long, first_sequence long, first_offset long",
    )
    # A length's places as one sorted array: the plan is bounded by the number of lengths.
    by_length = places.groupBy("length").agg(F.array_sort(F.collect_list(
        F.struct("first", "last", "per_bin", "first_sequence", "first_offset"))).alias("places"))
    found = numbered(pieces, sum(counts.values())).join(F.broadcast(by_length), "length").withColumn(
        "place", F.filter("places", lambda p: F.col("number").between(p["first"], p["last"]))[0]
    )
    nth = F.col("number") - F.col("place.first")
    return found.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("place.first_sequence") + F.floor(nth / F.col("place.per_bin"))).alias("sequence_id"),
        (F.col("place.first_offset") + nth % F.col("place.per_bin") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(scan_table(spark, base, "documents"), path)
