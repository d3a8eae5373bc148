"""Find credentials in texts: known forms, and random-looking strings.

Known forms are assignments to names such as ``password``, access key ids, and
long hexadecimal numbers. Other candidates are long strings without spaces. A
window slides over each candidate, and the Shannon entropy of its characters is
kept up to date from the counts of the one character that leaves and the one that
enters. A candidate whose window reaches the limit of its character class is a
secret, unless it matches the allow-list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.spans import labelled, outside, replaced, with_matches
from wideload.sources.tables import scan_table

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
)
ASSIGNMENT_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
HEX_NUMBER = r"[0-9a-f]{32,}+"
WINDOW = 24
SHORT_WINDOW = 16
PIECE = 64
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORT_WINDOW},}}+"
# Least entropy, in bits per character, of a window of random characters. Of 24
# random characters, 99% reach 3.0 for hexadecimal digits and 3.5 for digits with
# letters of one case (also base32); most reach 4.0 for both cases, below which
# words run together stay. Of 16, 99% reach 2.6, 3.0 and 3.3.
HEX_LIMIT, SHORT_HEX_LIMIT = 3.0, 2.6
ONE_CASE_LIMIT, SHORT_ONE_CASE_LIMIT = 3.5, 3.0
MIXED_LIMIT, SHORT_MIXED_LIMIT = 4.0, 3.3
HEX = r"^(?:[0-9a-f]+|[0-9A-F]+)$"
ONE_CASE = r"^(?:[a-z0-9]+|[A-Z0-9]+=*)$"
# Words with numbers reach the lower limits too. Random strings differ from them by
# letters between digits, or by many consonants in a row.
UNLIKE_WORDS = r"[0-9][A-Za-z]+[0-9]|(?i:[bcdfghjklmnpqrstvwxz]{5})"
# Strings that look random but are no secrets: words run together (no digit, or a
# single number at the end), unique ids, paths, checksums of packages, times,
# vehicle ids, bank accounts, and placeholders.
ALLOWED = (
    r"^[A-Za-z_/=+-]*[0-9]{0,4}$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^/?(?:[a-z0-9_-]{1,16}/){2,}[a-z0-9_-]*$",
    r"^sha(?:256|384|512)-",
    r"^[0-9]{8}T[0-9]{6,9}Z?$",
    r"^[A-HJ-NPR-Z0-9]{13}[0-9]{4}$",
    r"^[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}$",
    r"(?i)example|placeholder|dummy|x{6}",
)


def highest_entropy(characters: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy of the windows of ``window`` characters, which are
    given as an array column or lambda variable.

    The state holds the sum of c * log2(c) over the counts c in the window. Only
    the terms of the leaving and the entering character change with a step.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def count(within: Column, character: Column) -> Column:
        return F.size(F.filter(within, lambda c: c == character))

    def slide(s: Column, i: Column) -> Column:
        entering = F.get(characters, i - 1)
        full = i > window
        leaving = F.get(characters, i - window - 1)
        staying = F.slice(characters, F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window)) - 1)
        left, joined = count(staying, leaving), count(staying, entering)
        terms = (s["terms"] + term(joined + 1) - term(joined)
                 - F.when(full, term(left + 1) - term(left)).otherwise(F.lit(0.0)))
        entropy = F.log2(F.lit(float(window))) - terms / window
        return F.struct(terms.alias("terms"), F.greatest(
            s["best"], F.when(i >= window, entropy).otherwise(F.lit(0.0))).alias("best"))

    start = F.struct(F.lit(0.0).alias("terms"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, slide, lambda s: s["best"])


def reaches_entropy(candidate: Column, window: int, limit: Column) -> Column:
    """Whether any window of ``window`` characters has at least the entropy ``limit``.

    A long candidate is searched in pieces that share all but one character of a window,
    up to the first that reaches the limit.
    """
    def pieces(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(characters) - window + 1, F.lit(1)), F.lit(PIECE))
        return F.transform(starts, lambda at: F.slice(characters, at, F.lit(PIECE + window - 1)))

    # As the only element of an array, the characters are split off once for all pieces.
    every = F.get(F.transform(F.array(F.split(candidate, "")), pieces), F.lit(0))
    return F.exists(every, lambda piece: highest_entropy(piece, window) >= limit)


def looks_random(candidate: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate's entropy reaches the limit of its character class.

    Candidates shorter than the window are judged by a shorter one, if they are
    letters and digits only.
    """
    known = F.lit(False)
    for pattern in allowed:
        known = known | candidate.rlike(pattern)
    is_hex, one_case, unlike_words = (candidate.rlike(p) for p in (HEX, ONE_CASE, UNLIKE_WORDS))

    def reaches(window: int, hexadecimal: float, single: float, mixed: float) -> Column:
        limit = F.when(is_hex, hexadecimal).when(one_case & unlike_words, single).otherwise(mixed)
        return reaches_entropy(candidate, window, limit)

    long = reaches(WINDOW, HEX_LIMIT, ONE_CASE_LIMIT, MIXED_LIMIT)
    short = reaches(SHORT_WINDOW, SHORT_HEX_LIMIT, SHORT_ONE_CASE_LIMIT, SHORT_MIXED_LIMIT)
    readable = ~candidate.rlike("^[A-Za-z0-9]+=*$") | ~candidate.rlike("[A-Za-z]") | ~unlike_words
    return (F.when(known, F.lit(False)).when(F.length(candidate) >= WINDOW, long)
            .when(readable, F.lit(False)).otherwise(short))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the column ``secrets``: a struct of the span arrays assign, access, hex
    and entropy, each span with start, end (exclusive) and the found text.

    An assigned value has at least 8 characters. Spans of the first three kinds
    can overlap; those of kind ``entropy`` overlap none of them. A null text is
    empty. Repeated rows get equal spans. An own column named ``secrets`` is
    replaced.
    """
    names = docs.columns
    matched = with_matches(docs.withColumn("scan_text", F.coalesce("text", F.lit(""))), "scan_text", {
        "scan_assign": (ASSIGNMENT, F.lit(True)),
        "scan_access": (ACCESS_KEY, F.contains("scan_text", F.lit("AKIA"))),
        "scan_hex": (HEX_NUMBER, F.lit(True)),
        "scan_entropy": (CANDIDATE, F.lit(True)),
    })
    assigned = F.filter("scan_assign", lambda s: F.length(
        F.regexp_replace(s["found"], ASSIGNMENT_HEAD, "")) >= 8)
    random = F.filter(F.col("scan_entropy"), lambda s: looks_random(s["found"], allowed))
    kept = matched.withColumn("scan_assign", assigned)
    known = [F.col("scan_assign"), F.col("scan_access"), F.col("scan_hex")]
    return kept.select(*[c for c in names if c != "secrets"], F.struct(
        *[c.alias(n) for c, n in zip(known, ("assign", "access", "hex"))],
        outside(random, *known).alias("entropy")).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``. A null text
    stays null; other columns stay as they are."""
    found = find_secrets(docs)
    every = F.concat("secrets.assign", "secrets.access", "secrets.hex", "secrets.entropy")
    text = F.when(F.size(every) > 0, replaced(F.col("text"), every, mark)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(scan_table(spark, base, "documents").select("doc_id", "text"))
    known = {k: F.col(f"secrets.{k}") for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *[F.size(c).cast("long").alias(f"n_{k}") for k, c in known.items()],
        F.sha2(labelled(known, by_start=True), 256).alias("base_sha256"),
        labelled(known | {"entropy": F.col("secrets.entropy")}, by_start=True).alias("spans"))
