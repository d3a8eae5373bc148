"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find what is certain. Beside them, loose patterns
propose whatever resembles an address or a number, and gradient-boosted trees
judge these candidates by their form and by the words before them. The trees learn
to tell candidates that the strict patterns confirm from those that clearly are
something else, such as dates and order numbers, in all documents. They do not see
the country code that confirms a phone number, so they also find numbers without
one. The score from which a candidate counts is set on the quarter of the documents
that the trees have not seen.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import saved
from wideload.llm.spans import labelled, outside, replaced, with_matches
from wideload.sources.tables import scan_table

KINDS = ("email", "ip", "card", "phone")
# A match may begin where the last one ended, or where a run of its characters does.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_ADDRESS = r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++"
LOOSE_NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+"
COUNTRY_CODE = r"^\+[0-9]{1,3}[\x20.-]?"
DATE = r"^(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])"
VERSION = r"^[0-9]{1,3}(?:\.[0-9]{1,3}){1,3}$"
DOMAIN = r"@[^.]+\.[A-Za-z]"
CONTEXT_CHARS = 24
CONTEXT_WORDS = (
    r"(?i)(?:e-?mail|contact|write to)",
    r"(?i)(?:tel|phone|call|fax|mobile|whatsapp)",
    r"(?i)(?:card|visa|credit|account|iban|bank)",
    r"(?i)(?:address|host|server|login|\bip\b)",
    r"(?i)(?:order|version|isbn|page|figure|no\.|nr\.|#)\s*$",
    r"[A-Za-z0-9_=/]$",
)
PRECISION = 0.98
CUTS = tuple(x / 100 for x in range(50, 100, 5)) + (0.98,)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def certain_and_loose(docs: DataFrame) -> DataFrame:
    """Add span columns pii_email, pii_ip, pii_card and pii_phone (certain), and
    pii_loose (candidates, each with its features)."""
    text = F.col("pii_text")
    found = with_matches(docs.withColumn("pii_text", F.coalesce("text", F.lit(""))), "pii_text", {
        "pii_email": (EMAIL, F.contains(text, F.lit("@"))),
        "pii_ip": (IP, F.lit(True)),
        "pii_card": (CARD, F.lit(True)),
        "pii_phone": (PHONE, F.contains(text, F.lit("+"))),
        "pii_address": (LOOSE_ADDRESS, F.contains(text, F.lit("@"))),
        "pii_number": (LOOSE_NUMBER, F.lit(True)),
    })

    def card(s: Column) -> Column:
        number = digits(s["found"])
        return F.length(number).between(13, 19) & passes_luhn(number)

    def described(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(s["start"], F.lit(CONTEXT_CHARS)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
                        features(s["found"], before).alias("features"))

    return found.withColumns({
        "pii_ip": F.filter("pii_ip", lambda s: s["found"].rlike(IP_PARTS)),
        "pii_card": F.filter("pii_card", card),
        "pii_phone": F.filter("pii_phone", lambda s: F.length(digits(s["found"])).between(9, 15)),
        "pii_loose": F.transform(F.concat("pii_address", "pii_number"), described),
    }).drop("pii_address", "pii_number", "pii_text")


def features(found: Column, before: Column) -> Column:
    """Form and context of a candidate as an array of numbers. A country code is not seen."""
    seen = F.regexp_replace(found, COUNTRY_CODE, "")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(seen, f"[^{pattern}]", ""))

    form = [F.length(seen), count("0-9"), count("A-Za-z"), count("."), count("-"), count("\\x20"), count("()"),
            count("/"), count("@"), seen.rlike("[0-9]{5}"), seen.rlike("[0-9]{13}"), seen.rlike(DOMAIN)]
    context = [before.rlike(words) for words in CONTEXT_WORDS]
    return F.array(*[c.cast("double") for c in form + context])


def is_something_else(candidate: Column) -> Column:
    """Whether an unconfirmed candidate clearly is no personal data: a date, a version,
    a number too long for a phone, one named as an order or page number or glued to a
    word, or an address without a domain."""
    found, described = candidate["found"], candidate["features"]
    numbered, glued = F.element_at(described, -2) > 0, F.element_at(described, -1) > 0
    other_number = (found.rlike(DATE) | found.rlike(VERSION) | (F.length(digits(found)) > 15) | numbered | glued)
    return F.when(F.contains(found, F.lit("@")), ~found.rlike(DOMAIN)).otherwise(other_number)


class Judge(NamedTuple):
    """Boosted trees as nested lists, with their weights, and the score to reach.

    An inner node is [feature, threshold, left, right], a leaf is a number.
    """

    trees: list
    weights: list[float]
    cut: float

    def score(self, values: Column) -> Column:
        """The probability that a candidate with these features is personal data."""
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, value(left)).otherwise(value(right))

        margin = sum((w * value(t) for w, t in zip(self.weights, self.trees)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def nested(node) -> list | float:
    """A tree of the fitted model as nested lists."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return [split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())]


def fit(docs: DataFrame) -> Judge | None:
    """Train on the candidates of all documents.

    Candidates that are neither confirmed nor clearly something else have no label
    and are left out. Those with the same features and label are one row that weighs
    as many. Without labels of both kinds there is no judge.
    """
    certain = [F.col(f"pii_{k}") for k in KINDS]
    candidates = certain_and_loose(docs.select("doc_id", "text")).select("doc_id", F.explode(F.transform(
        "pii_loose", lambda s: F.struct(
            s["features"].alias("features"),
            F.when(F.size(outside(F.array(s), *certain)) == 0, 1.0).when(is_something_else(s), 0.0)
            .alias("label")))).alias("c")).select("doc_id", "c.*").where("label is not null")
    unseen = (F.xxhash64(F.lit("cut"), "doc_id") % 4 == 0).alias("unseen")
    counts = candidates.groupBy(unseen, "features", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = saved(counts.orderBy("features", "label", "unseen"), "candidates")
    seen = rows.where("not unseen").withColumn("vector", array_to_vector("features"))
    if seen.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1).fit(seen)
    judge = Judge([nested(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights), 0.0)
    scored = rows.where("unseen").select("label", "weight", judge.score(F.col("features")).alias("score"))

    def precision(cut: float) -> Column:
        chosen = F.when(F.col("score") >= cut, F.col("weight"))
        return F.try_divide(F.sum(chosen * F.col("label")), F.sum(chosen))

    right = scored.agg(*[precision(c) for c in CUTS]).first()
    precise = [c for c, share in zip(CUTS, right) if share is not None and share >= PRECISION]
    return judge._replace(cut=min(precise)) if precise else None


def find_personal_data(docs: DataFrame, judge: Judge | None) -> DataFrame:
    """Add the column ``pii``: a struct of the span arrays email, ip, card, phone and
    candidate, each span with start, end (exclusive) and the found text.

    Certain spans of different kinds can overlap; candidates that the judge
    selects overlap none of them. Without a judge there are none. A null text is
    empty. Repeated rows get equal spans. An own column named ``pii`` is replaced.
    """
    found = certain_and_loose(docs)
    certain = [F.col(f"pii_{k}") for k in KINDS]
    plain = F.transform("pii_loose", lambda s: s.dropFields("features"))
    if judge is None:
        chosen = F.slice(plain, 1, 0)
    else:
        chosen = F.transform(F.filter("pii_loose", lambda s: judge.score(s["features"]) >= judge.cut),
                             lambda s: s.dropFields("features"))
    return found.select(*[c for c in docs.columns if c != "pii"], F.struct(
        *[c.alias(k) for c, k in zip(certain, KINDS)], outside(chosen, *certain).alias("candidate")).alias("pii"))


def redact_personal_data(docs: DataFrame, judge: Judge | None, mark: str = "[PRIVATE]") -> DataFrame:
    """The documents with all personal data in ``text`` replaced by ``mark``."""
    found = find_personal_data(docs, judge)
    every = F.concat(*[F.col("pii")[k] for k in (*KINDS, "candidate")])
    text = F.when(F.size(every) > 0, replaced(F.col("text"), every, mark)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = scan_table(spark, base, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    certain = {k: F.col("pii")[k] for k in KINDS}
    return found.select(
        "doc_id", *[F.size(c).cast("long").alias(f"n_{k}") for k, c in certain.items()],
        F.sha2(labelled(certain, by_start=False), 256).alias("base_sha256"),
        labelled(certain | {"candidate": F.col("pii.candidate")}, by_start=False).alias("spans"))
