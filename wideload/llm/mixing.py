"""Mix sources to target weights by repeating documents.

Each source gets a mean repetition rate: its target share of all text over its
present share. A document is repeated as often as a Poisson distribution with
that mean says, inverted at a number that a seeded hash draws for the document.
So each document's count depends on nothing but itself and its source's rate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.llm.common import saved
from wideload.sources.tables import scan_table

SEED = 20_240_601
# Without stated weights, a source's share follows its size to this power.
TEMPERED = 0.7
# The rates go to all tasks while they hold at most so many numbers (8 MB).
MAX_SENT_STEPS = 1_000_000


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in (0, 1) drawn by hash, the same in each run."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The values of the Poisson distribution function at 0, 1, 2 and so on.

    Terms are carried as logarithms, so that large means do not underflow, and
    reach 12 deviations beyond the mean. A number drawn in (0, 1) has as its
    count the number of values below it.
    """
    terms = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean / k)
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), terms), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Columns source, rate and steps: the mean repetitions of each source.

    ``weights`` gives relative target shares; a source it does not name gets
    none. Without it, shares follow the sources' sizes to the power 0.7, which
    lifts small sources and holds back large ones. Size is characters plus one
    per document, so empty texts count too. The total size stays as it is.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERED)))
    else:
        given = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else F.create_map()
        weighed = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, "source"), F.lit(0.0)))
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    rate = F.coalesce(share * F.col("all_size") / F.col("size"), F.lit(0.0))
    # totals is a single row.
    rated = weighed.join(F.broadcast(totals)).select("source", rate.alias("rate"))
    return rated.withColumn("steps", poisson_steps(F.col("rate")))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The documents, each repeated by its drawn count, in random order.

    The columns stay as they are, and a repeated document appears in equal rows.
    Rows without a source form a source of their own. Equal input rows (same id
    and text) draw the same count. Null and empty texts are drawn like others. No
    documents give no rows.
    """
    names = docs.columns
    rates = saved(repetition_rates(docs, weights).select(
        F.struct("source").alias("mix_source"), F.col("steps").alias("mix_steps")), "rates")
    if (rates.agg(F.sum(F.size("mix_steps"))).first()[0] or 0) <= MAX_SENT_STEPS:
        rates = F.broadcast(rates)
    drawn = uniform(seed, "doc_id", "text")
    copies = F.size(F.filter("mix_steps", lambda step: step < F.col("mix_draw")))
    counted = (
        docs.withColumn("mix_source", F.struct("source")).join(rates, "mix_source")
        .withColumn("mix_draw", drawn).withColumn("mix_copies", copies).where("mix_copies > 0")
    )
    placed = counted.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).withColumn(
        "mix_place", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "mix_copy"))
    return placed.select(*names, "mix_place").repartition("mix_place").sortWithinPartitions("mix_place").select(*names)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, mixed to the tempered source weights."""
    return mix(scan_table(spark, base, "documents"))
