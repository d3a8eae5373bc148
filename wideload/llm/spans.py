"""Places of pattern matches in texts, as array columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_matches(df: DataFrame, text: str, patterns: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Add a column per pattern: its leftmost, non-overlapping matches in ``text``.

    ``patterns`` gives for each new column a regular expression and a cheap
    condition without which no match is possible. An element has ``start`` and
    ``end`` in characters, end exclusive, and the ``found`` text. The places
    follow from the lengths of the matches and of the pieces between them.
    """
    none = F.array().cast("array<string>")
    found = df.withColumns({
        name: F.when(possible, F.regexp_extract_all(text, F.lit(regex), F.lit(0))).otherwise(none)
        for name, (regex, possible) in patterns.items()
    })
    between = found.withColumns({
        f"{name}_between": F.when(F.size(name) > 0, F.split(text, regex, -1)).otherwise(none)
        for name, (regex, _) in patterns.items()
    })
    placed = between.withColumns({name: _placed(F.col(name), F.col(f"{name}_between")) for name in patterns})
    return placed.drop(*[f"{name}_between" for name in patterns])


def _placed(found: Column, between: Column) -> Column:
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(done: Column, pair: Column) -> Column:
        before = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(done, F.array(F.struct(
            before.alias("start"), (before + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, m: F.struct(gap.alias("gap"), m.alias("found")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, empty, add)).otherwise(empty)


def labelled(spans: Mapping[str, Column], by_start: bool) -> Column:
    """All spans as ``kind:start:end``, comma-joined.

    They are ordered by start and then by kind in the given order, or the other
    way round if ``by_start`` is false.
    """
    def rows(kind: str, order: int, spans: Column) -> Column:
        first, second = ("start", "order") if by_start else ("order", "start")

        def row(s: Column) -> Column:
            values = {"start": s["start"], "order": F.lit(order)}
            label = F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
            return F.struct(values[first].alias("a"), values[second].alias("b"), label.alias("label"))

        return F.transform(spans, row)

    every = F.concat(*[rows(kind, i, s) for i, (kind, s) in enumerate(spans.items())])
    return F.array_join(F.transform(F.array_sort(every), lambda r: r["label"]), ",")


def outside(spans: Column, *taken: Column) -> Column:
    """The spans that overlap none of the ``taken`` ones."""
    return F.filter(spans, lambda s: ~F.exists(
        F.concat(*taken), lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def replaced(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span replaced by ``mark``; overlapping spans get one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(s: Column, span: Column) -> Column:
        before = F.substring(text, s["at"] + 1, span["start"] - s["at"])
        done = F.when(span["start"] < s["at"], s["done"]).otherwise(F.concat(s["done"], before, F.lit(mark)))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), done.alias("done"))

    return F.aggregate(F.array_sort(spans), start, cut,
                       lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
