"""Cells of a wide-column table kept in long form: (row_key, family, qualifier, value).

A wide-column store keeps one row per key with open column names; here each
cell is one row, so a vehicle with a million reports is a million rows spread
over many tasks instead of one huge record. The latest write of a cell key
hides earlier ones; :func:`latest_cells` computes that view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")
DEFAULT_FAMILY = "cf1"


def to_cells(accepted: DataFrame, family: str = DEFAULT_FAMILY, seq: str = "msg_seq") -> DataFrame:
    """One cell write per accepted report: the vehicle is the row, the report id
    the column name, and the unchanged message text the value."""
    return accepted.select(
        F.col("vin").alias("row_key"),
        F.lit(family).alias("family"),
        F.col("id").alias("qualifier"),
        F.col("value"),
        F.col(seq).cast("bigint").alias("seq"),
    )


def latest_cells(
    cells: DataFrame,
    keys: Sequence[str] = CELL_KEY,
    order: Sequence[str] = ("seq", "value"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """The winning version of each key: greatest ``order`` tuple, compared left
    to right (by default the greatest seq, ties to the greater value).

    One shuffle on the full key with map-side partial aggregation, so each
    task sends at most one version per key onward. A hot row key does not
    concentrate work: the key includes the qualifier.
    """
    best = F.max(F.struct(*[F.col(c) for c in (*order, *carry)])).alias("_best")
    return cells.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *carry)])


def cell_key_hash(cols: Sequence[str] = ("row_key", "qualifier")) -> Column:
    """A stable, repeatable text id for a cell key (SHA-256 over the parts,
    length-prefixed so that different tuples never join to the same text)."""
    parts = [F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def cells_to_wide_rows(current: DataFrame, count_name: str = "report_count") -> DataFrame:
    """One row per (row_key, family) holding a map from qualifier to value.

    Run on resolved cells only: a map cannot hold a qualifier twice. The map
    is built with map-side partial lists; a row is complete however wide, so
    a very wide row is built by one task at the end.
    """
    entries = F.collect_list(F.struct("qualifier", "value"))
    return (
        current.groupBy("row_key", "family")
        .agg(F.map_from_entries(entries).alias("cells"), F.count(F.lit(1)).alias(count_name))
    )


def row_to_cells(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Spread each row into one cell per named column under the row's key.

    The qualifier is the column name. Cells whose value is NULL are left out:
    a store cannot hold a NULL cell.
    """
    cast = rows.select(F.col(key).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in columns])
    return (
        cast.unpivot("row_key", list(columns), "qualifier", "value")
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def random_row_keys(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Give each row a fresh random version-4 UUID key (36 lower-case characters).

    Keys are drawn before rows are spread into cells, so a row's cells share a
    key; equal rows stay separate. A retried task draws new keys, but the file
    commit keeps exactly one attempt, so every row lands once.
    """
    return df.select(F.expr("uuid()").alias(name), "*")


def encode_cells(cells: DataFrame) -> DataFrame:
    """The UTF-8 bytes a wide-column store receives, as upper-case hex text."""
    def hx(c: str) -> Column:
        return F.hex(F.encode(F.col(c), "UTF-8"))

    return cells.select(
        hx("row_key").alias("row_key_hex"),
        hx("family").alias("family_hex"),
        hx("qualifier").alias("qualifier_hex"),
        hx("value").alias("value_hex"),
        F.col("seq"),
    )


def merge_versions(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming cell writes into stored cells; per key the greatest
    (seq, value) wins, and on a full tie the stored cell stays.

    ``source`` is 'store' or 'stream'. Both sides are reduced on the cell key
    in one shuffle; a replay of the same writes changes nothing.
    """
    s = store.select(*CELL_KEY, "value", "seq", F.lit(1).alias("_pref"), F.lit("store").alias("source"))
    m = incoming.select(*CELL_KEY, "value", "seq", F.lit(0).alias("_pref"), F.lit("stream").alias("source"))
    merged = latest_cells(s.unionByName(m), order=("seq", "value", "_pref"), carry=("source",))
    return merged.select(*CELL_KEY, "value", "seq", "source")
