"""Validation of report messages: every message gets the first check it fails.

Checks, in order: strict JSON (``not_json``), not the literal ``null``
(``null_record``), an object with a non-empty ``vin`` (``empty_vin``) and a
non-empty ``id`` (``empty_id``). Messages passing all four are ``accepted``.
White space counts as content and names are case-sensitive. A bad message
never fails the job: it is labelled and can be set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideload.functions.json import (
    fits_array,
    is_deep_value,
    member_text,
    member_text_fields,
    variant_type,
    wrapped_variant,
)

ACCEPTED = "accepted"
NOT_JSON = "not_json"
NULL_RECORD = "null_record"
EMPTY_VIN = "empty_vin"
EMPTY_ID = "empty_id"
# Every outcome, accepted first, then the rejects in the order they are checked.
OUTCOMES = (ACCEPTED, NOT_JSON, NULL_RECORD, EMPTY_VIN, EMPTY_ID)
REJECTS = OUTCOMES[1:]


def classify(messages: DataFrame, value: str = "value", keep_report: bool = False) -> DataFrame:
    """Add ``reason``, ``vin`` and ``id`` to each message row.

    ``vin`` and ``id`` are the members as text (see
    :func:`wideload.functions.json.member_text_fields`), NULL unless the
    message is accepted. With ``keep_report`` the parsed report is kept as a
    variant column ``report`` so later steps can read other members without
    parsing the text again. A report nested more than 1000 levels deep has its vin and
    id read, but no variant.

    The expensive parts (two parses and the member reads) are computed
    behind generators, so filters on ``reason`` cannot be pushed beneath them
    and re-run the parses.
    """
    text = F.col(value)
    wrapped = wrapped_variant(text)
    parsed = messages.select(
        "*",
        F.inline(F.array(F.struct(wrapped.alias("_w"), fits_array(text).alias("_fits")))),
    )
    valid = F.when(F.col("_fits"), F.col("_w").isNotNull() | is_deep_value(text)).otherwise(F.lit(False))
    body = F.col("_w")
    is_null = valid & F.coalesce(F.is_variant_null(body), F.lit(False))
    vin_v = F.variant_get(F.col("_w"), "$.vin", "variant")
    id_v = F.variant_get(F.col("_w"), "$.id", "variant")
    # Strings and integers are read from the variant; any other JSON type
    # (decimals, booleans, objects, arrays) needs its original spelling, which
    # the variant does not keep, so those rare rows parse the text once more.
    # That fallback stays outside the generator below, which keeps the
    # generator in generated code.
    simple = F.col("_w").isNotNull() & F.coalesce(variant_type(vin_v), F.lit("STRING")).isin(
        "STRING", "BIGINT") & F.coalesce(variant_type(id_v), F.lit("STRING")).isin("STRING", "BIGINT")
    fields = F.when(
        valid & ~is_null,
        F.struct(
            simple.alias("simple"),
            F.variant_get(vin_v, "$", "string").alias("vin"),
            F.variant_get(id_v, "$", "string").alias("id"),
            F.when(~simple, vin_v).alias("vin_member"),
            F.when(~simple, id_v).alias("id_member"),
        ),
    )
    staged = parsed.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    valid.alias("_valid"),
                    is_null.alias("_null"),
                    fields.alias("_f"),
                    (body if keep_report else F.lit(None)).alias("_body"),
                )
            )
        ),
    )
    from_text = member_text_fields(F.col(value), ["vin", "id"])
    vin, rid = (
        F.when(F.col("_f.simple"), F.col(f"_f.{name}")).when(
            F.col("_f").isNotNull(), member_text(F.col(f"_f.{name}_member"), from_text.getField(name)))
        for name in ("vin", "id")
    )
    reason = (
        F.when(~F.col("_valid"), F.lit(NOT_JSON))
        .when(F.col("_null"), F.lit(NULL_RECORD))
        .when(vin.isNull() | (vin == ""), F.lit(EMPTY_VIN))
        .when(rid.isNull() | (rid == ""), F.lit(EMPTY_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    accepted = reason == ACCEPTED
    cols = [c for c in messages.columns]
    out = [
        *cols,
        reason.alias("reason"),
        F.when(accepted, vin).alias("vin"),
        F.when(accepted, rid).alias("id"),
    ]
    if keep_report:
        out.append(F.when(accepted, F.col("_body")).alias("report"))
    return staged.select(*out)


def accepted(classified: DataFrame) -> DataFrame:
    """Only the accepted messages of a :func:`classify` result."""
    return classified.where(F.col("reason") == ACCEPTED)


def rejected(classified: DataFrame) -> DataFrame:
    """Only the rejected messages of a :func:`classify` result."""
    return classified.where(F.col("reason") != ACCEPTED)


BYTE_ORDER_MARK = "\ufeff"


def recoverable(rejects: DataFrame) -> DataFrame:
    """Rejected messages that are usable without their leading byte-order mark.

    They come back classified, with the shortened text as ``value``.
    """
    marked = rejects.where(F.col("value").startswith(BYTE_ORDER_MARK)).drop("reason")
    return accepted(classify(marked.withColumn("value", F.expr("substring(value, 2)"))))
