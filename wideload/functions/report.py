"""Column functions over accepted diagnostic reports and their messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wideload.functions.json import variant_type

# Printed forms of the ingestion job's stage taps.
RAW_TAG = "printSourceDs22===="
NOT_JSON_TAG = "is not Json=="
# Printed form of a warehouse row: 'id:' + id + four spaces + 'name:' + name.
ROW_TEXT_ID = "id:"
ROW_TEXT_SEP = "    name:"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A standard vehicle id: 17 characters from 0-9 and A-Z without I, O and Q.
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"
# Local wall-clock report time, at UTC+8.
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_TIME_OFFSET_SECONDS = 8 * 3600


def ascii_upper(c: Column) -> Column:
    """Map a-z to A-Z and leave every other character alone."""
    return F.translate(c, _LOWER, _UPPER)


def ascii_lower(c: Column) -> Column:
    """Map A-Z to a-z and leave every other character alone."""
    return F.translate(c, _UPPER, _LOWER)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.btrim(c, F.lit(" "))


def print_text(c: Column) -> Column:
    """Text as a Java string concatenation prints it: NULL becomes 'null'."""
    return F.coalesce(c, F.lit("null"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def vin_kind(vin: Column) -> Column:
    """'standard', 'fixable' (standard after trimming spaces and upper-casing
    a-z) or 'other'."""
    return (
        F.when(vin.rlike(VIN_PATTERN), F.lit("standard"))
        .when(ascii_upper(strip_spaces(vin)).rlike(VIN_PATTERN), F.lit("fixable"))
        .otherwise(F.lit("other"))
    )


def key_mismatch_kind(key: Column, vin: Column) -> Column:
    """How a message key differs from the payload's vin; NULL when equal."""
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(key == vin, F.lit(None))
        .when(ascii_lower(key) == ascii_lower(vin), F.lit("case_only"))
        .otherwise(F.lit("different"))
    )


def id_form(id_member: Column, id_text: Column) -> Column:
    """How the report id is written: 'digits', 'string', 'integer', 'decimal' or 'other'.

    ``id_member`` is the id as a variant, ``id_text`` its text form.
    """
    t = variant_type(id_member)
    is_num = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return (
        F.when((t == "STRING") & id_text.rlike(r"^[0-9]+\z"), F.lit("digits"))
        .when(t == "STRING", F.lit("string"))
        .when(is_num & id_text.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .when(is_num, F.lit("decimal"))
        .otherwise(F.lit("other"))
    )


def report_time_kind(member: Column) -> Column:
    """'missing', 'null', 'empty', 'valid' or 'malformed' for a reportTime member."""
    t = variant_type(member)
    s = F.when(t == "STRING", F.variant_get(member, "$", "string"))
    return (
        F.when(member.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(s == "", F.lit("empty"))
        .when(report_time_local(s).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def report_time_local(text: Column) -> Column:
    """The text as a local wall-clock time, or NULL unless it has the exact
    form yyyy-MM-dd HH:mm:ss and names a real date and time."""
    return F.when(text.rlike(REPORT_TIME_PATTERN), F.try_to_timestamp(text, F.lit(REPORT_TIME_FORMAT)))


def report_lag_seconds(msg_ts: Column, report_time_text: Column) -> Column:
    """Seconds from the report's own time (wall clock at UTC+8) to its arrival.

    The wall-clock text is read as if it were UTC, then shifted by the offset;
    both sides are plain epoch arithmetic, so the session time zone does not
    matter.
    """
    return (F.unix_micros(msg_ts) - F.unix_micros(report_instant(report_time_text))) / F.lit(1_000_000.0)


def report_instant(report_time_text: Column) -> Column:
    """The instant that a report time names (wall clock at UTC+8); NULL unless valid."""
    return F.when(
        report_time_text.rlike(REPORT_TIME_PATTERN),
        F.try_to_timestamp(F.concat(report_time_text, F.lit(" +08:00")), F.lit(REPORT_TIME_FORMAT + " XXX")),
    )


def local_day(ts: Column) -> Column:
    """The calendar date at UTC+8 of an instant, as yyyyMMdd text."""
    shifted = F.timestamp_micros(F.unix_micros(ts) + F.lit(REPORT_TIME_OFFSET_SECONDS * 1_000_000))
    return F.date_format(utc_day(shifted), "yyyyMMdd")


def cell_message(row_key: Column, family: Column, qualifier: Column, value: Column) -> Column:
    """A cell write as the JSON message the topic sink publishes: members
    rowKey, cf, columnName and value, in that order, all strings."""
    return F.to_json(
        F.struct(
            row_key.alias("rowKey"),
            family.alias("cf"),
            qualifier.alias("columnName"),
            value.alias("value"),
        )
    )


def row_text(id_col: Column, name_col: Column) -> Column:
    """A warehouse row in the batch job's printed form."""
    return F.concat(F.lit(ROW_TEXT_ID), print_text(id_col), F.lit(ROW_TEXT_SEP), print_text(name_col))
