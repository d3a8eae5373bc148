"""Strict JSON (RFC 8259) checks and member extraction as Spark column expressions.

Spark's parsers stop after the first complete value and ignore what follows. Two
wrapped parses give the exact strict check instead:

* ``{"k":text}`` would accept text that closes the wrapper early with ``}`` and trails
  garbage;
* ``{"k":[text],"end":1}``, of which only ``end`` is read, rejects any unbalanced ``}``
  and any empty text, but would accept an early ``]`` or several values.

Text passes both exactly when it is one strict JSON value (with optional surrounding
white space). The first parse also yields a variant of the value, which later steps read
without parsing again. A valid report is valid at any length and nesting. Building a
variant takes a stack frame for each level, so it stops at ``MAX_VARIANT_DEPTH``; the
second parse only skips tokens and has no such limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VARIANT_DEPTH = 1000
STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": "2147483647",
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
}
SHALLOW = STRICT | {"maxNestingDepth": str(MAX_VARIANT_DEPTH)}


def wrapped_variant(text: Column) -> Column:
    """The value in ``text`` as a variant; NULL when ``{"k":text}`` does not parse or
    is nested too deeply for a variant."""
    return F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "k variant", SHALLOW)["k"]


def reaches_end(before: str, text: Column, after: str) -> Column:
    """Whether the members of an object around ``text`` can be skipped up to its last."""
    wrapped = F.concat(F.lit('{"k":' + before), text, F.lit(after + ',"end":1}'))
    return F.coalesce(F.from_json(wrapped, "end int", STRICT)["end"] == 1, F.lit(False))


def fits_array(text: Column) -> Column:
    """Whether ``text`` can stand between brackets; false for NULL and empty text."""
    return reaches_end("[", text, "]") & ~F.coalesce(text.rlike(r"^[ \t\r\n]*$"), F.lit(True))


def is_deep_value(text: Column) -> Column:
    """Whether text that fits an array, but gave no variant, is one deeply nested value."""
    return reaches_end("", text, "")


def strict_variant(text: Column) -> Column:
    """The value in ``text`` as a variant; NULL unless it is one strict JSON value, nested
    at most ``MAX_VARIANT_DEPTH`` levels deep."""
    return F.when(fits_array(text), wrapped_variant(text))


def shortest_decimal(number: Column) -> Column:
    """A double in scientific notation with as few digits as give the same double."""
    texts = [F.format_string(f"%.{digits}e", number) for digits in (14, 15, 16)]
    short = F.coalesce(*[F.when(t.cast("double") == number, t) for t in texts])
    return F.regexp_replace(short, r"(\.\d+?)0*e\+?(-?)0*(\d)", "$1E$2$3")


def member_text(member: Column, text: Column) -> Column:
    """``text``, what :func:`member_text_fields` gives for a member, with the digits of
    large and small numbers mended. ``member`` is the same member as a variant."""
    number = variant_number(member)
    return F.when(number.isNotNull() & text.rlike(r"E|Infinity"), shortest_decimal(number)).otherwise(text)


def variant_type(v: Column) -> Column:
    """Spark type name of a variant value: 'STRING', 'BIGINT', 'OBJECT<...>', ...

    NULL for SQL NULL (a missing member); 'VOID' for JSON null.
    """
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """The member's string when it is a JSON string, else NULL."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """The member as a double when it is a JSON number, else NULL."""
    t = variant_type(v)
    is_num = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_num, F.variant_get(v, "$", "double"))


def member_text_fields(text: Column, names: list[str]) -> Column:
    """Struct of the named top-level members as text.

    Strings are unescaped, integers keep their exact digits, other numbers
    become the shortest decimal of their double (``123.50`` gives ``123.5``),
    and objects, arrays and booleans become compact JSON in their original
    member order. A repeated name keeps its last value. Use only on valid JSON.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_json(text, schema, STRICT)
