"""Classify snapshot payloads and their entries with Spark's VARIANT functions.

A payload is normally ``{"<coin>": {"usd": <number>, ...}, ...}``.  Its text
is parsed once with ``try_parse_json`` (NULL for anything that is not one JSON
value), cast to ``map<string, variant>`` when it is an object (duplicate keys
keep their last occurrence), and every entry is described by a small struct:

* ``coin``        the decoded key, untouched
* ``kind``        what the quote member holds: ``number``, ``null``, ``missing``
                  (object without it), ``text``, ``not_object`` (the entry
                  itself is not an object) or ``other`` (boolean, array, object)
* ``price``       exact decimal value of a number, decimal(38,18)
* ``valid``       non-empty coin and a number > 0 (judged before rounding)
* ``reason``      why an invalid entry is rejected: ``empty_coin``,
                  ``no_price``, ``bad_type`` or ``not_positive``
* ``rounded``     the price rounded half away from zero to 8 places
* ``fatal``       why this entry makes its whole snapshot unloadable:
                  ``bad_entry``, ``rounds_to_zero``, ``overflow`` or NULL

Everything here is a built-in expression evaluated row by row inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest price silver can hold is below 10^12 (decimal(20,8)).
PRICE_LIMIT = "1000000000000"
NUMERIC_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
BAD_KINDS = ("not_object", "text", "other")

# Order of precedence when a snapshot is fatal for several reasons.
FATAL_REASONS = ("not_json", "not_object", "bad_entry", "rounds_to_zero", "overflow")

# The parser turns a number with an exponent into a double.  Such numbers are
# therefore marked and kept as text, from which they are read exactly.  An even
# number of quotes follows them; else they are part of a text.
_EXPONENT = r"-?(?:0|[1-9]\d*)(?:\.\d+)?[eE][+\-]?\d+"
_PLAIN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_OUTSIDE = f'(?=(?:{_PLAIN}"{_PLAIN}")*+{_PLAIN}$)'
_MARK = "\x01number "

_CURRENCY = re.compile(r"^[A-Za-z0-9_\-]+$")


def member_path(currency: str) -> str:
    if not _CURRENCY.match(currency):
        raise ValueError(f"unsupported quote currency name: {currency!r}")
    return f"$['{currency}']"


def as_object(parsed: Column) -> Column:
    """A parsed payload as ``map<string, variant>``; NULL unless it is an object."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def one_value(text: Column) -> Column:
    """The JSON value of a text as a VARIANT; NULL unless it is exactly one.

    The parser stops after the first value.  The text is therefore parsed as
    the first of two array elements, the second being its own checksum, which
    no text that closes the array early can carry.
    """
    marked = F.regexp_replace(text, f'(?s)(?<![\\w.+\\-"])({_EXPONENT})(?![\\w.+\\-"]){_OUTSIDE}', '"\\\\u0001number $1"')
    text = F.when(text.rlike(r"\d[eE][+\-]?\d"), marked).otherwise(text)
    check = F.crc32(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == check) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def payload_kind(parsed: Column, obj: Column) -> Column:
    """``not_json``, ``not_object``, ``empty`` (an object without keys) or ``object``.

    ``parsed`` is ``one_value`` of the text and ``obj`` is ``as_object(parsed)``.
    """
    return (
        F.when(parsed.isNull(), F.lit("not_json"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(F.size(obj) == 0, F.lit("empty"))
        .otherwise(F.lit("object"))
    )


def entries(obj: Column, currency: str = "usd") -> Column:
    """Array of entry structs (see module doc) for a ``map<string, variant>`` payload."""
    path = member_path(currency)
    described = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(
            e["key"].alias("coin"),
            F.schema_of_variant(e["value"]).alias("esch"),
            F.try_variant_get(e["value"], path, "variant").alias("member"),
        ),
    )

    def classify(e):
        usch = F.schema_of_variant(e["member"])
        exact = F.when(usch == "STRING", F.try_variant_get(e["member"], "$", "string"))
        marked = F.coalesce(exact.startswith(_MARK), F.lit(False))
        digits = F.substring(exact, len(_MARK) + 1, 2**31 - 1)
        is_number = usch.isin(*NUMERIC_SCHEMAS) | usch.startswith("DECIMAL(") | marked

        def number(kind: str) -> Column:
            value = F.when(marked, digits.try_cast(kind)).otherwise(F.try_variant_get(e["member"], "$", kind))
            return F.when(is_number & e["esch"].startswith("OBJECT"), value)

        kind = (
            F.when(~e["esch"].startswith("OBJECT"), F.lit("not_object"))
            .when(e["member"].isNull(), F.lit("missing"))
            .when(usch == "VOID", F.lit("null"))
            .when(is_number, F.lit("number"))
            .when(usch == "STRING", F.lit("text"))
            .otherwise(F.lit("other"))
        )
        return F.struct(
            e["coin"].alias("coin"),
            kind.alias("kind"),
            number("decimal(38,18)").alias("price"),
            number("double").alias("dbl"),
            # Rounded once, from the number itself: 18 places first could round up twice.
            number("decimal(38,8)").alias("rounded"),
        )

    typed = F.transform(described, classify)

    def judge(e):
        valid = (e["coin"] != "") & (e["kind"] == "number") & (e["dbl"] > 0)
        rounded = e["rounded"]
        reason = (
            F.when(e["coin"] == "", F.lit("empty_coin"))
            .when(e["kind"].isin("missing", "null"), F.lit("no_price"))
            .when(e["kind"].isin(*BAD_KINDS), F.lit("bad_type"))
            .when(~valid, F.lit("not_positive"))
        )
        fatal = (
            F.when(e["kind"].isin(*BAD_KINDS), F.lit("bad_entry"))
            .when(valid & (rounded == 0), F.lit("rounds_to_zero"))
            .when(valid & (rounded.isNull() | (rounded >= F.lit(PRICE_LIMIT).cast("decimal(13,0)"))),
                  F.lit("overflow"))
        )
        return F.struct(
            e["coin"].alias("coin"),
            e["kind"].alias("kind"),
            e["price"].alias("price"),
            valid.alias("valid"),
            reason.alias("reason"),
            F.when(valid & fatal.isNull(), rounded.cast("decimal(20,8)")).alias("rounded"),
            fatal.alias("fatal"),
        )

    return F.transform(typed, judge)


def snapshot_fatal_reason(kind: Column, ents: Column) -> Column:
    """First applicable fatal reason of a snapshot, NULL when it may load."""
    def has(reason):
        return F.exists(ents, lambda e: e["fatal"] == reason)

    return (
        F.when(kind == "not_json", F.lit("not_json"))
        .when(kind == "not_object", F.lit("not_object"))
        .when(has("bad_entry"), F.lit("bad_entry"))
        .when(has("rounds_to_zero"), F.lit("rounds_to_zero"))
        .when(has("overflow"), F.lit("overflow"))
    )
