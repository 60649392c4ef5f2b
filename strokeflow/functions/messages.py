"""Validating and decoding posted stroke messages.

A message payload is JSON ``{"parts": [{"ms": .., "x": .., "y": ..}, ...]}``.
It is parsed once into a VARIANT value; the variant keeps the JSON number
kind, so integers (``BIGINT``) are told apart from fractions and exponents
(``DECIMAL``, ``DOUBLE``) without a custom parser. Keys are matched exactly and
extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message is rejected, in the order they are checked.
MISSING = "missing"
MALFORMED = "malformed"
NO_PARTS = "no_parts"
BAD_PART = "bad_part"

PART_TYPE = "array<struct<ms:bigint,x:int,y:int>>"


# Text above this size may be valid and still too large for a VARIANT.
LARGE_BYTES = 16_000_000


def _parsed_large(c: Column, mark: Column) -> Column:
    """The ``parts`` of a large valid payload, whatever else it holds; null if it is not valid JSON text.

    ``get_json_object`` reads the text as a stream and so has no limit: the mark after the
    payload is found only if all before it is valid.
    """
    valid = F.get_json_object(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark
    parts = F.coalesce(F.get_json_object(c, "$.parts"), F.lit("null"))
    small = F.when(parts.startswith("["), parts).otherwise(F.lit("null"))
    found = F.try_parse_json(F.concat(F.lit('{"parts":'), small, F.lit("}")))
    too_large = F.raise_error(F.lit("the parts of a message are too large to be decoded")).cast("variant")
    return F.when(valid, F.coalesce(found, too_large))


def parsed(payload: Column | str = "payload") -> Column:
    """The payload as a VARIANT, or null when it is not valid JSON text.

    The parser stops at the end of the first value. So that nothing may follow it,
    the payload is parsed as the first of two elements, the second being its own
    hash. Of a payload that is too large for a VARIANT only the parts are kept.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    mark = F.sha2(c.cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')))
    return F.when(pair.isNull() & (F.octet_length(c) > LARGE_BYTES), _parsed_large(c, mark)).when(
        F.try_variant_get(pair, "$[1]", "string") == mark, F.variant_get(pair, "$[0]", "variant")
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_json_int(part: Column, key: str, type_name: str) -> Column:
    value = F.variant_get(part, f"$.{key}", "variant")
    return F.coalesce(
        (_kind(value) == F.lit("BIGINT")) & F.try_variant_get(part, f"$.{key}", type_name).isNotNull(),
        F.lit(False),
    )


def _is_part(part: Column) -> Column:
    return F.coalesce(
        _kind(part).startswith("OBJECT")
        & _is_json_int(part, "ms", "bigint")
        & _is_json_int(part, "x", "int")
        & _is_json_int(part, "y", "int"),
        F.lit(False),
    )


def parts_array(v: Column) -> Column:
    """The ``parts`` array of a parsed object as an array of variants, else null."""
    return F.when(
        F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False)),
        F.try_variant_get(v, "$.parts", "array<variant>"),
    )


def rejection(payload: Column | str, v: Column) -> Column:
    """The first rule a message breaks, or null when it is accepted."""
    c = F.col(payload) if isinstance(payload, str) else payload
    arr = parts_array(v)
    return (
        F.when(c.isNull(), F.lit(MISSING))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(arr.isNull(), F.lit(NO_PARTS))
        .when(~F.forall(arr, _is_part), F.lit(BAD_PART))
    )


def decoded_parts(v: Column) -> Column:
    """The parts of an accepted message as ``array<struct<ms, x, y>>``."""
    return F.try_variant_get(v, "$.parts", PART_TYPE)


def time_ordered(parts: Column, nulls_last: bool = True) -> Column:
    """Parts sorted by ms; equal ms keep their array order, null ms go last."""
    keyed = F.transform(
        parts,
        lambda p, i: F.struct(
            p["ms"].isNull().alias("_null"), p["ms"].alias("ms"), i.alias("_i"), p["x"].alias("x"), p["y"].alias("y")
        ),
    )
    ordered = F.array_sort(keyed)
    return F.transform(ordered, lambda p: F.struct(p["ms"].alias("ms"), p["x"].alias("x"), p["y"].alias("y")))


def stable_id(key: Column | str) -> Column:
    """A UUID-shaped id derived from a message key: equal keys give equal ids,
    different keys differ (SHA-256), and reruns reproduce it."""
    c = F.col(key) if isinstance(key, str) else key
    h = F.sha2(c.cast("string"), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
