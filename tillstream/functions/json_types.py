"""JSON type checks and coercions on Spark's variant type.

``try_parse_json`` keeps the JSON type of every value, which plain
``from_json`` with a fixed schema loses: it would turn the number 5 into the
text "5" and null the text "17" in an integer field. A document is cast once
to a struct of variant fields (null unless it is a JSON object; an absent
field is SQL null, a JSON null is a variant null), and each field's JSON type
is read once with ``schema_of_variant``: ``STRING``, ``BIGINT`` (an integer
token), ``DECIMAL(p,s)`` (a number with a fraction), ``DOUBLE`` (an exponent
or a very long number), ``BOOLEAN``, ``VOID`` (JSON null), ``ARRAY<...>`` or
``OBJECT<...>``. Checks and coercions then take the value and its type name,
so nothing is recomputed per check.

Two rule sets are offered:

* strict, for topic messages: a field must be absent, null or of its JSON
  type (strings, integer tokens within 64 bits, numbers, arrays of objects);
* lax, for submitted documents: a field must be present and non-null, and
  integers may also come as integral numbers, booleans or trimmed integer
  text, numbers as numeric text. NaN and infinities cannot occur in valid
  JSON, so such documents fail to parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.numbers import LONG_MAX, LONG_MIN, NUMERIC_TEXT, strip
from tillstream.schema import MONEY_SQL

# Integer text as a lax integer field accepts it: "17", " 17 ", "-3", "1.0".
INTEGRAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"

WIDE = "decimal(38,18)"


def parse(text: Column) -> Column:
    """The JSON text as a variant, or null when it is not exactly one valid JSON value.

    The parser ignores what follows the first value, so the text is read once
    as the only element of an array and once as a field: trailing text breaks
    at least one of the two.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(elements) == 1) & field.isNotNull(), F.get(elements, F.lit(0)))


def object_fields(v: Column, names: Sequence[str]) -> Column:
    """A struct of the named fields as variants; null unless ``v`` is a JSON object."""
    fields = ",".join(f"{n}:variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{fields}>")


def array_elements(v: Column) -> Column:
    """The elements of a JSON array as variants; null unless ``v`` is an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def kinds(s: Column, names: Sequence[str]) -> Column:
    """A struct with the JSON type name of each named field of ``s``."""
    return F.struct(*[kind(s[n]).alias(n) for n in names])


def kind(v: Column) -> Column:
    """The JSON type name of a value; ``INFINITE`` for a number too large for any numeric type, such as 1e999."""
    t = F.schema_of_variant(v)
    too_large = (t == "DOUBLE") & (F.abs(F.try_variant_get(v, "$", "double")) == float("inf"))
    return F.when(too_large, F.lit("INFINITE")).otherwise(t)


def is_number_kind(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | F.startswith(t, F.lit("DECIMAL"))


def is_missing(t: Column) -> Column:
    """Absent or JSON null."""
    return t.isNull() | (t == "VOID")


# ---------------------------------------------------------------- strict rules


def strict_ok(t: Column, expected: str) -> Column:
    """Absent, null, or of the expected JSON type (never null itself)."""
    if expected == "string":
        good = t == "STRING"
    elif expected == "integer":
        good = t == "BIGINT"
    elif expected == "number":
        good = is_number_kind(t)
    else:
        raise ValueError(expected)
    return F.coalesce(is_missing(t) | good, F.lit(True))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_money(v: Column) -> Column:
    """A JSON number rounded half away from zero to 4 places, as decimal(18,4)."""
    return F.round(F.try_variant_get(v, "$", WIDE), 4).try_cast(MONEY_SQL)


# ------------------------------------------------------------------ lax rules


def _wide(v: Column, t: Column, text_pattern: str) -> Column:
    text = strip(as_string(v))
    boolean = F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast(WIDE)
    return (
        F.when(is_number_kind(t), F.try_variant_get(v, "$", WIDE))
        .when(t == "BOOLEAN", boolean)
        .when(t == "STRING", F.when(text.rlike(text_pattern), text.try_cast(WIDE)))
    )


def lax_integer(v: Column, t: Column) -> Column:
    """The 64-bit integer a lax integer field accepts, else null.

    Integer tokens, integral numbers (``1.0``, ``1e3``), booleans (true is 1)
    and trimmed integer or integral-decimal text (``" 17 "``, ``"1.0"``) pass;
    fractions, other text (``"1e3"``), nulls and values beyond 64 bits fail.
    """
    d = _wide(v, t, INTEGRAL_TEXT)
    return F.when((d == F.floor(d)) & d.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), d).try_cast("bigint")


def lax_money(v: Column, t: Column) -> Column:
    """The amount a lax number field accepts, rounded half away from zero to
    4 places, else null. Numbers, booleans and trimmed numeric text pass;
    other text, nulls and amounts beyond decimal(18,4) fail."""
    return F.round(_wide(v, t, NUMERIC_TEXT), 4).try_cast(MONEY_SQL)


def lax_string(v: Column, t: Column) -> Column:
    """Text fields accept JSON strings only."""
    return F.when(t == "STRING", as_string(v))


def problem(t: Column, ok: Column, noun: str) -> Column:
    """Why a lax field fails, or null when it passes."""
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(~ok, F.lit(f"not {noun}"))
    )
