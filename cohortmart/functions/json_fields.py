"""Column expressions that read fields out of a parsed JSON record (VARIANT).

Records are parsed once with ``try_parse_json``; every field is then read
from the binary variant without re-parsing text. A key's presence, a JSON
``null`` and a value are three different things here:

* ``field(v, path)`` is SQL NULL when the key is absent;
* ``text(v, path)`` is SQL NULL when the key is absent or JSON ``null``;
  otherwise it is the value as text (numbers in decimal notation, strings
  verbatim, objects and arrays as JSON), which is then converted with
  ``try_cast`` so that strings holding numbers convert the same way as
  numbers, and booleans, objects or junk become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import strict_date


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def kind(value: Column) -> Column:
    """Upper-case JSON kind of a variant: STRING, VOID (null), OBJECT<..>, ARRAY<..>, BIGINT, ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return kind(value).startswith("ARRAY")


def is_string_or_null(value: Column) -> Column:
    return kind(value).isin("STRING", "VOID")


def to_money(t: Column) -> Column:
    """DECIMAL(18,6), half-up beyond six decimals; NULL if not a number."""
    return t.try_cast("decimal(18,6)")


def to_double(t: Column) -> Column:
    """DOUBLE; NULL if not a decimal number (a cast alone takes "1.5d", "NaN" and "Infinity" too)."""
    return F.when(t.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), t.try_cast("double"))


def to_whole(t: Column, dtype: str = "bigint") -> Column:
    """Integral value; fractions round half away from zero; NULL if not a number or out of range."""
    return F.round(t.try_cast("decimal(38,18)"), 0).try_cast(dtype)


def to_date(t: Column) -> Column:
    return strict_date(t)


def name(v: Column, path: str) -> Column:
    """A name field verbatim; JSON null or "" give NULL."""
    t = F.try_variant_get(v, path, "string")
    return F.when(t != "", t)
