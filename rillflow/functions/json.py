"""Strict parsing of JSON text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, members: str) -> Column:
    """The named ``members`` of a text that is one JSON object and nothing else, or null.

    Members of another type than declared are null without affecting the others, so a nested object
    held as text isn't taken for an object. The later value of a repeated member counts.
    """
    return _parse_one(value, f"struct<{members}>", "}")


def parse_array(value: Column, element: str = "string") -> Column:
    """The elements of a text that is one JSON array and nothing else, or null."""
    return _parse_one(value, f"array<{element}>", "]")


def _parse_one(value: Column, kind: str, end: str) -> Column:
    def parse(text: Column) -> Column:
        # Inside brackets, text after the value makes the whole invalid or a second element.
        parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", _STANDARD)
        closed = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit(end))
        return once(parsed, lambda found: F.when((F.size(found) == 1) & closed, found[0]))
    return once(value, parse)


def text_member(member: Column) -> Column:
    """A member declared as ``variant``, if it is a JSON string; null for any other type."""
    return once(member, lambda m: F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
