"""Strict, typed access to JSON documents with no fixed schema.

`from_json` doesn't distinguish the number 5 from the string "5" and ignores trailing text, while
`parse_json` rejects objects with duplicate keys. `parse` therefore tags each scalar with its type,
encoding the string "5" as "|5" and the number 5 as "5|", before delegating to `from_json`. The
other functions accept the output of `parse` or any value nested in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(document: Column | str) -> Column:
    """Parse JSON into a type-tagged value; return null for malformed input or JSON null."""
    tagged = regexp_replace(document, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2|$1"')
    # The untagged "end" sentinel is the second item only if exactly one complete value precedes it.
    items = from_json(
        concat(lit("["), tagged, lit(',"end"]')), "array<string>", _STRICT_JSON_OPTIONS
    )
    return transform(array(items), lambda x: when(get(x, 1) == "end", get(x, 0)))[0]


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array in order, or null for non-arrays."""
    return from_json(when(value.startswith("["), value), "array<string>")


def members(value: Column) -> Column:
    """Return (key, value) structs in order, including duplicate keys, or null for non-objects."""
    entries = map_entries(
        from_json(when(value.startswith("{"), value), "map<string,string>")
    )
    return transform(
        entries,
        lambda e: struct(text(e["key"]).alias("key"), e["value"].alias("value")),
    )


def fields(value: Column, *keys: str) -> Column:
    """Return `keys` as a struct, or null for non-objects. Duplicate keys take the last value."""
    tagged_schema = ", ".join(f"`|{key}` string" for key in keys)
    output_schema = ", ".join(f"`{key}`: string" for key in keys)
    return from_json(when(value.startswith("{"), value), tagged_schema).cast(
        f"struct<{output_schema}>"
    )


def text(value: Column) -> Column:
    """Return the content of a JSON string, or null for non-strings."""
    return when(value.startswith("|"), substr(value, lit(2)))


def number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to `data_type`; return null on overflow or for non-numbers.

    Decimal types round to the nearest value. Integer types accept only integer literals.
    """
    literal = when(value.endswith("|"), substring_index(value, "|", 1))
    # Spark would expand every zero of a number such as 1e-999999999 when casting it to decimal.
    underflows = literal.rlike("[eE]") & (literal.cast("double") == 0)
    return when(underflows, "0.0").otherwise(literal).try_cast(data_type)
