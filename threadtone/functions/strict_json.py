"""Strict parsing of JSON objects.

``from_json`` alone is too permissive for validation: it ignores trailing text, coerces numbers to
strings and cannot distinguish a missing member from a null one. Strings and nulls are therefore tagged with a
marker before parsing, and every member is read as text that encodes its JSON type: ``'abc`` is a string,
``null'`` is null, and any other value is left as written.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

from threadtone.functions.binding import let

_MARKER = "'"
# An unpaired surrogate has no UTF-8 encoding. It ends the match, so it falls outside the quotes and parsing fails.
_ESCAPE = r"\\(?:u[dD][89abAB]\w\w\\u[dD][c-fC-F]|(?!u[dD][89a-fA-F]).)"
_STRING_OR_NULL = rf'(?s)"([^"\\]*(?:{_ESCAPE}[^"\\]*)*+)"?|(null)(?=\s*[,}}\]])'

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, members: Iterable[str]) -> Column:
    """Parse ``text`` into a struct with the given ``members``; null unless it is exactly one strict JSON object.

    The text is wrapped in an array and followed by a sentinel, whose untagged key the input cannot forge.
    The sentinel is the second element only if the text contains exactly one value.
    """
    tagged = regexp_replace(text, _STRING_OR_NULL, f'"$2{_MARKER}$1"')
    wrapped = concat(lit('{"parts":['), tagged, lit(',{"closing":true}]}'))
    fields = ", ".join(f"`{_MARKER}{name}`: string" for name in members)
    parsed = from_json(
        wrapped,
        f"parts array<struct<{fields}, closing: boolean>>, corrupt string",
        _JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        return when(
            wrapper["corrupt"].isNull() & get(wrapper["parts"], 1)["closing"],
            get(wrapper["parts"], 0),
        )

    return let(parsed, unwrap)


def get_member(parsed: Column, name: str) -> Column:
    """Return a member of a parsed object, or SQL null if missing. For duplicate keys, the last value is used."""
    return parsed[_MARKER + name]


def is_null(member: Column) -> Column:
    """Check whether a member is missing or JSON null."""
    return member.isNull() | (member == f"null{_MARKER}")


def as_string(member: Column) -> Column:
    """Return a member's unescaped text, or null if it is not a JSON string."""
    return when(member.startswith(_MARKER), substr(member, lit(2)))


def as_integer(member: Column) -> Column:
    """Cast a member to bigint; null unless it is a 64-bit integer with no fraction or exponent."""
    return member.try_cast("bigint")


def as_strings(member: Column) -> Column:
    """Return a member's elements, or null unless it is an array containing only strings."""
    elements = transform(
        from_json(when(member.startswith("["), member), "array<string>"), as_string
    )
    return let(
        elements,
        lambda texts: when(forall(texts, lambda text: text.isNotNull()), texts),
    )
