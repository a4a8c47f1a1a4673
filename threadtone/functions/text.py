"""Text tokenization for the scorers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    replace,
    translate,
    when,
)

# A model's maximum input length, and the sentinel value that disables truncation.
MAX_TOKENS = 512
NO_TOKEN_LIMIT = 0

# Unicode White_Space plus the separators U+001C to U+001F, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LOWER_TO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split ``text`` on whitespace into non-empty tokens."""
    return _extract_matches(text, f"[^{WHITE_SPACE}]+")


def letter_tokens(text: Column, max_tokens: int = MAX_TOKENS) -> Column:
    """Tokenize into lowercase runs of ASCII letters, keeping the first ``max_tokens`` (all for ``NO_TOKEN_LIMIT``)."""
    for letter in _LOWER_TO_ASCII:
        text = replace(text, lit(letter), lit(" "))
    tokens = _extract_matches(lower(text), "[a-z]+")
    return tokens if max_tokens == NO_TOKEN_LIMIT else F.slice(tokens, 1, max_tokens)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; null on overflow or any other input."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
