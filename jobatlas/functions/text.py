"""Normalization of a posting's free-text fields: titles, locations and company names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
)

# Unicode White_Space and the separators U+001C to U+001F. Spark's `trim` and `\s` cover only a subset.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CHARACTER = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Emoji, arrows and other symbols that advertisers decorate titles with.
DECORATION = r"[\x{1F000}-\x{1FFFF}\x{2190}-\x{2BFF}]"

# Word characters: Unicode letters, numbers and the underscore.
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(strip(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITE_SPACE_CHARACTER}+", " "))


def clean_title(title: Column | str) -> Column:
    """Remove decorative symbols and extra whitespace so that titles group consistently. Null returns ''."""
    return normalize_whitespace(regexp_replace(null_to_empty(title), DECORATION, ""))


def extract_city(location: Column | str) -> Column:
    """Return the trimmed text before the first comma of a location. Null returns ''."""
    return strip(substring_index(null_to_empty(location), ",", 1))


def company_key(name: Column | str) -> Column:
    """Build a company key by normalizing the name's case and whitespace. A null or blank name returns null."""
    return nullif(lower(normalize_whitespace(name)), lit(""))


def posting_text() -> Column:
    """Concatenate a posting's title and description with a newline, or return '' if both are null."""
    return concat_ws("\n", "jobTitle", "jobDescription")


def sentences(text: Column | str) -> Column:
    """Split the text into sentences at line breaks and at '.', '!' or '?' followed by whitespace."""
    return split(null_to_empty(text), r"[.!?]\s+|[\r\n]+")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words in the text. Null returns an empty array."""
    words = regexp_extract_all(null_to_empty(text), lit(f"{WORD_CHARACTER}+"), 0)
    return array_distinct(transform(words, lambda word: lower(word)))
