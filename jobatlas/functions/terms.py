"""Case-insensitive, whole-word matching of literal terms.

A term matches only if it is not adjacent to a Unicode letter, number or underscore. `\\b` is not
sufficient: it finds no word boundary after 'C++' or before '.NET'.
"""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
    upper,
)

from jobatlas.functions.columns import typed_literal
from jobatlas.functions.text import WORD_CHARACTER, null_to_empty

# Java lookbehind counts UTF-16 code units, and a letter outside the Basic Multilingual Plane takes two.
WORD_START = f"(?<!{WORD_CHARACTER}{{1,2}})"
WORD_END = f"(?!{WORD_CHARACTER})"


def has_any_term(text: Column | str, terms: Collection[str]) -> Column:
    """Return whether the text contains any of the terms. Null text returns false."""
    return _pad_text(text).rlike(_build_mention_pattern(terms))


def find_term_groups(
    texts: Sequence[Column | str], groups: Sequence[Iterable[str]]
) -> Column:
    """Return the sorted indexes of the groups with a matching term in any of the texts; never null.

    Each text is scanned once, regardless of the number of terms. The scan does not consume terms, so
    matches may overlap: 'Azure Databricks' also yields 'Azure' and 'Databricks'.
    """
    groups_by_term = defaultdict(set)
    for index, terms in enumerate(groups):
        for term in filter(None, terms):
            groups_by_term[term].add(index)
    pattern = lit(_build_mention_pattern(groups_by_term))
    mentions = concat(
        *[regexp_extract_all(_pad_text(text), pattern, 1) for text in texts]
    )
    lookup = typed_literal(_groups_by_mention(groups_by_term), "map<string,array<int>>")
    matched_groups = transform(
        array_distinct(mentions), lambda term: lookup[fold_case_column(term)]
    )
    return sort_array(array_distinct(flatten(array_compact(matched_groups))))


def tokens(
    text: Column | str, terms: Collection[str] = (), punctuation: bool = False
) -> Column:
    """Tokenize the text into lowercase words, keeping each term as one token. Null returns an empty array.

    With `punctuation`, each remaining non-whitespace character and each line break is also a token.
    """
    punctuation_pattern = r"|[^\s\p{Z}]|\n" if punctuation else ""
    term_pattern = (
        f"{_build_first_char_pattern(terms)}(?={_build_alternation_pattern(terms)}){WORD_START}{_build_alternation_pattern(terms)}{WORD_END}|"
        if terms
        else ""
    )
    return regexp_extract_all(
        lower(null_to_empty(text)),
        lit(f"{term_pattern}{WORD_CHARACTER}+{punctuation_pattern}"),
        0,
    )


def _pad_text(text: Column | str) -> Column:
    return concat(lit(" "), null_to_empty(text))


def _build_mention_pattern(terms: Collection[str]) -> str:
    """Build a regex that consumes the delimiter before a term in `_pad_text` output and captures the term.

    Cheap ASCII checks run before the Unicode ones, which cuts scan time by more than half.
    """
    return rf"\W{_build_first_char_pattern(terms)}(?=({_build_alternation_pattern(terms)}){WORD_END}){WORD_START}"


def _build_first_char_pattern(terms: Collection[str]) -> str:
    """Build a lookahead that rejects ASCII characters that no term starts with."""
    first_chars = {_fold_case(term[0]) for term in terms if term}
    return f"(?=[^{''.join(re.escape(char) for char in string.printable if char.lower() not in first_chars)}])"


def _build_alternation_pattern(terms: Collection[str]) -> str:
    """Build a regex alternation, grouped by first character, that prefers the longest matching term."""
    suffixes_by_char = defaultdict(list)
    first_chars = {}
    for term in sorted(set(filter(None, terms)), key=lambda term: (-len(term), term)):
        first_char = first_chars.setdefault(_fold_case(term[0]), term[0])
        suffixes_by_char[first_char].append(re.escape(term[1:]))
    branches = [
        f"{re.escape(first_char)}(?:{'|'.join(suffixes)})"
        for first_char, suffixes in suffixes_by_char.items()
    ]
    return f"(?iu:{'|'.join(branches)})" if branches else "(?!)"


def _groups_by_mention(groups_by_term: dict[str, set[int]]) -> dict[str, list[int]]:
    """Map each case-folded term to its own groups and those of the terms that are whole-word prefixes of it."""
    groups_by_folded_term = defaultdict(set)
    for term, indexes in groups_by_term.items():
        groups_by_folded_term[_fold_case(term)] |= indexes
    lookup = {}
    for term, indexes in groups_by_folded_term.items():
        prefixes = [
            term[:i] for i, char in enumerate(term) if not _is_word_character(char)
        ]
        lookup[term] = sorted(
            indexes.union(
                *(groups_by_folded_term.get(prefix, ()) for prefix in prefixes)
            )
        )
    return lookup


def _is_word_character(char: str) -> bool:
    return char == "_" or unicodedata.category(char)[0] in "LN"


def _fold_case(term: str) -> str:
    """Case-fold a term. Dotted I (U+0130) is replaced first because it would lowercase to two code points."""
    return term.replace("İ", "I").upper().lower()


def fold_case_column(term: Column) -> Column:
    return lower(upper(replace(term, lit("İ"), lit("I"))))
