"""Seniority classification using ordered rules on a posting's title and the board's experience level."""

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from jobatlas.functions.terms import has_any_term
from jobatlas.functions.text import fold

UNSPECIFIED = "unspecified"
STATED_SENIORITIES = ("junior", "mid", "senior")
SENIORITIES = (*STATED_SENIORITIES, UNSPECIFIED)

# Title keywords for each seniority, in order of precedence.
TITLE_WORDS = {
    "senior": ("senior", "staff", "principal", "lead", "expert", "architect"),
    "junior": ("junior", "graduate", "intern", "entry"),
    "mid": ("mid", "associate"),
}

# The board's experience levels that map to a seniority.
EXPERIENCE_LEVELS = {
    "junior": ("entry level", "internship"),
    "mid": ("associate", "mid-senior level"),
    "senior": ("director",),
}


class Rule(NamedTuple):
    """Assigns `seniority` when `term` matches a whole word in the 'title' or the entire 'level'."""

    applies_to: str
    term: str
    seniority: str


def _build_rules(
    applies_to: str, terms: dict[str, tuple[str, ...]]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(applies_to, term, seniority)
        for seniority in terms
        for term in terms[seniority]
    )


TITLE_RULES = _build_rules("title", TITLE_WORDS)
LEVEL_RULES = _build_rules("level", EXPERIENCE_LEVELS)

# Title rules take precedence because the board leaves the level blank on about a third of all postings.
DEFAULT_RULES = TITLE_RULES + LEVEL_RULES


def seniority_of(
    title: Column | str = "jobTitle",
    level: Column | str = "experienceLevel",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> Column:
    """Return the seniority of the first matching rule, or 'unspecified' if none match.

    Pass the raw title: cleaning merges words that are separated only by an emoji.
    """
    return _first_match(title, level, rules, lambda rule: rule.seniority, UNSPECIFIED)


def deciding_field(
    title: Column | str = "jobTitle",
    level: Column | str = "experienceLevel",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> Column:
    """Return the field used by the first matching rule: 'title', 'level' or 'none'."""
    return _first_match(title, level, rules, lambda rule: rule.applies_to, "none")


def _first_match(
    title: Column | str,
    level: Column | str,
    rules: Sequence[Rule],
    get_label: Callable[[Rule], str],
    fallback: str,
) -> Column:
    """Return the first matching rule's label. Consecutive rules with the same field and label share a condition."""
    branches = []
    for (field, label), group in groupby(
        rules, lambda rule: (rule.applies_to, get_label(rule))
    ):
        terms = [rule.term for rule in group if rule.term]
        if field == "title":
            branches.append(when(has_any_term(title, terms), label))
        elif field == "level":
            branches.append(
                when(fold(level).isin([term.lower() for term in terms]), label)
            )
    return coalesce(*branches, lit(fallback))
