"""Skill profiles, and the expressions that match a posting's text against them."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_except, floor, inline, lit, transform

from jobatlas.functions.columns import typed_literal
from jobatlas.functions.terms import find_term_groups


class Skill(NamedTuple):
    """A skill's keyword and its aliases."""

    skill_id: int
    keyword: str
    aliases: tuple[str, ...] = ()

    @property
    def terms(self) -> tuple[str, ...]:
        return tuple(filter(None, (self.keyword, *self.aliases)))


@dataclass(frozen=True)
class SkillProfile:
    """An ordered list of skills.

    Matches are represented as arrays of zero-based indices into the list (`slots`). Indices are
    cheaper to shuffle than names and distinguish skills that share a name.
    """

    skills: tuple[Skill, ...] = ()

    def __len__(self) -> int:
        return len(self.skills)

    @classmethod
    def chained(cls, profiles: Iterable["SkillProfile"]) -> "SkillProfile":
        """Concatenate profiles so they can all be matched in a single scan of the text."""
        return cls(tuple(skill for profile in profiles for skill in profile.skills))

    @property
    def keywords(self) -> list[str]:
        return [skill.keyword for skill in self.skills]

    @property
    def terms(self) -> list[str]:
        """All keywords and aliases, lowercased."""
        return sorted({term.lower() for skill in self.skills for term in skill.terms})

    def slots_in(self, *text_cols: Column | str) -> Column:
        """Return the indices of the skills found in `text_cols` (default: title and description)."""
        text_cols = text_cols or ("jobTitle", "jobDescription")
        return find_term_groups(text_cols, [skill.terms for skill in self.skills])

    def other_slots(self, indices: Column | str) -> Column:
        """Return the profile's skill indices that are not in `indices`."""
        return array_except(
            typed_literal(list(range(len(self))), "array<int>"), indices
        )

    def keywords_at(self, indices: Column | str) -> Column:
        """Return the keywords of the skills at `indices`."""
        keywords = typed_literal(self.keywords, "array<string>")
        return transform(indices, lambda index: keywords[index])

    def score(self, match_count: Column) -> Column:
        """Return the match score for `match_count` matched skills, or null if the profile is empty."""
        if not self.skills:
            return lit(None).cast("double")
        return percentage(match_count, lit(len(self))).cast("double")

    def each_skill(self) -> Column:
        """Return a generator column that emits one row per skill, with slot, skill_id and keyword."""
        rows = [
            {"slot": index, "skill_id": skill.skill_id, "keyword": skill.keyword}
            for index, skill in enumerate(self.skills)
        ]
        return inline(
            typed_literal(
                rows, "array<struct<slot:int,skill_id:bigint,keyword:string>>"
            )
        )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, rounding half up."""
    return floor(part * 100 / total + 0.5)


# The skills that postings are scored against unless the caller specifies another profile.
DEFAULT_PROFILE = SkillProfile(
    (
        Skill(1, "Python"),
        Skill(2, "SQL", ("PostgreSQL", "MySQL")),
        Skill(3, "PySpark", ("Spark", "Apache Spark")),
        Skill(4, "Databricks", ("Azure Databricks",)),
        Skill(5, "Git", ("GitHub", "GitLab")),
        Skill(6, "Machine Learning", ("ML",)),
        Skill(7, "Azure", ("Microsoft Azure",)),
        Skill(8, "C++"),
    )
)
