"""Conversions of match scores and keyword lists between storage layers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, concat_ws, split, when

from jobatlas.functions.columns import as_column
from jobatlas.functions.text import null_to_empty

_BIGINT_UPPER_BOUND = float(2**63)


def join_keywords(keywords: Column | str) -> Column:
    """Join keywords with '|'. Null elements are skipped, and a null array returns ''."""
    return concat_ws("|", keywords)


def split_keywords(text: Column | str) -> Column:
    """Split on '|' and drop empty strings, preserving order and duplicates. Null returns an empty array."""
    return array_remove(split(null_to_empty(text), r"\|"), "")


def truncate_score(score: Column | str) -> Column:
    """Truncate a score toward zero. Return null if it is null, NaN or overflows a bigint."""
    score = as_column(score)
    return when(score < _BIGINT_UPPER_BOUND, score.try_cast("long"))


def finite_score(score: Column | str) -> Column:
    """Replace NaN and infinite scores with null to exclude them from averages."""
    return when(F.abs(score) < float("inf"), as_column(score))
