"""Join-based whole-word matching against a terms table of any size.

`functions.terms` compiles a single term list into the query plan, which is faster but only suits short lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
)

from jobatlas.functions.terms import WORD_START, fold_case_column
from jobatlas.functions.text import WORD_CHARACTER
from jobatlas.operators.groups import join_lookup


def join_terms(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Join `df` to `terms`, returning one row per whole-word occurrence of `term` and dropping `text_col`.

    A snippet long enough for the longest term is extracted at each candidate start position, so full
    texts are never shuffled. The join key is the first token (word or symbol) of the snippet and term.
    Matching is case-insensitive, and null or empty terms and texts never match.
    """
    valid_terms = terms.filter(col("term") != "")
    max_length, term_count = valid_terms.agg(F.max(length("term")), count("*")).first()
    snippets = regexp_extract_all(
        text_col, lit(f"(?s){WORD_START}(?=(.{{1,{(max_length or 0) + 1}}}))."), 1
    )
    snippets_df = (
        df.withColumn("_snippet", explode(snippets))
        .drop(text_col)
        .withColumn("_opening", _opening("_snippet"))
    )
    candidates_df = join_lookup(
        snippets_df,
        valid_terms.withColumn("_opening", _opening("term")),
        "_opening",
        term_count,
        spread_by="_snippet",
    )

    term_length = length("term")
    prefix_matches = fold_case_column(
        left("_snippet", term_length)
    ) == fold_case_column(col("term"))
    ends_at_word_boundary = ~substr("_snippet", term_length + 1, lit(1)).rlike(
        WORD_CHARACTER
    )
    return candidates_df.filter(prefix_matches & ends_at_word_boundary).drop(
        "_snippet", "_opening"
    )


def _opening(text_col: str) -> Column:
    return fold_case_column(
        regexp_extract(text_col, f"(?s)^(?:{WORD_CHARACTER}+|.)", 0)
    )
