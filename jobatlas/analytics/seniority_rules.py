"""Reports on the quality of the seniority rules and the impact of changing them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from jobatlas.functions.columns import typed_literal
from jobatlas.functions.seniority import (
    LEVEL_RULES,
    STATED_SENIORITIES,
    TITLE_RULES,
    UNSPECIFIED,
    seniority_of,
)
from jobatlas.functions.text import distinct_words, fold
from jobatlas.operators.dedupe import get_latest_hits
from jobatlas.operators.groups import join_lookup
from jobatlas.operators.term_join import join_terms
from jobatlas.sources.storage import materialize


def compare_title_and_level(hits: DataFrame) -> DataFrame:
    """Cross-tabulate postings by the seniority derived from the title and from the experience level."""
    pair_counts = (
        _count_by_title_and_level(hits)
        .groupBy(
            seniority_of(rules=TITLE_RULES).alias("from_title"),
            seniority_of(rules=LEVEL_RULES).alias("from_level"),
        )
        .agg(F.sum("postings").alias("postings"))
    )
    title = col("from_title")
    level = col("from_level")
    # There are at most 16 pairs, so an unpartitioned window is safe.
    total_postings = F.sum("postings").over(Window.partitionBy())
    return pair_counts.withColumns(
        {
            "share": col("postings") / total_postings,
            "conflict": (title != level)
            & (title != UNSPECIFIED)
            & (level != UNSPECIFIED),
        }
    )


def compute_rule_impact(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Count postings by old and new seniority for each rule set in `rules`."""
    title_and_level = struct("jobTitle", "experienceLevel").alias("wording")
    baseline = materialize(
        _count_by_title_and_level(hits).select(
            title_and_level, seniority_of().alias("old_seniority"), "postings"
        )
    )
    title_matches = join_terms(
        baseline.withColumn("title", col("wording.jobTitle")),
        "title",
        rules.filter(col("applies_to") == "title"),
    )
    level_rules = rules.filter(
        (col("applies_to") == "level") & (col("term") != "")
    ).withColumn("term", lower("term"))
    normalized_levels = baseline.withColumn("term", fold("wording.experienceLevel"))
    level_matches = join_lookup(
        normalized_levels, level_rules, "term", spread_by="wording"
    )
    first_match = min_by("seniority", "rule_id").alias("new_seniority")
    classified = (
        title_matches.unionByName(level_matches)
        .groupBy("rule_set", *baseline.columns)
        .agg(first_match)
    )

    # For each rule set, count all postings as unspecified, then subtract those that match a rule.
    totals = typed_literal(
        dict(baseline.groupBy("old_seniority").sum("postings").collect()),
        "map<string,bigint>",
    )
    initial_counts = (
        rules.select("rule_set")
        .distinct()
        .select("rule_set", explode(totals).alias("old_seniority", "postings"))
    )
    deductions = classified.select("rule_set", "old_seniority", -col("postings"))
    transitions = (
        initial_counts.union(deductions)
        .withColumn("new_seniority", lit(UNSPECIFIED))
        .unionByName(classified.drop("wording"))
    )
    net_counts = transitions.groupBy("rule_set", "old_seniority", "new_seniority").agg(
        F.sum("postings").alias("postings")
    )
    return net_counts.filter(col("postings") > 0)


def find_unclassified_words(hits: DataFrame) -> DataFrame:
    """Return the title words of unclassified postings, each with its most common stated seniority."""
    words = _count_by_title_and_level(hits).withColumn("seniority", seniority_of())
    words = words.withColumn("word", explode(distinct_words("jobTitle")))

    def count_postings(seniority: str) -> Column:
        return F.sum(when(col("seniority") == seniority, col("postings")))

    seniority_counts = {
        name: count_postings(name) for name in sorted(STATED_SENIORITIES)
    }
    max_count = greatest(*seniority_counts.values())
    most_common = coalesce(
        *[when(count == max_count, name) for name, count in seniority_counts.items()]
    )
    word_counts = words.groupBy("word").agg(
        F.sum("postings").alias("postings"),
        count_postings(UNSPECIFIED).alias("unspecified_postings"),
        most_common.alias("usual_seniority"),
    )
    return word_counts.filter(col("unspecified_postings") > 0)


def _count_by_title_and_level(hits: DataFrame) -> DataFrame:
    """Count postings by latest title and level, so rules are evaluated once per distinct pair."""
    return (
        get_latest_hits(hits)
        .groupBy("jobTitle", "experienceLevel")
        .agg(F.count("*").alias("postings"))
    )
