"""Suggest skill aliases: words and phrases that job descriptions use in the same contexts as a skill.

A phrase must meet two criteria. First, it appears between the words and punctuation that typically
surround known skills. Second, its co-occurrence pattern resembles that of a specific skill: it occurs
with the same other skills, but not with the skill itself, because it substitutes for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    lead,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    replace,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from jobatlas.functions.columns import typed_literal, evaluate_once
from jobatlas.functions.skills import SkillProfile
from jobatlas.functions.terms import tokens
from jobatlas.functions.text import WORD_CHARACTER, company_key, fold
from jobatlas.operators.dedupe import dedupe_listings
from jobatlas.operators.groups import join_lookup
from jobatlas.operators.ranking import (
    first_per_key,
    with_range_partitioned_row_number,
    top_per_key,
)
from jobatlas.schemas import create_single_row_df
from jobatlas.sources.storage import materialize

# Additive smoothing for observed and expected counts, to suppress spurious associations for rare phrases.
SMOOTHING = 5

# Like punctuation, a word is a phrase boundary if a skill directly precedes or follows it at least this often.
MIN_BOUNDARY_RATE = 0.1

# Skills occur in varied frames (surrounding token pairs). A phrase with over this share in one frame is boilerplate.
MAX_FRAME_SHARE = 0.5

# A phrase's co-occurrence count with its skill must be at least this many standard deviations below the expected count.
MIN_AVOIDANCE = 2

_ANY_SKILL = -1


def suggest_aliases(
    listings: DataFrame,
    catalog: SkillProfile,
    per_skill: int | None = None,
    min_companies: int = 3,
    min_fit: float = 0.2,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return new `candidate` aliases for each skill, ranked by `similarity`, with their listing counts.

    All qualifying candidates are returned unless `per_skill` sets a limit. A phrase's fit measures how
    often its surrounding tokens are adjacent to skills, averaged over its occurrences.
    """
    # Remove the advertiser's own name, such as 'Acme R&D', so it is not treated as a skill or a candidate.
    text = replace(
        lower("jobDescription"), coalesce(fold("companyName"), lit("")), lit(" ")
    )
    # Append a sentinel slot to every listing, so that per-slot counts also include the totals.
    slots = array_append(catalog.slots_in(text), _ANY_SKILL).alias("slots")
    tokens_col = tokens(text, catalog.terms, punctuation=True).alias("tokens")
    tokenized = listings.select(
        "listing_id", company_key("companyName").alias("company"), slots, tokens_col
    )
    tokenized = materialize(dedupe_listings(tokenized))

    occurrences = materialize(_extract_candidate_phrases(tokenized, catalog))
    support = occurrences.groupBy("candidate").agg(
        count_distinct("company").alias("companies"), avg("fit").alias("fit")
    )
    frame_counts = (
        occurrences.groupBy("candidate", "frame").count().groupBy("candidate")
    )
    non_boilerplate = frame_counts.agg(
        (F.max("count") <= MAX_FRAME_SHARE * F.sum("count")).alias("varied")
    ).filter("varied")
    meets_thresholds = (col("companies") >= min_companies) & (col("fit") >= min_fit)
    eligible = support.filter(meets_thresholds).join(non_boilerplate, "candidate")
    similarities = _compute_skill_similarity(
        occurrences.join(eligible, "candidate", "left_semi"), tokenized, catalog
    )

    best_matches = first_per_key(
        similarities, ["candidate"], [desc("similarity"), "skill_id"]
    )
    best_matches = best_matches.filter(col("similarity") >= min_similarity)
    order_by = [desc("similarity"), "candidate"]
    if per_skill is None:
        ranked = with_range_partitioned_row_number(
            best_matches, ["skill_id"], order_by, "position"
        )
    else:
        ranked = top_per_key(best_matches, ["skill_id"], order_by, per_skill)
    return ranked.select(
        "skill_id",
        "keyword",
        col("position").cast("int"),
        "candidate",
        "similarity",
        "listings",
    )


def _extract_candidate_phrases(
    tokenized: DataFrame, catalog: SkillProfile
) -> DataFrame:
    """Extract each word sequence, of any length, between two boundary tokens as a `candidate` with `fit` and `frame`.

    Returns one row per listing and candidate, with the listing's `company` and `slots`.
    """
    token, position = col("token"), col("at")
    exploded = tokenized.select(
        "listing_id", "tokens", posexplode("tokens").alias("at", "token")
    )

    def skill_rate(offset: int) -> Column:
        return avg(
            coalesce(
                get("tokens", position + offset).isin(catalog.terms), lit(False)
            ).cast("double")
        )

    rates = materialize(
        exploded.groupBy("token").agg(
            skill_rate(1).alias("opens"), skill_rate(-1).alias("closes")
        )
    )
    is_skill_adjacent = greatest("opens", "closes") >= MIN_BOUNDARY_RATE
    is_boundary = (
        token.isin(catalog.terms) | ~token.rlike(WORD_CHARACTER) | is_skill_adjacent
    )
    boundaries = join_lookup(
        exploded.drop("tokens"),
        rates.filter(is_boundary),
        "token",
        spread_by="listing_id",
    )

    window = Window.partitionBy("listing_id").orderBy("at")
    length = lead("at").over(window) - position - 1
    fit = sqrt(col("opens") * lead("closes").over(window))
    frame = xxhash64(token, lead(token).over(window)).alias("frame")
    spans = boundaries.select(
        "listing_id", "at", length.alias("length"), fit.alias("fit"), frame
    ).filter("length > 0")
    candidate = array_join(F.slice("tokens", position + 2, col("length")), " ")
    # Force a sort-merge join: Spark estimates size from the compressed source text and would broadcast all listings.
    phrases = spans.join(tokenized.hint("merge"), "listing_id").withColumn(
        "candidate", evaluate_once(candidate)
    )
    new_phrases = phrases.filter(~col("candidate").isin(catalog.terms)).groupBy(
        "listing_id", "company", "slots", "candidate"
    )
    return new_phrases.agg(avg("fit").alias("fit"), F.min("frame").alias("frame")).drop(
        "listing_id"
    )


def _compute_skill_similarity(
    occurrences: DataFrame, tokenized: DataFrame, catalog: SkillProfile
) -> DataFrame:
    """Compute the cosine similarity of association vectors for each phrase and its negatively associated skills."""
    slot_counts = dict(
        tokenized.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .collect()
    )
    total_listings = slot_counts.get(_ANY_SKILL, 1)
    skill_freqs = typed_literal(
        [slot_counts.get(slot, 0) / total_listings for slot in range(len(catalog))],
        "array<double>",
    )

    def observed(slot: Column) -> Column:
        return coalesce(col("together")[slot], lit(0))

    def expected(slot: Column) -> Column:
        return skill_freqs[slot] * col("listings")

    def with_associations(df: DataFrame, key: str) -> DataFrame:
        counts = (
            df.select(key, explode("slots").alias("beside"))
            .groupBy(key, "beside")
            .count()
        )
        counts_by_slot = map_from_entries(collect_list(struct("beside", "count")))
        cooccurrences = counts.groupBy(key).agg(counts_by_slot.alias("together"))
        associations = transform(
            skill_freqs,
            lambda _, slot: log(
                (observed(slot) + SMOOTHING) / (expected(slot) + SMOOTHING)
            ),
        )
        return cooccurrences.withColumn(
            "listings", col("together")[_ANY_SKILL]
        ).withColumn("associations", associations)

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    # Exclude self-co-occurrence, so a skill is negatively associated with itself just as its aliases are.
    mentions = tokenized.select(explode("slots").alias("slot"), "slots")
    mentions = mentions.withColumn("slots", array_remove("slots", col("slot")))
    skills = with_associations(mentions, "slot").select(
        "slot", col("associations").alias("skills_own")
    )
    skills = skills.join(
        create_single_row_df(tokenized.sparkSession).select(catalog.each_skill()),
        "slot",
    )

    def slot_if_underrepresented(_: Column, slot: Column) -> Column:
        return when(
            try_divide(expected(slot) - observed(slot), sqrt(expected(slot)))
            >= MIN_AVOIDANCE,
            slot,
        )

    phrases = with_associations(occurrences, "candidate").withColumn(
        "slot", explode(transform(skill_freqs, slot_if_underrepresented))
    )
    norm_product = sqrt(
        dot("associations", "associations") * dot("skills_own", "skills_own")
    )
    similarity = F.round(try_divide(dot("associations", "skills_own"), norm_product), 4)
    pairs = join_lookup(phrases, skills, "slot", len(catalog))
    return pairs.select(
        "candidate", "listings", "skill_id", "keyword", similarity.alias("similarity")
    )
