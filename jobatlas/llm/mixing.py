"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

All documents in a source have the same fractional sampling rate. Rounding each independently would
miss the source's target by many documents. Pivotal sampling (Deville and Tillé, 1998) instead pairs
two fractions and transfers mass, measured in words, between them until one reaches 0 or 1. The direction
is random and preserves both expected values. The other fraction advances to the next pairing in a tree
reduction over small groups, so only one document per source is left to round at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jobatlas.llm.columns import text_or_empty, split_on_whitespace
from jobatlas.operators.groups import join_lookup
from jobatlas.operators.ranking import with_range_partitioned_row_number
from jobatlas.sources.storage import materialize


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", lit(0).alias("corpus")).distinct()
    numbered = with_range_partitioned_row_number(
        sources, ["corpus"], [col("source").asc_nulls_last()], "place"
    )
    weight = lit([float(value) for value in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to sample, given `weights` (source, weight).

    The corpus word count is allocated to sources by weight. Each target is capped at `max_copies` times
    the source's size, and the excess is redistributed. A source's sampled word count differs from its
    target by at most half its largest document. The plan is deterministic for the same rows and seed.

    Returns doc_id, source, unit, size, source_size, target and copies, one row per row of `docs`.
    Null is treated as a regular source. Sources without a positive weight get no copies, and multiple
    weights for a source are summed. A null or empty text has size 0 and is rounded down. Rows with the
    same id, source and text form one sampling `unit` and are rounded as a single document. Other columns
    are ignored, and empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("The tree must merge at least two groups at each step")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _sampling_unit().alias("unit"),
            F.size(split_on_whitespace(text_or_empty())).alias("size"),
        )
    )
    doc_sizes = doc_sizes.withColumns(
        {"size": col("size").cast("long"), "origin": struct("unit.source")}
    )
    targets = _compute_source_targets(doc_sizes, weights, max_copies)
    doc_rates = join_lookup(doc_sizes, targets, "origin", spread_by="unit")
    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    extra_copies = _sample_extra_copies(
        doc_rates, max_source_docs, seed, fan_in
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    plan = doc_rates.join(extra_copies, "unit", "left")
    return plan.select(
        "doc_id", "unit.source", "unit", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `plan`, preserving all columns."""
    copy_counts = materialize(
        plan.filter(col("copies") > 0).select("unit", "copies").distinct()
    )
    joined = docs.select(struct("*").alias("row"), _sampling_unit().alias("unit")).join(
        copy_counts, "unit"
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_unit() -> Column:
    return struct(
        "source", xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("id")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Return each source's document count, word count, target word count and sampling `rate`."""
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = doc_sizes.groupBy("origin").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(
        totals.join(source_weights, "origin", "left").fillna(0, "weight")
    )
    size = col("source_size")
    weight = col("weight")

    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    words_per_weight = 0.0
    while True:
        is_capped = max_copies * size < words_per_weight * weight
        remaining_words = F.sum(size) - F.sum(
            when(is_capped, max_copies * size).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate

    target = least((max_copies * size).cast("double"), words_per_weight * weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "origin", "documents", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sample_extra_copies(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the units whose rate is rounded up to one extra copy. Group size is limited to roughly `fan_in`."""
    fraction = col("rate") - floor("rate")
    leaf_id = pmod(xxhash64("unit.id", lit(seed)), ceil(col("documents") / fan_in))
    eligible_docs = doc_rates.filter((fraction > 0) & (col("size") > 0))
    by_unit = eligible_docs.groupBy(
        "unit.source", "unit.id", leaf_id.alias("node"), fraction.alias("fraction")
    )
    candidate = struct(
        "id", "size", (col("size") * col("fraction")).alias("mass")
    ).alias("stake")
    candidates = by_unit.agg(F.sum("size").alias("size")).select(
        "source", "node", candidate
    )

    selections, width = [], max_source_docs
    while width > 1:
        groups = candidates.groupBy("source", "node").agg(
            sort_array(collect_list("stake")).alias("stakes")
        )
        sampled = materialize(
            groups.select(
                "source",
                "node",
                _pivotal_sample(col("stakes"), seed, len(selections)).alias("end"),
            )
        )
        selections.append(sampled.select("source", explode("end.raised").alias("id")))
        candidates = sampled.select(
            "source", floor(col("node") / fan_in).alias("node"), "end.stake"
        )
        width = -(-width // fan_in)

    # Round the last, unpaired fraction to the nearest integer. This halves the worst-case error of a random draw.
    result = candidates.filter(2 * col("stake.mass") >= col("stake.size")).select(
        "source", "stake.id"
    )
    for selection in selections:
        result = result.union(selection)
    return result.select(struct("source", "id").alias("unit"))


def _pivotal_sample(candidates: Column, seed: int, tree_level: int) -> Column:
    """Run sequential pivotal sampling, returning the selected ids (`raised`) and one undecided candidate (`stake`).

    A candidate's mass is its size times its inclusion probability. It is decided when the mass is 0 or its full size.
    """

    def merge(acc: Column, incoming: Column) -> Column:
        current = acc["stake"]
        total_mass = current["mass"] + incoming["mass"]

        def transfer(recipient: Column, donor: Column) -> Column:
            overflow = _sampling_state(
                donor,
                total_mass - recipient["size"],
                array_append(acc["raised"], recipient["id"]),
            )
            return when(total_mass >= recipient["size"], overflow).otherwise(
                _sampling_state(recipient, total_mass, acc["raised"])
            )

        upper = least(total_mass, current["size"])
        lower = greatest(total_mass - incoming["size"], lit(0.0))
        draw = (
            shiftrightunsigned(xxhash64(incoming["id"], lit(seed), lit(tree_level)), 11)
            / 2.0**53
        )
        return when(
            draw * (upper - lower) < current["mass"] - lower,
            transfer(current, incoming),
        ).otherwise(transfer(incoming, current))

    initial_state = _sampling_state(
        candidates[0], candidates[0]["mass"], array().cast("array<long>")
    )
    return aggregate(F.slice(candidates, 2, F.size(candidates)), initial_state, merge)


def _sampling_state(unit: Column, mass: Column, selected_ids: Column) -> Column:
    candidate = struct(
        unit["id"].alias("id"), unit["size"].alias("size"), mass.alias("mass")
    )
    return struct(candidate.alias("stake"), selected_ids.alias("raised"))
