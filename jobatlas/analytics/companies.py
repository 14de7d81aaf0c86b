"""Company dimension table and repost detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    mode,
    nullif,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from jobatlas.functions.columns import evaluate_once
from jobatlas.functions.text import extract_city, clean_title, company_key
from jobatlas.operators.components import find_component_roots
from jobatlas.operators.dedupe import get_latest_hits
from jobatlas.operators.groups import join_lookup, with_group_aggregates
from jobatlas.schemas import SCORE_COLUMN
from jobatlas.sources.outputs import overwrite_parquet
from jobatlas.sources.storage import materialize

# Low bits of company_id, reserved for resolving hash collisions between company keys.
_COLLISION_MASK = 0xFF


def companies(jobs: DataFrame) -> DataFrame:
    """Return one row per company, with its most frequent spelling and sector.

    The id is a hash of the company key, so it is stable across runs. Rare hash collisions are
    resolved by adding a sequence number.
    """
    keyed_jobs = jobs.withColumn(
        "company_key", evaluate_once(company_key("companyName"))
    ).dropna(subset="company_key")
    company_stats = keyed_jobs.groupBy("company_key").agg(
        mode("companyName", deterministic=True).alias("company_name"),
        mode(nullif("sector", lit("")), deterministic=True).alias("sector"),
        count("*").alias("postings"),
        avg(SCORE_COLUMN).alias("avg_match_score"),
    )
    key_hash = xxhash64("company_key").bitwiseAND(~_COLLISION_MASK)
    collision_index = (
        row_number().over(Window.partitionBy(key_hash).orderBy("company_key")) - 1
    )
    return company_stats.select(
        (key_hash + collision_index).alias("company_id"), *company_stats.columns
    )


def write_company_dimension(jobs: DataFrame, path: str) -> DataFrame:
    """Write `<path>/companies`, and `<path>/jobs` with company_id in place of name and sector.

    Returns the stored company dimension.
    """
    company_dim = overwrite_parquet(companies(jobs), f"{path}/companies")
    keyed_jobs = jobs.withColumn(
        "company_key", evaluate_once(company_key("companyName"))
    )
    company_ids = company_dim.select("company_key", "company_id")
    joined = join_lookup(
        keyed_jobs, company_ids, "company_key", spread_by="jobId", keep_unmatched=True
    )
    columns = [
        "company_id" if name == "companyName" else name
        for name in jobs.drop("sector").columns
    ]
    overwrite_parquet(joined.select(*columns), f"{path}/jobs")
    return company_dim


def group_reposts(hits: DataFrame) -> DataFrame:
    """Group reposts of the same role under different ids, returning jobId, group_id and group_size.

    A company's postings are linked, transitively, if they share a title and city or a description.
    To avoid a pairwise join, postings with the same match key point to an anchor, their minimum
    jobId, and connected components are computed over the anchors only.
    """
    # Hash the description to avoid shuffling the full text.
    description_hash = unhex(sha2(nullif("jobDescription", lit("")), 256))
    postings = materialize(
        get_latest_hits(hits.withColumn("digest", description_hash)).select(
            "jobId",
            company_key("companyName").alias("company"),
            lower(clean_title("jobTitle")).alias("title"),
            lower(extract_city("location")).alias("city"),
            "digest",
        )
    )
    match_keys = {
        "role_anchor": when(col("title") != "", struct("company", "title", "city")),
        "text_anchor": when(col("digest").isNotNull(), struct("company", "digest")),
    }
    for anchor_col, match_key in match_keys.items():
        keyed_postings = postings.withColumn(
            "trait", when(col("company").isNotNull(), match_key)
        )
        postings = with_group_aggregates(
            keyed_postings, "trait", "jobId", **{anchor_col: (F.min, "jobId")}
        )
    anchors = materialize(postings.select("jobId", "company", *match_keys))

    roots = find_component_roots(anchors, *match_keys, locality="company")
    nodes = anchors.select("jobId", coalesce(*match_keys, "jobId").alias("node"))
    nodes_with_roots = join_lookup(
        nodes, roots, "node", spread_by="jobId", keep_unmatched=True
    )
    grouped = nodes_with_roots.select(
        "jobId", coalesce("root", "node").alias("group_id")
    )
    return with_group_aggregates(
        grouped, "group_id", "jobId", group_size=(F.sum, lit(1))
    )
