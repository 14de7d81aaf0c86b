"""Query entry points for the models. Each trains on the tables in a data directory and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from jobatlas.learning.aliases import suggest_aliases
from jobatlas.learning.embeddings import (
    compute_embedding_scores,
    learn_embeddings,
    tokenize_listings,
)
from jobatlas.learning.required_skills import predict_skills
from jobatlas.learning.role_families import cluster_listings
from jobatlas.learning.seniority import predict_seniority
from jobatlas.sources.tables import TableReader


def semantic_skill_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each listing requires each skill, accounting for negation and paraphrases."""
    tables = TableReader(spark, data_dir)
    listings = tables.read_spread("board_listings")
    labels = tables.read("skill_labels")
    return predict_skills(listings, labels, tables.profile("default")).rows


def infer_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's seniority, predicted from its description when the rules cannot determine it."""
    return predict_seniority(
        TableReader(spark, data_dir).read_spread("board_listings")
    ).rows


def cluster_role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into six role families by their requested skills."""
    tables = TableReader(spark, data_dir)
    return cluster_listings(
        tables.read_spread("board_listings"), tables.profile("catalog")
    )


def embedding_match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's match score from the similarity of unsupervised word embeddings."""
    tables = TableReader(spark, data_dir)
    profile = tables.profile("default")
    tokenized = tokenize_listings(tables.read_spread("board_listings"), profile)
    return compute_embedding_scores(
        tokenized, profile, learn_embeddings(tokenized, profile)
    )


def suggest_skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for each tracked skill from words and phrases that descriptions use in similar contexts."""
    tables = TableReader(spark, data_dir)
    return suggest_aliases(
        tables.read_spread("board_listings"), tables.profile("catalog")
    )
