"""Queries that run each corpus operator with its production settings on the full tables in a directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from jobatlas.llm import (
    decontamination,
    line_dedup,
    personal_data,
    quality,
    recipe,
    simhash,
    toxicity,
    url_filter,
)
from jobatlas.llm.columns import text_or_empty
from jobatlas.llm.recipe import read_table
from jobatlas.llm.token_counts import with_token_counts
from jobatlas.llm.vocabulary import get_tokenizer_path
from jobatlas.sources.storage import new_work_path

DEDUPLICATED_LINES_SQL = (
    files(__package__) / "sql" / "deduplicated_lines.sql"
).read_text("utf-8")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a hash of those spans, and all PII spans."""
    pii_df = personal_data.with_personal_data(read_table(spark, sf_dir, "documents"))
    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rules that match its URL or its aliases."""
    rules_df = spark.createDataFrame(list(recipe.URL_RULES), url_filter.RULE_SCHEMA)
    classified_df = url_filter.classify_urls(
        read_table(spark, sf_dir, "pages"), rules_df
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_alias"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document so that every source meets its target."""
    plan_df = recipe.build_mix_plan(read_table(spark, sf_dir, "documents"))
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_shard_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's start offset, length and checksum."""
    return recipe.export_tokens(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and a hash of the remaining text."""
    hash_store = line_dedup.LineHashStore(spark, new_work_path(spark, "line-runs"))
    deduped_df = line_dedup.dedupe_lines(
        read_table(spark, sf_dir, "documents"), hash_store
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents to keep based on posterior quality, always rejecting very short or repetitive ones."""
    scored_df, _ = quality.score_quality(read_table(spark, sf_dir, "documents"))
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flag_cols = base_failed.alias("base_failed"), (~base_failed & col("kept")).alias(
        "kept"
    )
    return scored_df.select("doc_id", *count_cols, *flag_cols, "quality")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity scores."""
    leaks_df = decontamination.with_leaks(
        read_table(spark, sf_dir, "documents"),
        recipe.read_benchmark_items(spark, sf_dir),
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        *[
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in ("bm25", "question_overlap")
        ],
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = with_token_counts(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(recipe.TOKENIZER)
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    over_limit = col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = toxicity.with_toxicity(docs, recipe.train_toxicity_model(docs, sf_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
