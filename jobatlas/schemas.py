"""Schemas for postings in each layer and for the jobs' input tables.

Schemas are always explicit, because inference fails on empty input and on all-null fields.
Timestamps are `timestamp_ntz` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCORE_COLUMN = "keywordMatchScorePercentage"
KEYWORD_LIST_COLUMNS = ("matchedKeywords", "unmatchedKeywords")

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Select the columns of `schema` in order, filling missing ones with typed nulls, followed by `extra_cols`."""
    existing_cols = set(df.columns)
    select_exprs = [
        (
            f"`{field.name}`"
            if field.name in existing_cols
            else f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        )
        for field in schema
    ]
    return df.selectExpr(*select_exprs, *extra_cols)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return conform_to_schema(spark.range(1).limit(0), schema)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values, such as job arguments."""
    return spark.range(1, numPartitions=1).select(
        *[lit(v).alias(name) for name, v in values.items()]
    )


RAW_POSTING_SCHEMA = build_schema(
    jobId=STRING,
    jobTitle=STRING,
    companyName=STRING,
    location=STRING,
    experienceLevel=STRING,
    contractType=STRING,
    workType=STRING,
    sector=STRING,
    publishedAt=STRING,
    keywordMatchScorePercentage=DOUBLE,
    matchedKeywords=STRING_ARRAY,
    unmatchedKeywords=STRING_ARRAY,
    jobUrl=STRING,
    jobDescription=STRING,
)

_CLEANED_SCHEMA = build_schema(
    jobId=STRING,
    jobTitleClean=STRING,
    companyName=STRING,
    city=STRING,
    seniority=STRING,
    contractType=STRING,
    workType=STRING,
    sector=STRING,
    publishedAt=STRING,
)

PROCESSED_POSTING_SCHEMA = build_schema(
    _CLEANED_SCHEMA,
    keywordMatchScorePercentage=DOUBLE,
    matchedKeywords=STRING_ARRAY,
    unmatchedKeywords=STRING_ARRAY,
    jobUrl=STRING,
)

WAREHOUSE_JOB_SCHEMA = build_schema(
    _CLEANED_SCHEMA,
    keywordMatchScorePercentage=LONG,
    matchedKeywords=STRING,
    unmatchedKeywords=STRING,
    jobUrl=STRING,
    loaded_at_utc=STRING,
)

SEARCH_QUERY_SCHEMA = build_schema(
    keyword=STRING, location=STRING, publishedAt_window=STRING
)

_UNSCORED_POSTING_SCHEMA = StructType(
    [
        f
        for f in RAW_POSTING_SCHEMA
        if f.name not in (SCORE_COLUMN, *KEYWORD_LIST_COLUMNS)
    ]
)

TABLE_SCHEMAS = {
    "board_listings": build_schema(
        build_schema(listing_id=LONG), _UNSCORED_POSTING_SCHEMA
    ),
    "saved_searches": build_schema(
        search_id=LONG,
        keyword=STRING,
        location=STRING,
        published_window=STRING,
        max_items=IntegerType(),
        as_of=TIMESTAMP_NTZ,
    ),
    "skill_profiles": build_schema(
        skill_id=LONG, profile=STRING, keyword=STRING, aliases=STRING_ARRAY
    ),
    "skill_labels": build_schema(listing_id=LONG, required_skills=STRING_ARRAY),
    "seniority_rules": build_schema(
        rule_id=LONG, rule_set=STRING, applies_to=STRING, term=STRING, seniority=STRING
    ),
    "snapshot_files": build_schema(file_name=STRING, content=STRING),
    "snapshot_runs": build_schema(
        snapshot_id=LONG,
        ingested_at_utc=TIMESTAMP_NTZ,
        source=STRING,
        run_id=STRING,
        dataset_id=STRING,
        query=SEARCH_QUERY_SCHEMA,
        item_count=LONG,
    ),
    "raw_postings": build_schema(
        build_schema(hit_id=LONG, snapshot_id=LONG, ingested_at_utc=TIMESTAMP_NTZ),
        RAW_POSTING_SCHEMA,
    ),
    "processed_postings": build_schema(
        build_schema(row_id=LONG), PROCESSED_POSTING_SCHEMA
    ),
    "warehouse_jobs": WAREHOUSE_JOB_SCHEMA,
}
