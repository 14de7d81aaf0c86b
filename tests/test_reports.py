"""Tests for reports that have no exact SQL reference and for persisted report outputs."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from jobatlas import catalog
from jobatlas.analytics import (
    companies,
    estimates,
    history,
    profiles,
    queries,
    skill_demand,
)
from jobatlas.functions.skills import DEFAULT_PROFILE
from jobatlas.sources.outputs import read_parquet
from jobatlas.sources.tables import TableReader
from tests.helpers import (
    assert_matches_sql,
    at,
    connect_duckdb,
    frame,
    get_physical_plan,
    rows,
)


def run_reference_sql(sql: str, folder: str) -> list[tuple]:
    return connect_duckdb(folder).execute(catalog.expand_sql(sql)).fetchall()


def test_company_dimension_uses_most_frequent_name_and_sector(spark, data_dir):
    reference_sql = """
        SELECT company_key, first(companyName ORDER BY name_uses DESC, companyName) AS company_name,
               first(sector ORDER BY sector_uses DESC, sector) FILTER (sector <> '') AS sector,
               count(*) AS postings, avg(keywordMatchScorePercentage) AS avg_match_score
        FROM (SELECT *, $company_key AS company_key, count(*) OVER (PARTITION BY companyName) AS name_uses,
                     count(*) OVER (PARTITION BY company_key, sector) AS sector_uses FROM warehouse_jobs)
        WHERE company_key IS NOT NULL GROUP BY company_key"""
    dimension_df = queries.company_dimension(spark, data_dir)
    assert_matches_sql(
        dimension_df.drop("company_id"), catalog.expand_sql(reference_sql), data_dir
    )
    assert (
        dimension_df.select("company_id").dropna().distinct().count()
        == dimension_df.count()
    )


def test_postings_reference_stable_company_ids(spark, folder):
    names = {"1": "Acme", "2": " ACME", "3": "Other", "4": " ", "5": None}
    jobs_df = frame(
        spark,
        "warehouse_jobs",
        [{"jobId": job_id, "companyName": name} for job_id, name in names.items()],
    )
    company_ids = dict(
        rows(
            companies.write_company_dimension(jobs_df, folder),
            "company_key",
            "company_id",
        )
    )
    linked_df = read_parquet(spark, f"{folder}/jobs")
    assert not {"companyName", "sector"} & set(linked_df.columns)
    expected = [
        company_ids["acme"],
        company_ids["acme"],
        company_ids["other"],
        None,
        None,
    ]
    assert rows(linked_df, "jobId", "company_id") == list(zip(names, expected))
    assert rows(companies.companies(jobs_df.filter("jobId = '3'")), "company_id") == [
        (company_ids["other"],)
    ]


def test_reposts_are_grouped_transitively_by_title_or_description_per_company(spark):
    job_ids = random.Random(4).sample(range(100, 160), 60)
    chain = [
        ("Acme", f"title {i // 2}", f"text {(i + 1) // 2}", str(job_id))
        for i, job_id in enumerate(job_ids)
    ]
    unrelated = [
        ("Other", "title 0", "text 0", "1"),
        (None, "title 0", "text 0", "2"),
        ("Acme", "", "", "3"),
    ]
    columns = ("companyName", "jobTitle", "jobDescription", "jobId")
    hits_df = frame(
        spark,
        "raw_postings",
        [dict(zip(columns, posting)) for posting in chain + unrelated],
    )
    expected = [(str(job_id), "100", 60) for job_id in job_ids] + [
        (job_id, job_id, 1) for job_id in "123"
    ]
    assert rows(companies.group_reposts(hits_df)) == sorted(expected)


def test_write_history_is_idempotent(spark, odd_folder, folder):
    hits_df = TableReader(spark, odd_folder).read("raw_postings")
    initial_rows = rows(history.write_history(hits_df, folder))
    history.write_history(hits_df.repartition(7), folder)
    assert rows(read_parquet(spark, f"{folder}/jobs_history")) == initial_rows


def test_frequent_itemset_minimum_support_is_inclusive(spark):
    titles = ["Python, SQL"] * 7 + ["Git"] * 6 + [""] * 687
    records = [
        {"listing_id": i, "jobId": str(i), "jobTitle": title}
        for i, title in enumerate(titles)
    ]
    itemsets_df = skill_demand.find_frequent_itemsets(
        frame(spark, "board_listings", records), DEFAULT_PROFILE
    )
    assert rows(itemsets_df, "skills", "postings") == [
        ("Python", 7),
        ("Python|SQL", 7),
        ("SQL", 7),
    ]


def test_distinct_estimates_are_exact_for_small_groups(spark, data_dir):
    reference_sql = """
        SELECT week_start, city, count(*) AS hits, count(DISTINCT jobId) AS est_postings,
               count(DISTINCT companyName) AS est_companies
        FROM (SELECT *, date_trunc('week', ingested_at_utc)::DATE AS week_start, $city AS city FROM raw_postings)
        GROUP BY CUBE (week_start, city)"""
    assert_matches_sql(
        queries.approx_distinct_postings(spark, data_dir),
        catalog.expand_sql(reference_sql),
        data_dir,
    )


def test_distinct_estimates_for_large_groups_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    hits_df = spark.range(300_000).select(
        col("id").cast("string").alias("jobId"),
        (col("id") % 30_001).cast("string").alias("companyName"),
        (col("id") % 3).cast("string").alias("location"),
        lit(at().isoformat()).cast("timestamp_ntz").alias("ingested_at_utc"),
    )
    baseline_df = estimates.estimate_distinct_postings(hits_df)
    for row in baseline_df.collect():
        assert math.isclose(row.est_postings, row.hits, rel_tol=0.03)
        assert math.isclose(row.est_companies, 30_001, rel_tol=0.03)
    result_df = estimates.estimate_distinct_postings(
        hits_df.union(hits_df.filter("jobId LIKE '%7'")).repartition(5)
    )
    assert rows(result_df.drop("hits")) == rows(baseline_df.drop("hits"))


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    ages = defaultdict(list)
    age_expr = "(epoch_us(ingested_at_utc) - epoch_us($published)) / 3600e6"
    reference_sql = f"SELECT $seniority, {age_expr} AS age FROM raw_postings WHERE age >= 0 ORDER BY age"
    for seniority, age in run_reference_sql(reference_sql, data_dir):
        ages[seniority].append(age)
    actual = rows(queries.approx_posting_age_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        seniority: len(values) for seniority, values in ages.items()
    }
    for seniority, size, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            low = max(math.floor((quantile - 0.005) * size), 1)
            high = min(math.ceil((quantile + 0.005) * size), size)
            assert ages[seniority][low - 1] <= value <= ages[seniority][high - 1]


def assert_reports_heavy_hitters(actual: list[tuple], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {name for name, hits in counts.items() if hits >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, reported_total in actual:
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )
        assert reported_total == total


def test_top_advertisers_are_within_error_bounds(spark, data_dir):
    counts = dict(
        run_reference_sql(
            "SELECT companyName, count(*) FROM raw_postings WHERE companyName <> '' GROUP BY 1",
            data_dir,
        )
    )
    assert_reports_heavy_hitters(
        rows(queries.approx_top_advertisers(spark, data_dir)), counts
    )


def test_top_advertisers_when_cardinality_exceeds_sketch_capacity(spark):
    names = (
        ["flood"] * 70_000
        + ["just in"] * 1_000
        + ["just out"] * 799
        + [str(i) for i in range(128_201)]
    )
    hits_df = frame(spark, "companyName string", [(name,) for name in names])
    for partitioned_df in (hits_df.coalesce(1), hits_df.repartition(4)):
        assert_reports_heavy_hitters(
            rows(estimates.estimate_top_advertisers(partitioned_df)), Counter(names)
        )


def test_profile_scoring_sorts_once_by_listing_and_term(spark, odd_folder):
    plan = get_physical_plan(queries.best_profile_per_listing(spark, odd_folder))
    sorts = re.findall(r"Sort \[(.*?)\]", plan)
    assert [set(re.findall(r"(\w+)#", keys)) for keys in sorts] == [
        {"listing_id", "term"}
    ]
    assert re.search(r"Union\n.*Project \[listing_id#\d+L, term#\d+\]", plan)


def test_find_best_profiles_handles_nulls_duplicates_and_empty_input(spark):
    skills = [
        (2, "data", "SQL", ["MySQL", None, "", "sql"]),
        (1, "data", "Spark", None),
        (1, "data", "Spark", None),
        (3, "web", "MySQL", []),
        (4, "web", "MySQL", ["MariaDB"]),
        (5, "web", None, ["PHP"]),
        (6, None, "Go", None),
    ]
    listings = [
        (1, "SQL, MySQL", "Spark and SQL"),
        (2, None, "php mysql"),
        (3, "Go", ""),
        (4, None, None),
        (None, "SQL"),
    ]
    records = [
        dict(zip(("listing_id", "jobTitle", "jobDescription"), listing))
        for listing in listings * 2
    ]
    listings_df = frame(spark, "board_listings", records)
    no_match = (None, 0, [], 0)
    assert rows(
        profiles.find_best_profiles(listings_df, frame(spark, "skill_profiles", skills))
    ) == [
        (None, *no_match),
        (1, "data", 67, ["Spark", "SQL"], 2),
        (2, "web", 100, ["MySQL", "MySQL", None], 2),
        (3, *no_match),
        (4, *no_match),
    ]
    unscored_df = profiles.find_best_profiles(
        listings_df, frame(spark, "skill_profiles", [])
    )
    assert rows(unscored_df) == [
        (listing_id, *no_match) for listing_id in (None, 1, 2, 3, 4)
    ]
