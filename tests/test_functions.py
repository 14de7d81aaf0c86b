"""Tests for column expressions, using examples and pure-Python reference implementations."""

import random
import re
import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from jobatlas.functions.match_fields import (
    finite_score,
    join_keywords,
    split_keywords,
    truncate_score,
)
from jobatlas.functions.seniority import Rule, deciding_field, seniority_of
from jobatlas.functions.skills import DEFAULT_PROFILE, SkillProfile
from jobatlas.functions.terms import find_term_groups, tokens
from jobatlas.functions.text import (
    WHITE_SPACE,
    extract_city,
    clean_title,
    company_key,
    normalize_whitespace,
    strip,
)
from jobatlas.functions.times import (
    format_utc,
    format_load_timestamp,
    parse_utc,
    parse_published_date,
)
from jobatlas.operators.postings import with_match_fields
from jobatlas.schemas import KEYWORD_LIST_COLUMNS, SCORE_COLUMN
from tests.helpers import frame, rows

NAN = float("nan")


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column `x` maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = frame(
            spark,
            f"place int, x {data_type}",
            [(index, value) for index, (value, _) in enumerate(cases)],
        )
        actual = dict(input_df.select("place", expression).collect())
        assert [
            (value, actual[index]) for index, (value, _) in enumerate(cases)
        ] == cases

    return assert_expression


def test_clean_title_removes_symbols_and_extra_whitespace(check):
    cases = {
        "🚀 BI Developer ⭐": "BI Developer",
        "Lead    Cloud  Engineer": "Lead Cloud Engineer",
        "Senior🟠Engineer": "SeniorEngineer",
        "Data\N{NO-BREAK SPACE}\tEngineer\n": "Data Engineer",
        "❤\N{VARIATION SELECTOR-16} Młodszy": "\N{VARIATION SELECTOR-16} Młodszy",
        "Analyst (k/m)": "Analyst (k/m)",
        "→": "",
        None: "",
    }
    check(clean_title("x"), cases)
    check(clean_title(clean_title("x")), cases)


def test_whitespace_handling_matches_python(check):
    assert set(WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    texts = [
        f"{char}a{char}{char}b{char}" for char in map(chr, [*range(0x3100), 0xFEFF])
    ]
    check(normalize_whitespace("x"), {text: " ".join(text.split()) for text in texts})
    check(strip("x"), {text: text.strip() for text in texts})


def test_extract_city_returns_text_before_first_comma(check):
    cases = {
        "Gdańsk, Pomorskie, Poland": "Gdańsk",
        "\tZielona Góra ,PL": "Zielona Góra",
        "Remote": "Remote",
    }
    check(extract_city("x"), cases | {", Poland": "", "": "", None: ""})


def test_company_key_normalizes_case_and_whitespace(check):
    check(
        company_key("x"),
        {
            " ŻURAW\n S.A.": "żuraw s.a.",
            "żuraw s.a.": "żuraw s.a.",
            " \t": None,
            None: None,
        },
    )


def test_seniority_is_derived_from_title_keywords(check):
    titles_by_seniority = {
        "senior": "Senior Analyst|STAFF dev|principal|Tech-Lead|Expert.|Junior Architect|Mid/Senior|Senior🟠Dev",
        "junior": "Junior Tester|graduate|(Intern)|Data Entry Clerk|Associate or Junior",
        "mid": "MID Developer|Associate Consultant",
        "unspecified": "Sr. Engineer|Team Leader|Internship|leadów|senior_dev|senior2|𝐀senior|Middle|",
    }
    cases = {
        title: seniority
        for seniority, titles in titles_by_seniority.items()
        for title in titles.split("|")
    }
    check(seniority_of("x", lit("Not Applicable")), cases | {None: "unspecified"})


def test_seniority_falls_back_to_level_when_title_has_no_match(check):
    levels = {
        "Entry level": "junior",
        "Internship": "junior",
        "Associate": "mid",
        "Mid-Senior level": "mid",
    }
    levels |= {"\x1c DIRECTOR\N{NO-BREAK SPACE}": "senior"}
    unmatched_levels = dict.fromkeys(
        ["Executive", "Not Applicable", "senior", "", None], "unspecified"
    )
    check(seniority_of(lit("Analyst"), "x"), levels | unmatched_levels)
    check(seniority_of(lit("Senior Analyst"), "x"), dict.fromkeys(levels, "senior"))
    check(
        deciding_field("x", "x"),
        {"Associate": "title", "Director": "level", "Executive": "none"},
    )


def test_custom_rules_apply_in_list_order(check):
    rules = [
        Rule("level", "STAFF", "mid"),
        Rule("title", "Sr.", "senior"),
        Rule("title", "MŁODSZY", "junior"),
    ]
    cases = {
        "staff": "mid",
        "młodszy sr.": "senior",
        "Młodszy": "junior",
        "Srx": "unspecified",
    }
    check(seniority_of("x", "x", rules), cases)


def test_parse_published_date_requires_valid_iso_date_prefix(check):
    invalid_inputs = [
        "2024-02-30",
        "2024-1-5",
        "05.01.2024",
        "3 days ago",
        " 2024-01-05",
        "0000-01-01",
        "",
        None,
    ]
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-05T23:00:00-05:00": date(2024, 1, 5),
    }
    check(parse_published_date("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_utc_requires_offset_and_converts_to_utc(check):
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:30:00.000001+01:00": datetime(2023, 12, 31, 23, 30, 0, 1),
        "2024-01-01T00:30:00.5-0530": datetime(2024, 1, 1, 6, 0, 0, 500_000),
    }
    cases |= dict.fromkeys(
        ["2024-01-01T00:30:00", "2024-01-01", "2024-01-01T25:00:00Z", "unknown", None]
    )
    check(parse_utc("x"), cases)
    check(parse_utc(format_utc(parse_utc("x"))), cases)


def test_load_timestamps_are_fixed_width_utc():
    warsaw_time = datetime(2024, 2, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    assert (
        format_load_timestamp(warsaw_time)
        == format_load_timestamp(datetime(2024, 2, 1))
        == "2024-02-01T00:00:00.000000+00:00"
    )


def test_scores_are_truncated_or_set_to_null(check):
    null_cases = dict.fromkeys([NAN, float("inf"), float("-inf"), None])
    truncation_cases = {
        62.9: 62,
        -7.9: -7,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e30: None,
    }
    check(truncate_score("x"), truncation_cases | null_cases, "double")
    check(finite_score("x"), {62.9: 62.9, -1e30: -1e30} | null_cases, "double")


def test_keyword_lists_join_and_split(check):
    check(
        join_keywords("x"),
        [(["a", None, "b|c"], "a|b|c"), ([], ""), (None, "")],
        "array<string>",
    )
    check(split_keywords("x"), {"a||a| b": ["a", "a", " b"], "": [], None: []})


def test_skills_match_as_whole_terms_with_aliases(check):
    cases = {
        "HTML digital NoSQL sql_help C++17 Apache  Sparks": [],
        "C++, Azure Databricks": ["Databricks", "Azure", "C++"],
        "No PYTHON required; python/mysql": ["Python", "SQL"],
        "filler " * 20_000 + "GitHub": ["Git"],
        None: [],
    }
    check(DEFAULT_PROFILE.keywords_at(DEFAULT_PROFILE.slots_in("x")), cases)


def test_term_cannot_span_title_and_description(spark):
    listing_df = frame(
        spark,
        "board_listings",
        [{"jobTitle": "SQL Machine", "jobDescription": "Learning"}],
    )
    assert rows(
        with_match_fields(listing_df, DEFAULT_PROFILE), "matchedKeywords", SCORE_COLUMN
    ) == [(["SQL"], 13.0)]
    assert rows(
        with_match_fields(listing_df, SkillProfile()),
        *KEYWORD_LIST_COLUMNS,
        SCORE_COLUMN,
    ) == [([], [], None)]


def test_scores_round_half_up_to_whole_percentages(check):
    check(
        DEFAULT_PROFILE.score(col("x")),
        {0: 0.0, 1: 13.0, 3: 38.0, 5: 63.0, 8: 100.0},
        "int",
    )


@pytest.mark.parametrize("seed", range(4))
def test_find_term_groups_matches_per_term_regex_search(check, seed):
    rng = random.Random(seed)

    def make_text(max_length: int) -> str:
        return "".join(
            rng.choices("aaAbłŁ1_  +.\\]^-&\n🟠𝐀", k=rng.randint(0, max_length))
        )

    def contains_any_term(text: str, terms: list[str]) -> bool:
        return any(
            re.search(rf"(?<!\w){re.escape(term)}(?!\w)", text, re.IGNORECASE)
            for term in terms
            if term
        )

    groups = [[make_text(3), make_text(4)] for _ in range(40)]
    texts = [make_text(25) for _ in range(1500)]
    expected = {
        text: [
            index
            for index, terms in enumerate(groups)
            if contains_any_term(text, terms)
        ]
        for text in texts
    }
    assert sum(map(bool, expected.values())) > 300
    check(find_term_groups(["x"], groups), expected)


def test_tokenizer_does_not_split_known_terms(check):
    check(
        tokens("x", ["c++", "power bi"]),
        {"C++ and Power BI, abc++": ["c++", "and", "power bi", "abc"], None: []},
    )
    check(
        tokens("x", [".net"], punctuation=True),
        {"Use .NET;\nnow": ["use", ".net", ";", "\n", "now"]},
    )
