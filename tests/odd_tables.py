"""Small test tables with edge-case values, ties, orphaned rows and hot keys.

All data is synthetic, including the deliberately corrupted snapshot files.
"""

import random
from datetime import datetime, timedelta

from jobatlas.schemas import (
    KEYWORD_LIST_COLUMNS,
    PROCESSED_POSTING_SCHEMA,
    RAW_POSTING_SCHEMA,
    SCORE_COLUMN,
    TABLE_SCHEMAS,
)
from tests.helpers import make_snapshot_json, write_part_file

HOT_JOB_ID = "7000"
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# This local time does not exist in the test session's time zone because of daylight saving time.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

VALUE_POOLS = {
    "jobTitle": [
        *(
            None,
            "",
            " ",
            "Data Engineer",
            "data  engineer\t",
            "🟠 Data Engineer →",
            "Senior🟠Data Engineer",
        ),
        *(
            "Mid/Senior SQL Developer",
            "Sr. Analyst",
            "MŁODSZY Inżynier",
            "leadów",
            "𝐀senior",
            "junior_dev",
        ),
        *(
            f"Intern{NBSP}C++\x1f",
            "Associate (.NET)",
            '"Quoted", Data Engineer\\',
            "#1 Machine",
            "Not Applicable",
        ),
    ],
    "companyName": [
        *(None, "", " ", "Acme", "ACME ", f"acme{WIDE_SPACE}"),
        *('Żuraw, "S.A."\\', "Two\r\nLines\r", "B", "b"),
    ],
    "location": [
        *(None, "", ", Poland", "Warsaw, Poland", f"{NBSP}WARSAW\t,PL", "Warsaw"),
        *("Łódź, Poland", "Zielona Góra"),
    ],
    "experienceLevel": [
        *(None, "", f" NOT applicable{NBSP}"),
        *("Entry level", "\x1cDIRECTOR\n", "Mid-Senior level", "Executive"),
    ],
    "contractType": [None, "", "Full-time", "Full-time", "Contract"],
    "workType": [None, "", "Engineering", "\n"],
    "sector": [None, "", "Energy", "Retail"],
    "publishedAt": [
        *(
            None,
            "",
            "3 days ago",
            "2024-02-30",
            "2024-1-5",
            "05.01.2024",
            " 2024-01-05",
            "2023-12-31",
            "2023-12-11",
        ),
        *(
            "2024-01-01",
            "2024-01-24",
            "2024-01-30T23:59:00Z",
            "2024-01-31",
            "2024-01-31junk",
            "2024-03-09",
        ),
    ],
    SCORE_COLUMN: [
        None,
        float("nan"),
        float("inf"),
        -0.5,
        -7.9,
        0.0,
        12.5,
        50.0,
        62.9,
        100.0,
        250.0,
        2.0**63,
        1e30,
    ],
    "jobUrl": [None, "", "https://board.example/1", " padded "],
    "jobDescription": [
        *(
            None,
            "",
            "HTML, digital and NoSQL",
            "C++, Azure Databricks; python",
            "No Python required. ML/SQL/Git",
        ),
        *(
            "Learning mysql_client and Apache  Spark",
            "data engineer: PySpark\nGitLab (R) .NET 100%_remote",
        ),
        "filler " * 900 + "Kafka and Microsoft Azure",
    ],
}
KEYWORDS = [
    *(None, [], [None], [""]),
    *(
        ["SQL"],
        ["SQL", "SQL", None, "Python"],
        ["A|B", "NoSQL", "sql"],
        ["Git", "C++", "SQL"],
    ),
]
JOINED_KEYWORDS = [
    None,
    "",
    "|",
    "SQL",
    "SQL|SQL||Python",
    "NoSQL| SQL|sql",
    "Git|C++|SQL|Git",
    "Żuraw|🟠|ｚ",
]
LOAD_TIMESTAMPS = [
    "2024-03-10T02:30:00+00:00",
    "2024-03-01T10:00:00.5-05:30",
    "2023-08-01T06:00:00Z",
    "2024-03-20",
    "soon",
]

PROFILES = {
    "default": [
        *(
            ("Python", None),
            ("SQL", ["MySQL", None, ""]),
            ("PySpark", ["Spark", "Apache Spark"]),
            ("C++", []),
        ),
        *(
            ("Databricks", ["Azure Databricks"]),
            ("Azure", None),
            ("Machine Learning", ["ML"]),
            ("Git", ["GitLab"]),
        ),
    ],
    "revised": [("Python", []), ("Kafka", None), ("", None)],
    "catalog": [
        ("Python", None),
        ("SQL", None),
        ("SQL", ["NoSQL"]),
        ("R", None),
        ("C#", [".NET"]),
        ("Kafka", None),
    ],
    "Żuraw": [("INŻYNIER", None)],
    "twin": [("Python", None), ("Kafka", None), ("Unheard Of", None)],
}
RULES = [
    ("mixed", "level", "EXECUTIVE", "senior"),
    ("plain", "title", "Sr.", "senior"),
    ("mixed", "title", "", "junior"),
    ("mixed", "sector", "analyst", "mid"),
    ("mixed", "title", "młodszy", "junior"),
    ("mixed", "level", "", "mid"),
    ("mixed", "title", "mid/senior", "in between"),
    ("plain", "title", "data engineer", "mid"),
    ("unusable", "title", "", "mid"),
]
SEARCHES = [
    ("Data Engineer", "Warsaw, Poland", "r2592000", 150, datetime(2024, 1, 31)),
    (" data ENGINEER", "WARSAW ", "r604800", 2, datetime(2024, 1, 31)),
    ("", "", "r2592000", 5000, datetime(2024, 1, 31, 0, 0, 0, 1)),
    ("c++", "Warsaw", "r86400", 0, datetime(2024, 1, 31)),
    ("100%_remote", "ŁÓDŹ", "r2592000", -1, datetime(2024, 1, 31)),
    ("ML/SQL", "Zielona Góra, Poland", "r2592000", 10, datetime(2024, 1, 31)),
    ("e", "Warsaw", "r3600", 10, datetime(2024, 1, 31)),
    ("e", "Warsaw", "r604800", 10, DST_GAP_TIME),
]
QUERIES = [
    ("Data Engineer", "Warsaw, Poland", "r86400"),
    ("Data Engineer ", "Warsaw", "r86400"),
    (None, None, None),
    ("CI/CD: 100%", "Zielona Góra", None),
]
BAD_FILES = [
    *(
        "",
        "  ",
        "null",
        "[]",
        '[{"items": []}]',
        '{"items": [{"jobId": "1"}',
        '{"items": []} trailing',
    ),
    *(
        '{"items": []}{"items": []}',
        '{"Items": []}',
        '{"items": null, "item_count": 0}',
        '{"items": {"jobId": "1"}}',
    ),
]
FILE_TIMES = [
    *(
        "2024-03-10T02:30:00+00:00",
        "2024-03-10T04:30:00.000000+02:00",
        "2024-01-20T10:00:00.25Z",
    ),
    *(
        "2024-01-20T10:00:00.25Z",
        "2024-04-01T10:00:00",
        "2024-02-30T10:00:00Z",
        "unknown",
        None,
        5,
    ),
]
FILE_NAMES = [
    "_{}.json",
    ".{}",
    "łódź a+b%20 {}.json",
    "ci/cd:{}.json.gz",
    "[*]{{{}}}?\\.json",
    "plain_{}.json",
]


def write_empty_tables(output_dir: str, keep_settings: bool) -> None:
    """Write empty tables, optionally populating the manually maintained searches, profiles and rules."""
    settings = _make_settings_tables() if keep_settings else {}
    for table in TABLE_SCHEMAS:
        write_part_file(output_dir, table, settings.get(table, []))


def write_edge_case_tables(output_dir: str, seed: int = 1) -> None:
    for table, records in odd_tables(seed).items():
        for part in range(3):
            write_part_file(output_dir, table, records[part::3])


def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _make_runs(rng)
    listings = [
        {"listing_id": listing_id, **_make_raw_posting(rng)}
        for listing_id in range(-5, 300)
    ]
    return _make_settings_tables() | {
        "board_listings": listings + [listings[7]] * 150 + rng.sample(listings, 30),
        "skill_labels": [
            {"listing_id": listing_id, "required_skills": rng.choice(KEYWORDS[1:])}
            for listing_id in range(0, 400, 2)
        ],
        "snapshot_files": _files(rng),
        "snapshot_runs": runs,
        "raw_postings": _make_hits(rng, runs),
        "processed_postings": [
            {"row_id": -index, **_make_processed_posting(rng)} for index in range(120)
        ],
        "warehouse_jobs": [
            _make_warehouse_job(rng, job_id)
            for job_id in (HOT_JOB_ID, "", *map(str, range(40, 140)))
        ],
    }


def _make_settings_tables() -> dict[str, list[tuple]]:
    skills = [
        (profile, *skill)
        for profile, profile_skills in PROFILES.items()
        for skill in profile_skills
    ]
    return {
        "skill_profiles": [(-index, *skill) for index, skill in enumerate(skills)],
        "seniority_rules": [(index, *rule) for index, rule in enumerate(RULES)],
        "saved_searches": [(index, *search) for index, search in enumerate(SEARCHES)],
    }


def _make_raw_posting(rng: random.Random) -> dict:
    """Generate a raw posting. About a third of postings share one jobId to simulate key skew."""
    draw = rng.random()
    edge_case_id = rng.choice([None, None, "", " 7", "ｚ", "🟠"])
    posting = {
        "jobId": (
            HOT_JOB_ID
            if draw < 1 / 3
            else edge_case_id if draw < 0.45 else str(rng.randrange(110))
        )
    }
    posting |= {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
    return posting | {name: rng.choice(KEYWORDS) for name in KEYWORD_LIST_COLUMNS}


def _make_runs(rng: random.Random) -> list[dict]:
    def make_timestamp() -> datetime:
        days = rng.choice([-30, -21, -14, -7, -7, -1, 0, 0, 1])
        return DST_GAP_TIME + timedelta(
            days=days, seconds=rng.choice([0, 0, 1e-6, 59, 600, 86_399.5])
        )

    return [
        {
            "snapshot_id": snapshot_id,
            "ingested_at_utc": make_timestamp(),
            "source": "board",
            "run_id": f"run-{snapshot_id}",
            "dataset_id": f"set-{snapshot_id}",
            "query": rng.choice(QUERIES),
            "item_count": rng.choice([0, 6, 7, 8, 9]),
        }
        for snapshot_id in range(50)
    ]


def _make_hits(rng: random.Random, runs: list[dict]) -> list[dict]:
    """Generate search hits, about a third of them in one snapshot. Some hits are orphaned, and some runs have no hits."""
    hits, postings_by_job_id = [], {}
    missing_run = {
        "snapshot_id": 999,
        "ingested_at_utc": DST_GAP_TIME - timedelta(days=3),
    }
    for hit_id in rng.sample(range(-100, 10_000), 600):
        run = runs[5] if rng.random() < 1 / 3 else rng.choice([missing_run, *runs[5:]])
        delay = timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 700, -90_000]))
        posting = _make_raw_posting(rng)
        if rng.random() < 0.97:
            posting = postings_by_job_id.setdefault(posting["jobId"], posting)
        metadata = {
            "hit_id": hit_id,
            "snapshot_id": run["snapshot_id"],
            "ingested_at_utc": run["ingested_at_utc"] + delay,
        }
        hits.append(metadata | posting)
    return hits


def _make_processed_posting(rng: random.Random) -> dict:
    posting = _make_raw_posting(rng)
    derived = {
        "jobTitleClean": posting["jobTitle"] or "",
        "city": rng.choice(["", "Warsaw", "Warsaw", "Łódź"]),
        "seniority": rng.choice(["junior", "mid", "senior", "unspecified"]),
    }
    return {name: (posting | derived)[name] for name in PROCESSED_POSTING_SCHEMA.names}


def _make_warehouse_job(rng: random.Random, job_id: str) -> dict:
    overrides = {name: rng.choice(JOINED_KEYWORDS) for name in KEYWORD_LIST_COLUMNS}
    overrides |= {
        name: None
        for name in ("jobTitleClean", "city", "seniority")
        if rng.random() < 0.1
    }
    overrides[SCORE_COLUMN] = rng.choice([None, None, -5, 0, 50, 50, 63, 100, 101])
    return (
        _make_processed_posting(rng)
        | overrides
        | {"jobId": job_id, "loaded_at_utc": rng.choice(LOAD_TIMESTAMPS)}
    )


def _files(rng: random.Random) -> list[dict]:
    def make_item() -> object:
        if rng.random() < 0.1:
            return rng.choice([None, 7, '{"jobId": "1"}', [{"jobId": "1"}], True])
        fields = _make_raw_posting(rng) | {
            SCORE_COLUMN: rng.choice([None, -1, 0, 62.9, 100, 1e30])
        }
        for name in rng.sample(RAW_POSTING_SCHEMA.names, 2):
            fields[name] = rng.choice(
                [17, 1.5, "50", True, {"a": "b"}, ["SQL", 3, ["x"]]]
            )
        for name in rng.sample(RAW_POSTING_SCHEMA.names, 3):
            del fields[name]
        return fields | rng.choice(
            [{}, {"JobId": "other"}, {"pay": {"from": 1}}, {"city": None}]
        )

    contents = [
        make_snapshot_json(
            [make_item() for _ in range(size)],
            timestamp,
            item_count=rng.choice([size, size, 3, "1", 1.5, None]),
            run_id=rng.choice(["run", 5]),
            query=rng.choice([{"keyword": "SQL", "location": 1}, "SQL"]),
        )
        for timestamp in FILE_TIMES
        for size in (25, 1, 25)
    ]
    contents += [
        *BAD_FILES,
        make_snapshot_json([]),
        make_snapshot_json([None], None),
        contents[0],
    ]
    return [
        {
            "file_name": FILE_NAMES[index % len(FILE_NAMES)].format(index),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
