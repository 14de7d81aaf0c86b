"""Tests for the corpus queries and pipeline against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobatlas.errors import JobError
from jobatlas.llm import queries, recipe
from jobatlas.llm.vocabulary import get_tokenizer_path
from jobatlas.sources import storage
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    failing_call,
    frame,
    get_physical_plan,
    rows,
)
from tests.llm import plain
from tests.llm.corpus import prose, with_conflicting_columns


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample):
    return table(sample, "documents", "doc_id", "text")


def encode_docs(docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(recipe.TOKENIZER))
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    return list(
        zip([doc_id for doc_id, _ in docs], offsets, map(len, token_ids), checksums)
    )


def test_personal_data_spans(spark, sample, texts):
    for row, (doc_id, text) in zip(
        rows(queries.personal_data_spans(spark, sample)), texts, strict=True
    ):
        spans = [":".join(map(str, span)) for span in plain.find_base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row[6].split(","))


def test_url_verdicts(spark, sample):
    rule_matches = [
        (page_id, *plain.match_url_rule(url, recipe.URL_RULES))
        for page_id, url in table(sample, "pages", "page_id", "url")
    ]
    actual = rows(
        queries.url_verdicts(spark, sample),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(*row[:4], row[4] or "allow") for row in rule_matches]


def test_source_mix(spark, sample):
    actual = queries.source_mix(spark, sample).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for source, text in table(sample, "documents", "source", "text"):
        source_sizes[source] += len(plain.words(text))
    targets = plain.compute_target_shares(
        source_sizes,
        {source: 1 + i % 3 for i, source in enumerate(sorted(source_sizes))},
    )
    for row in actual:
        sampled_sizes[row.source] += row.taken
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row["size"]
        )
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in actual if row.source == source) / 2
        )


def test_token_checksums_and_counts(spark, sample, texts):
    expected = encode_docs(texts)
    assert rows(queries.token_shard_checksums(spark, sample)) == expected
    counts = [
        (doc_id, len(text.encode()), n - 1, n - 1 > 2048)
        for (doc_id, text), (_, _, n, _) in zip(texts, expected)
    ]
    assert rows(queries.token_counts(spark, sample)) == counts


def test_deduplicated_lines_match_reference_sql(spark, sample):
    connection = connect_duckdb(sample)
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = connection.execute(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert_same_rows(rows(queries.deduplicated_lines(spark, sample)), expected)


def test_near_copy_components(spark, sample, texts):
    assert rows(queries.near_copy_components(spark, sample)) == plain.find_components(
        texts
    )


def test_quality_verdicts_agree_with_unseen_labels(spark, sample, texts):
    verdicts_df = queries.quality_verdicts(spark, sample)
    rows_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    for doc_id, text in texts:
        n_words, *_, n_repeat_words = counts = plain.quality_counts(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
    labels = table(sample, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows_by_id[doc_id].kept == label
                for doc_id, label in labels
                if not rows_by_id[doc_id].base_failed
            ]
        )
        > 0.98
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))


def test_benchmark_leaks(spark, sample, texts):
    items = table(sample, "benchmark", "item_id", "text")
    actual = rows(queries.benchmark_leaks(spark, sample))
    for (_, contaminated, leaked_ids, *_), (_, text) in zip(actual, texts, strict=True):
        assert {str(item_id) for item_id, item in items if item in text} <= set(
            leaked_ids.split(",")
        )
        assert contaminated == any(
            item[:40] in text or item[-40:] in text for _, item in items
        )


def test_toxicity_scores_meet_f1_threshold_on_held_out_labels(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = table(sample, "labels", "doc_id", "toxic")
    confusion = Counter(
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.85
    )


def test_each_stage_filters_previous_stage_output(spark, sample, folder):
    input_df = recipe.read_table(spark, sample, "documents")
    edge_case_rows = [
        (None, prose(1), None, None),
        (5000, None),
        (5001, ""),
        *[(5002, prose(2, 40_000), "en", "src1")] * 2,
    ]
    docs = with_conflicting_columns(
        input_df.union(frame(spark, input_df.schema.toDDL(), edge_case_rows))
    )
    expected_dtypes = docs.dtypes
    stage_rows = [docs.select("doc_id", "text").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sample).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_rows.append(docs.select("doc_id", "text").collect())
        assert docs.dtypes == expected_dtypes and set(stage_rows[-1]) < set(
            stage_rows[-2]
        )
    _, non_toxic, deduped, decontaminated, mixed = stage_rows

    retained_counts = Counter(
        toxic
        for doc_id, toxic in table(sample, "labels", "doc_id", "toxic")
        if doc_id in dict(non_toxic)
    )
    assert retained_counts[1] <= 5 and retained_counts[0] >= 345
    component_ids = {
        component_id
        for *_, component_id in plain.find_components(
            [row for row in non_toxic if row.doc_id is not None]
        )
    }
    assert Counter(row.doc_id for row in deduped) == Counter(component_ids | {None})
    assert not [
        item
        for (item,) in table(sample, "benchmark", "text")
        for _, text in decontaminated
        if item in (text or "")
    ]
    assert max(Counter(mixed).values()) == 3
    sorted_rows = sorted(mixed, key=lambda row: (row.doc_id is None, row.doc_id))
    assert corpus_pipeline.write_tokens(spark, docs, sample).orderBy(
        "start"
    ).collect() == encode_docs(sorted_rows)


def test_interrupted_pipeline_resumes_after_last_completed_output(
    spark, data_root, tmp_path
):
    input_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path)
    # The first run fails after one stage; the second fails between writing the shards and their checksums.
    for successful_moves in (1, 4):
        with failing_call(storage, "move", after=successful_moves), pytest.raises(
            OSError
        ):
            corpus_pipeline.run(spark, input_dir, output_dir, resume=True)
    files_before = set(tmp_path.rglob("part-*"))
    assert (tmp_path / "tokens").exists() and not (
        tmp_path / "token_output.parquet"
    ).exists()

    with pytest.raises(JobError, match="not empty"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    result = corpus_pipeline.run(spark, input_dir, output_dir, resume=True)
    assert result.orderBy("start").collect() == encode_docs(
        table(output_dir, "mixing", "doc_id", "text")
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("part-*"))
    } == {"token_output.parquet"}


def test_pipeline_handles_empty_tables(spark, sample, folder):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet").slice(0, 0),
            f"{folder}/{name}.parquet",
        )
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
