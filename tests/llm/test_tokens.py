"""Tests that token counts and token shards match the output of the tokenizers library."""

import json
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from jobatlas.errors import JobError, MissingInputError
from jobatlas.llm.token_counts import TokenCounter, count_merges, with_token_counts
from jobatlas.llm.token_shards import (
    Encoder,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from jobatlas.llm.vocabulary import WordCache, get_tokenizer_path
from jobatlas.session import using_settings
from tests.helpers import frame, get_physical_plan, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*EDGE_CASE_TEXTS[1:], *" .,~!'Jİß×\u030c", "Word", "Żółć"]
LONG_TEXTS = [prose(0, 50_000), "ab" * 50_000]


@cache
def tools(name: str) -> tuple[Tokenizer, TokenCounter, Encoder]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        TokenCounter(tokenizer_json),
        Encoder(tokenizer_json),
    )


def ids_of(text: str | None, name: str = WORD_LEVEL) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=8).map(
            "".join
        ),
        max_size=4,
    )
)
def test_token_ids_and_counts_match_tokenizers_library(name, texts):
    _, counter, encoder = tools(name)
    expected = [ids_of(text, name) for text in texts]
    batch = pa.array(["skipped", *texts])[1:]
    assert encoder.encode_all(batch).to_pylist() == expected
    assert counter.count_all(batch).to_pylist() == list(map(len, expected))


def test_encodes_words_ending_in_any_latin_letter():
    texts = [
        f"A{chr(code_point)}{suffix}"
        for code_point in range(0x250)
        for suffix in ("", ".", ",", ".,")
    ]
    assert tools(WORD_LEVEL)[2].encode_all(pa.array(texts)).to_pylist() == list(
        map(ids_of, texts)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges([], {}) == 0


def test_small_word_cache_returns_correct_values():
    word_cache = WordCache(pc.utf8_reverse, max_bytes=64)
    for seed in (1, 1, 2, 1):
        values, _ = word_cache.per_word(pa.array([prose(seed)]))
        assert values.to_pylist() == [word[::-1] for word in prose(seed).split()]


def test_counts_tokens_for_edge_case_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, records))
    tokenizer_path = get_tokenizer_path(WORD_LEVEL)
    actual = (
        with_token_counts(docs, tokenizer_path).select("doc_id", "n_tokens").collect()
    )
    assert actual == [(doc_id, len(ids_of(text))) for doc_id, text in records]
    assert with_token_counts(docs.limit(0), tokenizer_path).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(WORD_LEVEL)).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(JobError, match="dropout"):
        with_token_counts(documents(spark, []), str(tmp_path / "random.json"))


def test_shard_round_trip_preserves_tokens_and_order(spark, folder):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + [prose(seed) for seed in range(60)]
    sorted_records = [
        (-5, "negative"),
        *enumerate(texts),
        *[(99, "repeated")] * 30,
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, sorted_records[::-1])
    ).repartition(5)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(docs, folder, get_tokenizer_path(WORD_LEVEL), end_id=1)

    token_ids = [ids_of(text) + [1] for _, text in sorted_records]
    expected = zip(
        [doc_id for doc_id, _ in sorted_records],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        token_ids,
    )
    assert read_token_shards(spark, folder).orderBy("start").collect() == list(expected)
    shard_paths = sorted(Path(folder, "shards").glob("*.orc"))
    assert [
        ids for path in shard_paths for ids in orc.read_table(path)["ids"].to_pylist()
    ] == token_ids
    assert len(shard_paths) == read_manifest(spark, folder).count() > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, folder, get_tokenizer_path(WORD_LEVEL), end_id=1)


def test_stripes_are_read_in_parallel_and_pruned_by_id(spark, folder):
    docs = spark.range(0, 40_000, 2, 1).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_shards(
            docs, folder, get_tokenizer_path(WORD_LEVEL), end_id=1, stripe_bytes=2**16
        )
    (shard_path,) = Path(folder, "shards").glob("*.orc")
    assert orc.ORCFile(shard_path).nstripes > 2
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            spark.read.orc(str(shard_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(shard_path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        return (
            lookup_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    # The missing odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(20_500) <= 1000 and count_scanned_rows(20_501) == 0
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        read_token_shards(spark, folder).filter("doc_id = 7")
    )


def test_missing_manifest_raises_and_empty_corpus_returns_no_rows(spark, folder):
    with pytest.raises(MissingInputError, match="manifest"):
        read_token_shards(spark, folder)
    write_token_shards(
        documents(spark, []), folder, get_tokenizer_path(BYTE_LEVEL), end_id=50256
    )
    assert rows(read_token_shards(spark, folder)) == []
