"""From raw documents to token shards: drop toxic texts, near copies and benchmark leaks, mix, and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. Every stage accepts an empty table,
treats null text as empty and processes text of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from jobatlas.errors import JobError
from jobatlas.llm import decontamination, mixing, recipe, simhash, toxicity
from jobatlas.session import build_session
from jobatlas.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Duplicate rows and rows with null ids are also scored by text."""
    return toxicity.drop_toxic(docs, recipe.train_toxicity_model(docs, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id (nulls last) in each SimHash cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows and rows with null ids are also checked by text."""
    return decontamination.drop_contaminated(
        docs, recipe.read_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated rows keep their doc_id."""
    return mixing.apply_mix(docs, recipe.build_mix_plan(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write every row's token ids to ORC shards, null ids last, and return doc_id, start, n_tokens and ids_crc32.

    If an interrupted run already completed the shards at `path`, they are read without being rewritten.
    """
    if path and storage.exists(spark, path):
        return recipe.compute_token_checksums(spark, path)
    return recipe.export_tokens(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on `documents`. Each writes `<output>/<stage>.parquet`, which the next one reads.

    Shards are written to `<output>/tokens`. `output` defaults to a new directory on the cluster's shared storage.
    Stage outputs are renamed to their final paths only when complete, so `resume` can continue an interrupted run
    on the same tables after its last completed stage. Without `resume`, a non-empty directory raises JobError.
    """
    output = output or storage.new_work_path(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    if not resume and storage.has_glob_match(spark, f"{storage.escape_glob(output)}/*"):
        raise JobError(f"{output} is not empty; resume its run or choose a new folder")
    for name, stage in STAGES:
        stage_path = f"{output}/{name}.parquet"
        if not storage.exists(spark, stage_path):
            options = {"path": f"{output}/tokens"} if stage is write_tokens else {}
            with storage.appearing_whole(spark, stage_path) as temp_path:
                stage(spark, docs, sf_dir, **options).write.parquet(temp_path)
        docs = recipe.read_table(spark, output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for each stage's result and the token shards"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that `output` holds",
    )
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.tables, given.output, given.resume)
