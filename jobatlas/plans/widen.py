"""Extend the warehouse schema with fields that the transform drops, backfilling them from the raw snapshots."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from jobatlas.errors import JobError, MissingInputError
from jobatlas.functions import json_values as J
from jobatlas.operators.dedupe import filter_non_null_job_ids
from jobatlas.operators.ranking import first_per_key
from jobatlas.schemas import WAREHOUSE_JOB_SCHEMA
from jobatlas.sources.snapshots import Snapshots, to_raw_postings
from jobatlas.sources.warehouse import Warehouse

_CONVERTERS_BY_TYPE = {
    "string": J.as_string,
    "bigint": J.as_whole_number,
    "double": J.as_number,
    "array<string>": J.as_strings,
}


class NewField(NamedTuple):
    """A column to add: its name, its case-sensitive dotted path within a raw item, and its data type."""

    name: str
    path: str
    data_type: str

    def value(self) -> Column:
        root_key, *nested_keys = self.path.split(".")
        raw_value = reduce(
            lambda acc, key: J.as_object(acc)[key], nested_keys, col("fields")[root_key]
        )
        return _CONVERTERS_BY_TYPE[self.data_type](raw_value).alias(self.name)


def widen(
    warehouse: Warehouse, snapshots: Snapshots, fields: Sequence[NewField]
) -> DataFrame:
    """Atomically add or refresh the given columns and return the table. No postings are added or removed.

    All of a posting's values come from its first item in its latest timestamped snapshot. Type mismatches
    yield null. Later loads leave these columns unchanged, so rerun this job to refresh them.
    """
    if not warehouse.exists():
        raise MissingInputError(f"Nothing has been loaded into {warehouse.table.path}")
    new_cols = [field.name for field in fields]
    if len({name.lower() for name in new_cols + WAREHOUSE_JOB_SCHEMA.names}) < len(
        new_cols
    ) + len(WAREHOUSE_JOB_SCHEMA):
        raise JobError(
            f"The new columns {new_cols} repeat a name or take one of the design"
        )
    if (
        unsupported_types := {field.data_type for field in fields}
        - _CONVERTERS_BY_TYPE.keys()
    ):
        raise JobError(
            f"The types {sorted(unsupported_types)} are none of {', '.join(_CONVERTERS_BY_TYPE)}"
        )

    items_df = to_raw_postings(
        snapshots.entries(), struct(*[field.value() for field in fields]).alias("_new")
    )
    valid_df = filter_non_null_job_ids(items_df).dropna(subset="ingested_at")
    latest_df = first_per_key(
        valid_df, ["jobId"], [desc("ingested_at"), desc("file_name"), "item_pos"]
    )
    joined_df = warehouse.read().join(
        latest_df.select("jobId", "_new"), "jobId", "left"
    )
    warehouse.table.replace(
        joined_df.withColumns({name: col("_new")[name] for name in new_cols}).drop(
            "_new"
        )
    )
    warehouse.serve()
    return warehouse.read()
