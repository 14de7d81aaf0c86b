"""Multi-stage pipelines. Stages share no state other than the files they write."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from jobatlas.errors import JobError
from jobatlas.functions.skills import DEFAULT_PROFILE, SkillProfile
from jobatlas.plans.ingest import ingest_searches, with_snapshot_names
from jobatlas.plans.load import LoadReport, load
from jobatlas.plans.transform import transform, transform_archived
from jobatlas.sources.archive import SnapshotArchive
from jobatlas.sources.processed import ProcessedFolder
from jobatlas.sources.snapshots import Snapshots
from jobatlas.sources.warehouse import Warehouse

STAGES = ("ingest", "transform", "load")


def run_searches(
    listings: DataFrame,
    searches: DataFrame,
    archive: SnapshotArchive,
    processed_folder: ProcessedFolder,
    warehouse: Warehouse,
    profile: SkillProfile = DEFAULT_PROFILE,
    loaded_at: datetime | None = None,
    stages: Collection[str] = STAGES,
) -> LoadReport | None:
    """Ingest, transform and load the results of saved searches; return the load report if that stage ran.

    If several searches match a posting, the latest by `as_of` and `search_id` supplies its values.
    A failed stage leaves upstream layers unchanged. Every stage is safe to retry, so rerun the
    whole pipeline or pass the remaining `stages`.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise JobError(
            f"Unknown stages {sorted(unknown_stages)}; there are {', '.join(STAGES)}"
        )
    if "ingest" in stages:
        ingest_searches(listings, searches, archive, profile)
    if "transform" in stages:
        snapshots = with_snapshot_names(searches).select(
            "snapshot", "as_of", "search_id"
        )
        transform_archived(archive, snapshots, processed_folder)
    if "load" in stages:
        return load(processed_folder.parquet_path, warehouse, loaded_at)
    return None


def replay(
    snapshots: Snapshots,
    snapshot_name: str | None,
    processed_folder: ProcessedFolder,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Transform and load a snapshot (the latest if `snapshot_name` is None), overwriting even newer stored values."""
    transform(snapshots, processed_folder, snapshot_name)
    return load(processed_folder.parquet_path, warehouse, loaded_at)
