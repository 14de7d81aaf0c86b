"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures. The message describes the cause."""


class MissingInputError(JobError):
    """A required folder, table, snapshot or profile does not exist."""


class BadSnapshotError(JobError):
    """A snapshot is corrupt, has no items, or contains items that violate the posting schema."""


class SnapshotExistsError(JobError):
    """A snapshot with the same name is already archived. Snapshots are never overwritten."""


class ConstraintError(JobError):
    """Rows violate the constraints of the target table."""
