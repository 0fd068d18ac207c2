"""Atomic publishing of multiple tables."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tranchebook.sinks import filesystem
from tranchebook.sinks.output import JobOutput


@dataclass(frozen=True)
class Release:
    """The published run containing an edition's tables, and a digest of its inputs, if given."""

    run: JobOutput
    source_digest: str


class Publisher:
    """Publishes a job's editions, such as one report per date and view.

    Each run writes to a new directory under ``runs``, so it cannot corrupt earlier runs. A run is
    published by an empty marker file, ``published/<edition>/<version>.<run>.<source digest>``, and
    the highest version is current. Cleanup of non-current runs is left to a retention policy.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self._output = JobOutput(spark, output_dir, job)

    def new_run(self) -> JobOutput:
        """Return an empty run output that is not visible to readers until published."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        return JobOutput(self._output.spark, self._output.writable_path("runs"), run_id)

    def publish(
        self, run: JobOutput, edition: str, source_digest: str = "none"
    ) -> None:
        """Publish ``run`` as the current release of ``edition``, superseding any earlier run."""
        version = int(self._latest_marker(edition)[0]) + 1
        marker = f"{version:06d}.{run.root.rpartition('/')[2]}.{source_digest}"
        filesystem.touch(
            self._output.spark, self._output.path(f"published/{edition}/{marker}")
        )

    def current(self, edition: str) -> Release | None:
        """Return the latest release of ``edition``, or ``None`` if it has never been published."""
        _, run_id, source_digest = self._latest_marker(edition)
        if not run_id:
            return None
        run = JobOutput(self._output.spark, self._output.path("runs"), run_id)
        return Release(run, source_digest)

    def _latest_marker(self, edition: str) -> list[str]:
        marker_dir = self._output.path(f"published/{edition}")
        names = filesystem.list_names(self._output.spark, marker_dir)
        return max((name for name in names if name[0].isdigit()), default="0..").split(
            "."
        )
