"""Audit log that records the user, timing, row counts and error of each load step."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.reshape import create_empty_df
from closebook.sources import files
from closebook.sources.scratch import WriteResult

STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
LOG_SCHEMA = """
    run_id string, step_name string, run_status string, user_name string,
    started_at timestamp, ended_at timestamp, elapsed_hms string,
    rows_written bigint, counts map<string, bigint>, error string
"""

logger = logging.getLogger(__name__)


@dataclass
class Step:
    """Metrics reported by a running step."""

    rows_written: int | None = None
    counts: dict[str, int] = field(default_factory=dict)

    def record(self, results_by_table: Mapping[str, WriteResult]) -> None:
        """Record the number of rows written to each table, and the total."""
        self.counts = {name: result.count for name, result in results_by_table.items()}
        self.rows_written = sum(self.counts.values())


class RunLog:
    """A run log stored as an append-only JSON table.

    Each entry is a small file written without a Spark job, so failures are recorded even when
    Spark can no longer run jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        user: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.user = user or spark.sparkContext.sparkUser()
        self.run_id = run_id or uuid4().hex

    def read(self) -> DataFrame:
        """Return the log entries of all runs."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(self.path)

    def completed(self) -> DataFrame:
        """Return the log entries for the completed steps of the current run."""
        current_run_df = self.read().filter(F.col("run_id") == self.run_id)
        return current_run_df.filter(F.col("run_status") == COMPLETED)

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Log the start of a step, then its completion or failure. Exceptions are re-raised."""
        step = Step()
        started_at = datetime.now(timezone.utc)
        self._write(name, STARTED, started_at)
        try:
            yield step
        except Exception as error:
            self._write(
                name, FAILED, started_at, error=f"{type(error).__name__}: {error}"
            )
            raise
        self._write(
            name,
            COMPLETED,
            started_at,
            rows_written=step.rows_written,
            counts=step.counts,
        )

    def _write(
        self, name: str, status: str, started_at: datetime, **details: object
    ) -> None:
        now = datetime.now(timezone.utc)
        entry = {
            "run_id": self.run_id,
            "step_name": name,
            "run_status": status,
            "user_name": self.user,
            "started_at": started_at.isoformat(),
            **details,
        }
        if status != STARTED:
            minutes, seconds = divmod(int((now - started_at).total_seconds()), 60)
            entry["ended_at"] = now.isoformat()
            entry["elapsed_hms"] = f"{minutes // 60}:{minutes % 60:02d}:{seconds:02d}"
        logger.info("%s %s %s", name, status, details)
        path = f"{self.path}/{now:%Y%m%dT%H%M%S%f}-{uuid4().hex}.json"
        files.create_text_exclusive(self.spark, path, json.dumps(entry))
