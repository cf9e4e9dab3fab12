"""File-based leases that provide mutual exclusion between jobs across machines.

The leases on a resource are sequentially numbered files in a folder. Once the latest lease is
released or has expired, a job acquires the resource by creating the next file; exclusive file
creation guarantees that only one job succeeds. The holder renews its lease in a background thread,
so the lease of a killed job expires automatically. Clock skew between machines must be well below
the lease duration.
"""

import json
import logging
import os
import socket
import time
from bisect import bisect_left
from threading import Event, Thread
from typing import Self

from pyspark.sql import SparkSession

from closebook.sources.files import create_text_exclusive, exists, read_text, write_text

DEFAULT_LEASE_SECONDS = 300.0
RETRY_INTERVAL_SECONDS = 0.05

logger = logging.getLogger(__name__)


class LeaseHeldError(RuntimeError):
    """Raised when another job holds the lease."""


class LeaseExpiredError(RuntimeError):
    """Raised when the lease expired while its holder was stalled. Another job may now hold it."""


class Lease:
    """Context manager that holds the lease in ``folder``, waiting up to ``wait`` seconds for it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        owner: str = "a job",
        term: float = DEFAULT_LEASE_SECONDS,
        wait: float = 0.0,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._term = term
        self._wait = wait
        self._owner = f"{owner} (process {os.getpid()} on {socket.gethostname()})"
        self._number, self._expires = 0, 0.0
        self._finished, self._renewal = Event(), Thread(target=self._renew, daemon=True)

    def __enter__(self) -> Self:
        deadline = time.monotonic() + self._wait
        while holder := self._try_to_take():
            if time.monotonic() >= deadline:
                raise LeaseHeldError(f"{self._folder} is held by {holder}")
            time.sleep(RETRY_INTERVAL_SECONDS)
        self._renewal.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._finished.set()
        self._renewal.join()
        write_text(self._spark, self._path(self._number), self._entry(0.0))

    def confirm(self) -> None:
        """Raise if the lease is no longer held. Call before each step that must be exclusive."""
        if time.time() >= self._expires or exists(
            self._spark, self._path(self._number + 1)
        ):
            raise LeaseExpiredError(f"the claim on {self._folder} has run out")

    def _path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number}.json"

    def _entry(self, expires: float) -> str:
        return json.dumps({"owner": self._owner, "expires": expires})

    def _first_unused(self) -> int:
        """Return the first unused sequence number.

        Numbers are contiguous, so an exponential search finds it without listing the folder.
        """

        def is_unused(sequence_number: int) -> bool:
            return not exists(self._spark, self._path(sequence_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)

    def _try_to_take(self) -> str | None:
        """Try to acquire the lease. Return None on success, otherwise the current holder."""
        if sequence_number := self._first_unused():
            latest_lease = json.loads(
                read_text(self._spark, self._path(sequence_number - 1))
            )
            if time.time() < latest_lease["expires"]:
                return latest_lease["owner"]
        self._number, self._expires = sequence_number, time.time() + self._term
        try:
            create_text_exclusive(
                self._spark, self._path(sequence_number), self._entry(self._expires)
            )
        except FileExistsError:
            return "a job that asked at the same moment"
        return None

    def _renew(self) -> None:
        while not self._finished.wait(self._term / 4) and time.time() < self._expires:
            expires = time.time() + self._term
            try:
                write_text(self._spark, self._path(self._number), self._entry(expires))
                self._expires = expires
            except Exception:
                logger.warning(
                    "could not renew the claim on %s", self._folder, exc_info=True
                )
