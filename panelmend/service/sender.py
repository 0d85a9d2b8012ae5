"""Executor-side request sending, with rate limiting, retries and journaling.

Each attempt is written as a JSON line to the task's *journal* in the shared folder before the next
one starts. If a run fails for any reason, only in-flight requests are missing from the journal.
"""

import json
import time
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark import TaskContext

from panelmend import task_files
from panelmend.service.transport import Transport

# Each time slot is this much longer than the request interval, so a request may start this late.
_GRACE_SECONDS = 0.02


@dataclass(frozen=True)
class Sender:
    """Sends requests through a transport, with rate limiting and retries.

    ``seconds_per_request`` is the minimum interval between any two requests, including retries.
    The ``connections`` use round-robin wall-clock time slots. Without a rate limit, ``connections``
    may be ``None`` for unlimited concurrency. If the service is unavailable or overloaded, a
    request is retried up to ``retries`` times with exponential backoff.
    """

    transport: Transport
    seconds_per_request: float
    connections: int | None = 4
    retries: int = 0
    backoff_seconds: float = 1

    def __post_init__(self) -> None:
        if self.seconds_per_request and not self.connections:
            raise ValueError(
                "a pace can only be kept over a known number of connections"
            )

    def send_all(
        self, folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's pre-sorted requests. A retried task resumes from its journal."""
        connection_id = TaskContext.get().partitionId()
        with closing(_Journal(f"{folder}/connection-{connection_id}")) as journal:
            last_settled_key = journal.last_settled()
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                if (request["path"], request["query"]) > last_settled_key:
                    for response in self.tries(request, connection_id):
                        journal.add(request | response)
        return iter(())

    def tries(
        self, request: Mapping[str, Any], connection_id: int = 0
    ) -> Iterator[dict]:
        """Send a request with retries, yielding the result of each attempt.

        The final attempt is marked ``settled``. A connection error has a status of ``None``.
        """
        for attempt in range(self.retries + 1):
            sent_at = datetime.fromtimestamp(
                self._await_turn(connection_id), timezone.utc
            )
            try:
                status, body = self.transport(request)
            except OSError as error:
                status, body = None, type(error).__name__
            is_retryable = (
                status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500
            )
            is_final = not is_retryable or attempt == self.retries
            yield {
                "status": status,
                "body": body,
                "sent_at": sent_at,
                "settled": is_final,
            }
            if is_final:
                return
            time.sleep(self.backoff_seconds * 2**attempt)

    def _await_turn(self, connection_id: int) -> float:
        slot_seconds = self.seconds_per_request + _GRACE_SECONDS
        while self.seconds_per_request:
            now = time.time()
            cycle_seconds = slot_seconds * self.connections
            slot_start = (
                now
                + cycle_seconds
                - (now - connection_id * slot_seconds) % cycle_seconds
            )
            time.sleep(slot_start - now)
            if 0 <= (now := time.time()) - slot_start < _GRACE_SECONDS:
                return now
        return time.time()


class _Journal:
    """A log of numbered JSON Lines files: one per task attempt, or per entry on object stores."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._earlier = task_files.list_files(folder)
        self._files = len(self._earlier)
        self._stream = None
        self._stays_open = task_files.supports_durable_flush(folder)
        self._encoder = json.JSONEncoder(default=datetime.isoformat)

    def last_settled(self) -> tuple[str, ...]:
        for path in reversed(self._earlier):
            with task_files.open_file(path) as stream:
                *lines, _partial_line = stream.read().split(b"\n")
            for entry in map(json.loads, reversed(lines)):
                if entry["settled"]:
                    return entry["path"], entry["query"]
        return ()

    def add(self, entry: Mapping[str, Any]) -> None:
        if self._stream is None:
            filename = f"{self._files:012d}-{TaskContext.get().taskAttemptId()}.json"
            self._files, self._stream = self._files + 1, task_files.create(
                f"{self._folder}/{filename}"
            )
        self._stream.write(f"{self._encoder.encode(entry)}\n".encode())
        self._stream.flush()
        if not self._stays_open:
            self.close()

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
        self._stream = None
