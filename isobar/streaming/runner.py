"""Running and stopping groups of streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def run_queries(queries: list[StreamingQuery], timeout: float | None = None,
                poll_seconds: float = 0.5) -> None:
    """Wait for the queries, then stop them all; raise the first failure of any of them.

    With ``timeout`` the wait is bounded (queries still running are stopped when it
    expires). Without it, the call returns once every query has terminated, which a
    bounded trigger (availableNow) guarantees.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            if all(not q.isActive for q in queries):
                break
            if deadline is not None and time.monotonic() >= deadline:
                break
            time.sleep(poll_seconds)
        for q in queries:
            err = q.exception()
            if err is not None:
                raise err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def fan_out(stream, sinks) -> list[StreamingQuery]:
    """Start one independent query per sink on the same streaming DataFrame.

    ``sinks`` are callables ``stream -> StreamingQuery``; each query keeps its own
    offsets, checkpoint and pace.
    """
    return [start(stream) for start in sinks]


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (availableNow) query to finish and surface its failure."""
    run_queries([query])
    return query
