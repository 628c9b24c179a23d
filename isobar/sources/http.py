"""Distributed HTTP fetches of the weather API.

A DataFrame of requests (one row per URL) becomes a DataFrame of responses
with ``mapInPandas``: each task opens one HTTP session and answers its rows.
The transport is injected, so tests and replays need no network. Failures are
data: a request that raises yields a row with a null status and the error text.

Fetching is not repeatable (a task retry calls the API again), so callers
write the responses to storage once before branching on them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

Transport = Callable[[str, float], tuple]

RESPONSE_FIELDS = [
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", DoubleType()),
]


class RequestsTransport:
    """GET with the ``requests`` library; one session per task, created lazily."""

    def __init__(self) -> None:
        self._session = None

    def __getstate__(self):
        return {}

    def __setstate__(self, state):
        self._session = None

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        if self._session is None:
            import requests
            self._session = requests.Session()
        response = self._session.get(url, timeout=timeout)
        return response.status_code, response.text


def http_fetch(requests_df: DataFrame, transport: Transport | None = None,
               timeout: float = 10.0, url_col: str = "url",
               partitions: int | None = None, not_before_col: str | None = None) -> DataFrame:
    """Fetch every URL; one output row per input row, with status, body, error and fetched_at.

    ``partitions`` bounds the number of concurrent callers of the API. Rows with a
    null URL are passed through with null response fields and no call. With
    ``not_before_col`` (epoch seconds), a request is not sent before that time.
    """
    from isobar.session import ship_package
    ship_package(requests_df.sparkSession)
    transport = transport or RequestsTransport()
    out_schema = StructType(list(requests_df.schema.fields) + RESPONSE_FIELDS)
    if partitions:
        requests_df = requests_df.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, body, error, fetched = [], [], [], []
            waits = pdf[not_before_col] if not_before_col else [None] * len(pdf)
            for url, not_before in zip(pdf[url_col], waits):
                if url is None or (isinstance(url, float) and pd.isna(url)):
                    status.append(None), body.append(None), error.append(None), fetched.append(None)
                    continue
                if not_before is not None and not pd.isna(not_before):
                    time.sleep(max(0.0, float(not_before) - time.time()))
                try:
                    code, text = transport(url, timeout)
                    status.append(code), body.append(text), error.append(None)
                except Exception as exc:  # network failures are rows, not task failures
                    status.append(None), body.append(None), error.append(f"{type(exc).__name__}: {exc}")
                fetched.append(time.time())
            yield pdf.assign(status=pd.array(status, dtype="Int32"), body=body, error=error,
                             fetched_at=pd.array(fetched, dtype="Float64"))

    return requests_df.mapInPandas(fetch, out_schema)
