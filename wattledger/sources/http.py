"""Fetch from a live paginated API. Executors send the requests and record each attempt as a row.

Responses are not parsed here. Live attempts have the same schema as recorded ones, so live and replayed loads
share all their logic.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlencode, urlsplit
from urllib.request import getproxies, proxy_bypass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.text import redact_json_keys, redact_keys
from wattledger.schemas import ATTEMPT_SCHEMA, REQUEST_KEY
from wattledger.shipping import ship_library
from wattledger.sources import responses

# Query parameters that request the three daily measures, sorted by period descending.
DAILY_READINGS = {
    "frequency": "daily",
    "data[0]": "capacity",
    "data[1]": "outage",
    "data[2]": "percentOutage",
    "sort[0][column]": "period",
    "sort[0][direction]": "desc",
}

Transport = Callable[[str, float], tuple[int, str]]


class KeepAliveTransport:
    """Default transport. Each task has its own instance, which reuses its connection until the host changes."""

    def __init__(self) -> None:
        self._origin: tuple[str, str] | None = None
        self._connection: HTTPConnection | None = None

    def __call__(self, url: str, timeout_seconds: float) -> tuple[int, str]:
        """GET ``url`` and return the status and body. Raises ``OSError`` or ``HTTPException`` on no response."""
        scheme, host, path, query, _ = urlsplit(url)
        if self._origin != (scheme, host):
            self.close()
            self._connection, self._origin = _connect(scheme, host, timeout_seconds), (
                scheme,
                host,
            )
        try:
            self._connection.request(
                "GET", f"{path or '/'}?{query}", headers={"Accept": "application/json"}
            )
            response = self._connection.getresponse()
            return response.status, response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException):
            self.close()
            raise

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._origin = self._connection = None


def _connect(scheme: str, host: str, timeout_seconds: float) -> HTTPConnection:
    if scheme not in ("http", "https"):
        raise OSError("the endpoint is not an HTTP or HTTPS address")
    proxy = None if proxy_bypass(host) else getproxies().get(scheme)
    connection_cls = HTTPSConnection if scheme == "https" else HTTPConnection
    connection = connection_cls(
        urlsplit(proxy).netloc if proxy else host, timeout=timeout_seconds
    )
    if proxy:
        connection.set_tunnel(host)
    return connection


@dataclass(frozen=True)
class PagedSource:
    """Client for paginated feed endpoints. ``connections`` caps concurrent requests across all executors."""

    api_key: str = field(repr=False)
    connections: int = 8
    timeout_seconds: float = 30.0
    backoff_seconds: float = responses.BACKOFF_SECONDS
    parameters: Mapping[str, str] = field(default_factory=DAILY_READINGS.copy)
    transport: Transport = field(default_factory=KeepAliveTransport)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per HTTP attempt for ``requests_df``, which needs a request key, ``endpoint`` and ``length``.

        Every action on the result calls the source again, so write it once and read it back. API keys echoed
        by the source are redacted.
        """
        ship_library(requests_df.sparkSession.sparkContext)
        partitioned_df = requests_df.select(
            *REQUEST_KEY, "endpoint", "length"
        ).repartition(self.connections, *REQUEST_KEY)
        attempts_df = partitioned_df.sortWithinPartitions("endpoint").mapInPandas(
            self._fetch_all, ATTEMPT_SCHEMA
        )
        body = F.when(responses.is_http_success(), redact_json_keys("body")).otherwise(
            redact_keys("body")
        )
        return attempts_df.withColumns(
            {"body": body, "error_text": redact_keys("error_text")}
        )

    def attempts(self, url: str) -> Iterator[dict]:
        """Request ``url`` and yield each attempt until the result is non-retryable or retries are exhausted."""
        for attempt in range(responses.MAX_RETRIES + 1):
            time.sleep(self.backoff_seconds * attempt)
            result = {
                "attempt": attempt,
                "status": None,
                "body": None,
                "error_text": None,
            }
            try:
                result["status"], result["body"] = self.transport(
                    url, self.timeout_seconds
                )
            except (OSError, HTTPException, ValueError) as error:
                result["error_text"] = f"{type(error).__name__}: {error}"
            yield result | {"fetched_at": datetime.now(timezone.utc)}
            if (
                result["status"] is not None
                and result["status"] not in responses.SERVER_ERRORS
            ):
                return

    def _fetch_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                request_key = {name: request[name] for name in REQUEST_KEY}
                yield pd.DataFrame(
                    [
                        request_key | attempt
                        for attempt in self.attempts(self._url(request))
                    ]
                )

    def _url(self, request: Mapping) -> str:
        page_params = {"offset": request["page_offset"], "length": request["length"]}
        separator = "&" if "?" in request["endpoint"] else "?"
        return (
            request["endpoint"]
            + separator
            + urlencode({"api_key": self.api_key, **self.parameters, **page_params})
        )
