"""HTTP requests as a DataFrame operator, rate-limited per host.

Requests use the project's own User-Agent. If a site blocks them, the block is recorded, not circumvented.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, HTTPResponse
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pictrawl import __version__
from pictrawl.functions.responses import RETRY_STATUSES
from pictrawl.functions.urls import host
from pictrawl.session import shuffle_partitions

USER_AGENT = f"pictrawl/{__version__}"
# Response deadline as a multiple of the timeout. Aborts endless camera streams, whose URLs look like any image URL.
TIMEOUTS_PER_RESPONSE = 12

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_READ = 1024 * 1024
_BYTES_PER_BATCH = 32 * 1024 * 1024
_RESPONSE_TYPE = pa.struct(
    [
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int32()),
        ("final_url", pa.string()),
        ("body", pa.binary()),
        ("error_message", pa.string()),
    ]
)


class Response(NamedTuple):
    """Result of one attempt. ``status`` is ``None`` without a response; ``body`` is ``None`` unless fully received."""

    status: int | None = None
    final_url: str | None = None
    body: bytes | None = None
    error_message: str | None = None


def _read_full_body(response: HTTPResponse | HTTPError, deadline: float) -> bytes:
    chunks = []
    while chunk := response.read1(_BYTES_PER_READ):
        chunks.append(chunk)
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"the response was still going on after {sum(map(len, chunks))} bytes"
            )
    if getattr(response, "length", 0):
        raise ValueError(f"the body is incomplete after {sum(map(len, chunks))} bytes")
    return b"".join(chunks)


def http_get(url: str, timeout_seconds: float) -> Response:
    """Send a GET request. URLs come from untrusted pages, so only ``http`` and ``https`` are allowed."""
    status = None
    final_url = None
    deadline = time.monotonic() + TIMEOUTS_PER_RESPONSE * timeout_seconds
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("not an http or https URL")
        request = Request(
            quote(url, safe=_URL_SAFE_CHARS), headers={"User-Agent": USER_AGENT}
        )
        try:
            response = urlopen(request, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            status, final_url = response.status, response.url
            return Response(status, final_url, _read_full_body(response, deadline))
    except (OSError, HTTPException, ValueError) as error:
        return Response(
            status, final_url, error_message=f"{type(error).__name__}: {error}"
        )


@dataclass(frozen=True)
class Fetcher:
    """Rate-limited HTTP client. Sends at most ``lanes_per_host`` concurrent requests per host across the cluster.

    Each request is attempted up to ``tries`` times per pass. Jobs write the responses whenever the busiest lane has
    sent ``requests_per_wave`` requests, and abandon a URL once earlier passes have recorded ``give_up_after`` attempts.
    """

    timeout_seconds: float = 10.0
    pause_seconds: float = 3.0
    tries: int = 4
    backoff_seconds: float = 1.0
    lanes_per_host: int = 1
    requests_per_wave: int = 1000
    give_up_after: int = 5
    get: Callable[[str, float], Response] = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each ``url`` and return one row per attempt, with ``fetched_at`` and the fields of ``Response``.

        An existing ``lane`` column is respected. Every evaluation resends the requests, so write the result once
        and read it back.
        """
        host_col = host(F.col("url"))
        lane = (
            "lane"
            if "lane" in requests.columns
            else F.pmod(F.xxhash64("url"), F.lit(self.lanes_per_host))
        )
        # Sorting by hash interleaves hosts, so a task can fetch from others during one host's rate-limit delay.
        partitioned_requests = (
            requests.withColumn("host", host_col)
            .repartition(shuffle_partitions(requests.sparkSession), "host", lane)
            .sortWithinPartitions(F.xxhash64("url"))
        )
        response_field = StructField(
            "landed", from_arrow_type(_RESPONSE_TYPE, prefer_timestamp_ntz=True)
        )
        responses = partitioned_requests.mapInArrow(
            self._work_queue, StructType([*partitioned_requests.schema, response_field])
        )
        return responses.select(*requests.columns, "landed.*")

    def _tries(
        self, url: str, hostname: str, next_request_at: dict[str, float]
    ) -> Iterator[tuple[datetime, Response]]:
        """Yield each attempt's timestamp and response, retrying failures with exponential backoff on the host."""
        for attempt in range(self.tries):
            if (
                wait_seconds := next_request_at.get(hostname, 0.0) - time.monotonic()
            ) > 0:
                time.sleep(wait_seconds)
            response = self.get(url, self.timeout_seconds)
            should_retry = response.body is None or response.status in RETRY_STATUSES
            backoff = self.backoff_seconds * 2**attempt if should_retry else 0.0
            next_request_at[hostname] = time.monotonic() + self.pause_seconds + backoff
            yield datetime.now(UTC).replace(tzinfo=None), response
            if not should_retry:
                return

    def _work_queue(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_request_at = {}
        for batch in batches:
            row_indices, responses, n_bytes = [], [], 0
            for row_index, (url, hostname) in enumerate(
                zip(batch["url"].to_pylist(), batch["host"].to_pylist())
            ):
                for fetched_at, response in self._tries(url, hostname, next_request_at):
                    row_indices.append(row_index)
                    responses.append((fetched_at, *response))
                    n_bytes += len(response.body or b"")
                if row_indices and (
                    n_bytes >= _BYTES_PER_BATCH or row_index == len(batch) - 1
                ):
                    yield batch.take(row_indices).append_column(
                        "landed", pa.array(responses, _RESPONSE_TYPE)
                    )
                    row_indices, responses, n_bytes = [], [], 0
