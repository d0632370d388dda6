"""Download images by URL on the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.functions.retries import Backoff
from claimloom.operators.pictures import HTTP_TOO_MANY_REQUESTS
from claimloom.sources.web import fetch_url

_ATTEMPT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "image_bytes": pa.binary(),
    }
)
# Each task fetches URLs in chunks of this size to limit the response bodies held in memory.
_URLS_PER_FLUSH = 128


@dataclass(frozen=True)
class Downloader:
    """HTTP downloader with timeout, retry and concurrency settings.

    ``fetch(url, timeout)`` returns the status and body, or raises ``OSError``. Concurrent requests
    are capped at ``tasks * connections_per_task`` regardless of cluster size.
    """

    fetch: Callable[[str, float], tuple[int, bytes | None]] = fetch_url
    timeout_seconds: float = 10.0
    backoff: Backoff = Backoff()
    tasks: int = 8
    connections_per_task: int = 16

    def attempt(self, url: str) -> dict:
        """Fetch ``url``, retrying timeouts, network errors, 429 and 5xx. Return the last result."""
        for _ in self.backoff:
            try:
                status, body = self.fetch(url, self.timeout_seconds)
            except OSError:
                status, body = None, None
            if status is not None and status < 500 and status != HTTP_TOO_MANY_REQUESTS:
                break
        return dict(
            zip(_ATTEMPT_SCHEMA.names, (url, datetime.now(timezone.utc), status, body))
        )


def download(urls: DataFrame, downloader: Downloader = Downloader()) -> DataFrame:
    """Fetch each ``url`` and return its timestamp, status (null on timeout or I/O error) and body.

    Every evaluation of the result sends the requests, so write it once rather than reusing it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(downloader.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _URLS_PER_FLUSH):
                    url_chunk = batch["url"][
                        start : start + _URLS_PER_FLUSH
                    ].to_pylist()
                    for attempt in pool.map(downloader.attempt, url_chunk):
                        yield pa.RecordBatch.from_pylist([attempt], _ATTEMPT_SCHEMA)

    partitioned_urls = urls.select("url").repartition(downloader.tasks, "url")
    return partitioned_urls.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    )
