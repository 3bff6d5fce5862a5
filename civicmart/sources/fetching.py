"""Fetch URLs in parallel on the executors."""

import os
from collections.abc import Iterator, Mapping
from hashlib import sha256
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from civicmart.runtime.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Source name for requests to regional API tables other than the GDP and RPP series.
REGIONAL = "regional"

# Maps each source to its access key's query parameter and the executor environment variable
# that holds the key.
ACCESS_KEYS = {
    **dict.fromkeys(("gdp", "rpp", REGIONAL), ("UserID", "CIVICMART_REGIONAL_KEY")),
    "census": ("key", "CIVICMART_CENSUS_KEY"),
}

_RESPONSE_SCHEMA = "http_status int, body string, error string"
_RESPONSE_ARROW_TYPES = {
    "http_status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
}

# Response bodies can be large, so tasks yield them in small batches.
_RESPONSES_PER_BATCH = 64

FetchResult = tuple[int | None, str | None, str | None]


def fetch(
    requests: DataFrame, connections: int, timeout_seconds: float = 60.0
) -> DataFrame:
    """Fetch each row's ``url`` for its ``source``; add ``http_status``, ``body`` and ``error``.

    A failed request still produces a row and doesn't stop the others. Every action on the result
    resends the requests, so write it to a table before any other use.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                request_args = zip(
                    chunk["url"].to_pylist(), chunk["source"].to_pylist(), strict=True
                )
                responses = [
                    send_request(
                        with_access_key(url, source, os.environ), timeout_seconds
                    )
                    for url, source in request_args
                ]
                for index, (name, dtype) in enumerate(_RESPONSE_ARROW_TYPES.items()):
                    chunk = chunk.append_column(
                        name, pa.array([row[index] for row in responses], dtype)
                    )
                yield chunk

    schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    return requests.repartition(connections, "url").mapInArrow(fetch_batches, schema)


def with_access_key(url: str, source: str, environment: Mapping[str, str]) -> str:
    """Append the source's access key to the URL, if a key is set and the URL uses HTTPS."""
    query_param, env_var = ACCESS_KEYS.get(source, ("", ""))
    parts = urlsplit(url)
    if parts.scheme != "https" or not environment.get(env_var):
        return url
    return f"{url}{'&' if parts.query else '?'}{urlencode({query_param: environment[env_var]})}"


def send_request(url: str, timeout_seconds: float) -> FetchResult:
    """Fetch a URL from a web service or a file-based mirror, and return the status, body and error.

    The error is only the exception's class name, because its message could leak the access key.
    """
    try:
        if urlsplit(url).scheme in ("http", "https"):
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace"), None
        file_system, path = FileSystem.from_uri(get_mirror_path(url))
        with file_system.open_input_stream(path) as stream:
            return None, stream.read().decode(errors="replace"), None
    except HTTPError as http_error:
        return http_error.code, _read_error_body(http_error), None
    except (OSError, HTTPException, ValueError) as error:
        return None, None, type(error).__name__


def get_mirror_path(url: str) -> str:
    """Return a response's mirror path: the URL's path, plus a hash of its query string, if any."""
    path, _, query = url.partition("?")
    return (
        f"{path.rstrip('/')}/{sha256(query.encode()).hexdigest()}.json"
        if query
        else path
    )


def _read_error_body(http_error: HTTPError) -> str | None:
    try:
        return http_error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None
