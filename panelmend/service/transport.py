"""Transports for sending a single request.

A *transport* is any picklable callable that takes a request and returns its status and body. A
request is a row as a dict, with at least ``method``, ``path`` and ``query``. This module imports
nothing from the rest of the package, so it can be pickled by value and shipped to executors.
"""

import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Any

Response = tuple[int | None, str | None]
Transport = Callable[[Mapping[str, Any]], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to the service over HTTP.

    The API key is read on the executor from the environment variable named by ``key_variable``. It
    never appears in a DataFrame, query plan or serialized task, and is redacted from responses.
    """

    base_url: str
    key_variable: str
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, Any]) -> Response:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"the environment variable {self.key_variable} holds no API key"
            )
        encoded_key = urllib.parse.quote_plus(api_key)
        query = "&".join(filter(None, [f"apiKey={encoded_key}", request["query"]]))
        url = f"{self.base_url.rstrip('/')}/{request['path']}?{query}"
        status, body = self._open(url, request["method"])
        return status, body.replace(encoded_key, "[key]").replace(api_key, "[key]")

    def _open(self, url: str, method: str) -> tuple[int | None, str]:
        request = urllib.request.Request(url, method=method)
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            return None, str(error)


def replay(request: Mapping[str, Any]) -> Response:
    """Return the request's ``recorded`` response, or 200 OK if it has none. Used for dry runs."""
    recorded = request["recorded"]
    if recorded is None:
        return HTTPStatus.OK.value, HTTPStatus.OK.phrase
    return recorded["status"], recorded["body"]
