"""HTTP requests made from inside tasks."""

from __future__ import annotations

import random
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple


class Response(NamedTuple):
    """What came back. Both parts are None if nothing did."""

    status: int | None
    body: bytes | None

    def content(self) -> bytes:
        """The body of a successful response."""
        if self.status != 200:
            raise OSError(
                f"HTTP status {self.status}" if self.status else "No response"
            )
        return self.body


@dataclass(frozen=True)
class HttpClient:
    """Fetches a URL, trying again with growing pauses after time-outs, rate limits and server errors."""

    timeout_seconds: float = 600
    attempts: int = 4
    first_pause_seconds: float = 1

    def __call__(
        self,
        url: str,
        data: bytes | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> Response:
        request = urllib.request.Request(url, data, dict(headers or {}))
        response = self._try(request)
        for retry in range(self.attempts - 1):
            if (
                response.status is not None
                and response.status != 429
                and response.status < 500
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry * random.uniform(0.5, 1.5))
            response = self._try(request)
        return response

    def _try(self, request: urllib.request.Request) -> Response:
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as reply:
                return Response(reply.status or 200, reply.read())
        except urllib.error.HTTPError as error:
            return Response(error.code, error.read())
        except (OSError, HTTPException):
            return Response(None, None)
