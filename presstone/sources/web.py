"""Requests over HTTP that wait out rate limits and passing faults. They run inside tasks."""

import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

# Statuses that say "not now" rather than "never".
_PASSING_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


def send(request: Request, timeout: float) -> str:
    """Send one request and return the text of its response."""
    with urlopen(request, timeout=timeout) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class WebClient:
    """Tries a request up to ``attempts`` times. Its ``get`` can serve as a page fetcher.

    Between tries it waits as long as the server asks, or else for a random time that doubles with
    each try, so that many tasks do not all return at the same moment.
    """

    attempts: int = 4
    first_wait_seconds: float = 2.0
    longest_wait_seconds: float = 120.0
    timeout_seconds: float = 60.0
    transport: Callable[[Request, float], str] = send

    def get(self, url: str) -> str:
        """The text of a page."""
        return self.request(url)

    def request(
        self,
        url: str,
        body: bytes | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> str:
        """The text of the response to a GET or, with a body, to a POST."""
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"Not a web address: {url}")
        request = Request(url, body, {"User-Agent": "presstone"})
        for name, value in (headers or {}).items():
            # Headers can hold credentials, which must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        for failures in range(self.attempts - 1):
            try:
                return self.transport(request, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                if isinstance(error, HTTPError) and error.code not in _PASSING_STATUSES:
                    raise
                sleep(min(self._wait(error, failures), self.longest_wait_seconds))
        return self.transport(request, self.timeout_seconds)

    def _wait(self, error: Exception, earlier_failures: int) -> float:
        asked = (
            error.headers.get("Retry-After", "") if isinstance(error, HTTPError) else ""
        )
        if asked.isdecimal():
            return float(asked)
        return self.first_wait_seconds * 2**earlier_failures * random.uniform(0.5, 1.5)
