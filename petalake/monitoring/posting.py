"""HTTP transport for webhook delivery. Runs on executors, so it imports nothing else from the library."""

from __future__ import annotations

import http.client
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit, urlunsplit

import pandas as pd

# Takes the URL, JSON body, idempotency key and timeout; returns the HTTP status code.
PostFunction = Callable[[str, str, str, float], int]

DELIVERED = "delivered"
FAILED = "failed"
NOT_CONFIGURED = "not_configured"

TIMEOUT_SECONDS = 10.0

# Circuit breaker: after this many consecutive unanswered requests, a task defers its remaining cards to the next run.
_MAX_UNANSWERED_REQUESTS = 3


class WebhookClient:
    """A ``PostFunction`` for a single webhook that reuses its connection across requests."""

    def __init__(self) -> None:
        self._connection: http.client.HTTPConnection | None = None

    def __call__(self, url: str, body: str, key: str, timeout: float) -> int:
        is_reused = self._connection is not None
        connection = self._connection or _connection_to(url, timeout)
        self._connection = None
        path = urlunsplit(urlsplit(url)._replace(scheme="", netloc=""))
        try:
            headers = {"Content-Type": "application/json", "Idempotency-Key": key}
            connection.request("POST", path, body.encode(), headers)
            response = connection.getresponse()
            response.read()
        except Exception as error:
            connection.close()
            # The server may close an idle connection at any time, so retry once on a new one.
            if (
                is_reused
                and isinstance(error, OSError)
                and not isinstance(error, TimeoutError)
            ):
                return self(url, body, key, timeout)
            raise
        self._connection = connection
        return response.status


def attempt(
    post: PostFunction,
    url: str,
    call_id: int,
    payload: str,
    timeout: float = TIMEOUT_SECONDS,
) -> tuple[int, str, int | None, str | None]:
    """Post a card and return its call ID, outcome, status code and error.

    Exceptions are caught and reported as failures, with the secret URL redacted from the message.
    """
    try:
        status = post(url, payload, str(call_id), timeout)
    except Exception as error:
        return (
            call_id,
            FAILED,
            None,
            f"{type(error).__name__}: {error}".replace(url, "<webhook>"),
        )
    return (
        (call_id, DELIVERED, status, None)
        if 200 <= status < 300
        else (call_id, FAILED, status, "refused")
    )


def post_batches(
    batches: Iterator[pd.DataFrame], url: str, timeout: float, post: PostFunction
) -> Iterator[pd.DataFrame]:
    """Post each batch of cards and yield its delivery outcomes, one row per card."""
    consecutive_unanswered = 0
    for batch in batches:
        outcomes = []
        for call_id, payload in zip(batch["call_id"], batch["payload"]):
            if consecutive_unanswered < _MAX_UNANSWERED_REQUESTS:
                outcomes.append(attempt(post, url, call_id, payload, timeout))
                consecutive_unanswered = (
                    consecutive_unanswered + 1 if outcomes[-1][2] is None else 0
                )
            else:
                outcomes.append(
                    (
                        call_id,
                        FAILED,
                        None,
                        "not tried, because the webhook does not answer",
                    )
                )
        outcomes_pdf = pd.DataFrame(
            outcomes, columns=["call_id", "outcome", "status_code", "error"]
        )
        yield outcomes_pdf.astype({"status_code": "Int32"})


def _connection_to(url: str, timeout: float) -> http.client.HTTPConnection:
    target = urlsplit(url)
    connection_class = (
        http.client.HTTPConnection
        if target.scheme == "http"
        else http.client.HTTPSConnection
    )
    proxy = (
        None
        if urllib.request.proxy_bypass(target.netloc)
        else urllib.request.getproxies().get(target.scheme)
    )
    first_hop = urlsplit(proxy) if proxy else target
    connection = connection_class(first_hop.hostname, first_hop.port, timeout=timeout)
    if proxy:
        connection.set_tunnel(target.hostname, target.port)
    return connection
