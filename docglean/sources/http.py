"""Live HTTP requests, made politely from the tasks.

Each host's addresses are dealt into a fixed number of lanes, and a lane is worked through by one
task, one request at a time. That is the limit per host, however many executors there are. Every
answer is checkpointed before anything reads it, so that no later action asks again.
"""

import socket
import ssl
import threading
import time
from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from string import punctuation
from typing import NamedTuple
from urllib.parse import SplitResult, quote, unquote, urlsplit
from urllib.request import getproxies, proxy_bypass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from docglean.functions.urls import drop_fragment, extract_host, is_web_url
from docglean.operators.sets import union_all
from docglean.scratch import checkpoint, checkpoint_with_metric
from docglean.sources.web import MAX_REDIRECTS, redirect_target

_RESPONSES_PER_BATCH = 32
_IDLE_CONNECTIONS = 64
_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "redirect_to": pa.string(),
        "content_type": pa.string(),
        "content": pa.binary(),
        "fetch_error": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    """A server's answer to one request."""

    status: int
    content: bytes | None = None
    content_type: str | None = None
    redirect_to: str | None = None


Transport = Callable[[str, Mapping[str, str], float], HttpResponse]


class HttpTransport:
    """Makes one task's GET requests, over a connection for each origin that it keeps open."""

    def __init__(self):
        self._idle: dict[tuple[str, str], HTTPConnection] = {}

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> HttpResponse:
        """Get a whole answer within ``timeout`` seconds. Redirects and errors are answers too."""
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https"):
            raise ValueError("not an http or https address")
        origin, reply = (parts.scheme, parts.netloc), None
        deadline = time.monotonic() + timeout
        if connection := self._idle.pop(origin, None):
            # The server may have closed the connection while it was idle.
            with suppress(ConnectionError):
                reply = _send_request(connection, parts, headers, deadline)
        if reply is None:
            connection = self._connection_to(parts, timeout)
            reply = _send_request(connection, parts, headers, deadline)
        self._idle[origin] = connection
        if len(self._idle) > _IDLE_CONNECTIONS:
            self._idle.pop(next(iter(self._idle))).close()
        return reply

    def __reduce__(self):
        """A copy for a task starts afresh, as sockets and TLS settings cannot be pickled."""
        return type(self), ()

    @cached_property
    def _tls(self) -> ssl.SSLContext:
        """Loading the trusted certificates can take longer than a request, so it is done once."""
        context = ssl.create_default_context()
        context.set_alpn_protocols(["http/1.1"])
        return context

    def _connection_to(self, address: SplitResult, timeout: float) -> HTTPConnection:
        proxy, login = _proxy_for(address)
        if address.scheme == "http":
            return HTTPConnection(proxy or address.netloc, timeout=timeout)
        connection = HTTPSConnection(
            proxy or address.netloc, timeout=timeout, context=self._tls
        )
        if proxy:
            connection.set_tunnel(address.netloc, headers=login)
        return connection


def _proxy_for(address: SplitResult) -> tuple[str | None, dict[str, str]]:
    """The proxy that the environment names for an address, and the header that logs in to it."""
    setting = getproxies().get(address.scheme)
    if not setting or proxy_bypass(address.netloc):
        return None, {}
    login, _, proxy = (urlsplit(setting).netloc or setting).rpartition("@")
    credentials = b64encode(unquote(login).encode()).decode()
    return proxy, {"Proxy-Authorization": f"Basic {credentials}"} if login else {}


def _send_request(
    connection: HTTPConnection,
    address: SplitResult,
    headers: Mapping[str, str],
    deadline: float,
) -> HttpResponse:
    """Ask and read. A socket's timeout starts anew with every byte, so a timer ends the wait."""
    target = quote(
        (address.path or "/") + (address.query and f"?{address.query}"), punctuation
    )
    proxy, login = _proxy_for(address)
    if proxy and address.scheme == "http":
        target = f"http://{address.netloc}{target}"
        headers = {**headers, **login}
    try:
        connection.request("GET", target, headers=headers)
        timer = threading.Timer(
            deadline - time.monotonic(), _shutdown_socket, [connection.sock]
        )
        timer.start()
        try:
            answer = connection.getresponse()
            content = answer.read()
        finally:
            timer.cancel()
            if time.monotonic() >= deadline:
                raise TimeoutError("no whole answer in time")
    except BaseException:
        connection.close()
        raise
    return HttpResponse(
        answer.status,
        content,
        answer.headers["Content-Type"],
        answer.headers["Location"],
    )


def _shutdown_socket(line: socket.socket) -> None:
    with suppress(OSError):
        line.shutdown(socket.SHUT_RDWR)


@dataclass(frozen=True)
class Crawler:
    """How requests are made.

    ``tokens`` maps an origin, such as ``https://api.code.example``, to its bearer token. A token
    goes to that origin only, even across redirects, and never into a column. Every address is
    requested, however its host has answered before. ``transport`` makes the single requests.
    """

    timeout_seconds: float = 20.0
    connections_per_host: int = 2
    pause_seconds: float = 0.25
    user_agent: str = "docglean"
    tokens: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = field(default_factory=HttpTransport)

    def request(self, addresses: DataFrame) -> DataFrame:
        """Request the http or https ``url`` of each distinct row, and whatever it redirects to.

        Gives a row per request made: the given columns with the ``url`` asked for, the ``hop``
        within its chain of redirects, and ``fetched_at``, ``status``, ``redirect_to``,
        ``content_type``, ``content`` and ``fetch_error``. A failure is a row, never an exception.
        """
        columns = addresses.columns
        wanted = addresses.withColumn("url", drop_fragment("url"))
        hops = []
        for hop in range(MAX_REDIRECTS + 1):
            wanted = wanted.where(is_web_url("url")).distinct()
            wanted, count = checkpoint_with_metric(wanted, F.count("*"))
            if hops and not count:
                break
            hops.append(checkpoint(self._ask(wanted).withColumn("hop", F.lit(hop))))
            onward = hops[-1].withColumn("url", redirect_target()).select(*columns)
            wanted = onward.subtract(union_all(hops).select(*columns))
        return union_all(hops)

    def _ask(self, addresses: DataFrame) -> DataFrame:
        lane = F.pmod(F.xxhash64("url"), F.lit(self.connections_per_host))
        tasks = addresses.sparkSession.sparkContext.defaultParallelism
        lanes = addresses.withColumn("_host", extract_host("url")).repartition(
            tasks, "_host", lane
        )
        schema = StructType([*lanes.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        return lanes.mapInArrow(self._work_through, schema).drop("_host")

    def _work_through(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ready_at = {}

        def respond(url: str, host: str) -> dict:
            time.sleep(max(0.0, ready_at.get(host, 0.0) - time.monotonic()))
            try:
                reply = self.transport(url, self._headers(url), self.timeout_seconds)
            except (OSError, HTTPException, ValueError) as error:
                return {"fetch_error": self._describe(error)}
            ready_at[host] = time.monotonic() + self.pause_seconds
            return reply._asdict()

        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                responses = [
                    {
                        **row,
                        **respond(row["url"], row["_host"]),
                        "fetched_at": datetime.now(UTC),
                    }
                    for row in batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(
                    responses, pa.schema([*batch.schema, *_RESPONSE_SCHEMA])
                )

    def _headers(self, url: str) -> dict[str, str]:
        parts = urlsplit(url)
        headers = {"User-Agent": self.user_agent}
        if token := self.tokens.get(f"{parts.scheme}://{parts.netloc.lower()}"):
            headers["Authorization"] = f"Bearer {token.strip()}"
        return headers

    def _describe(self, error: Exception) -> str:
        """An error as text for the log. Errors can quote headers, so tokens are blanked out."""
        text = f"{type(error).__name__}: {error}"
        for secret in (
            part for token in self.tokens.values() for part in token.split()
        ):
            text = text.replace(secret, "***")
        return text
