"""Tests for live HTTP fetching using fake transports. No test opens a network connection.

The token and proxy credentials are dummy test values.
"""

import http.client
import io
import pickle
import ssl
import threading
import time
from base64 import b64encode
from itertools import pairwise

import pytest
from pyspark import TaskContext

from docglean.sources.http import Crawler, HttpTransport, HttpResponse
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows, collect_rows

TOKEN = "made-up-token"


def create_urls_df(spark, *urls):
    return spark.createDataFrame(zip(urls), "url string")


def test_logs_every_hop_and_failure_and_scopes_token_to_origin(spark):
    def transport(url, headers, timeout):
        if url.endswith("slow"):
            raise TimeoutError(f"{timeout} seconds with {headers['Authorization']}")
        redirects = {
            "https://api.example/old": "new",
            "https://api.example/new": "//cdn.example/file",
        }
        redirects["https://api.example/loop"] = "loop"
        authorized = headers.get("Authorization") == f"Bearer {TOKEN}"
        return HttpResponse(
            301 if url in redirects else 200,
            str(authorized).encode(),
            None,
            redirects.get(url),
        )

    crawler = Crawler(
        5, pause_seconds=0, tokens={"https://api.example": TOKEN}, transport=transport
    )
    urls = [
        f"https://api.example/{path}" for path in ("old", "old#again", "loop", "slow")
    ]

    responses_df = crawler.request(
        create_urls_df(spark, *urls, "http://api.example/plain", None)
    )

    assert_same_rows(
        responses_df.select("url", "hop", "status", "content", "fetch_error"),
        [
            ("https://api.example/old", 0, 301, b"True", None),
            ("https://api.example/new", 1, 301, b"True", None),
            ("https://cdn.example/file", 2, 200, b"False", None),
            ("https://api.example/loop", 0, 301, b"True", None),
            ("http://api.example/plain", 0, 200, b"False", None),
            (
                "https://api.example/slow",
                0,
                None,
                None,
                "TimeoutError: 5 seconds with Bearer ***",
            ),
        ],
    )
    assert TOKEN not in repr(crawler)


def test_requests_respect_per_host_concurrency_and_rate_limits_and_run_once(spark):
    def transport(url, headers, timeout):
        return HttpResponse(
            200, content_type=f"{TaskContext.get().partitionId()} {time.monotonic()}"
        )

    crawler = Crawler(connections_per_host=2, pause_seconds=0.02, transport=transport)
    responses_df = crawler.request(
        create_urls_df(spark, *(f"https://busy.example/{n}" for n in range(40)))
    )

    traces = sorted(collect_rows(responses_df.select("content_type")))
    traces_by_partition = group_rows(
        (trace.split() for (trace,) in traces), lambda trace: trace[0]
    )
    assert len(traces) == 40 and len(traces_by_partition) <= 2
    for partition_traces in traces_by_partition.values():
        timestamps = sorted(float(trace[1]) for trace in partition_traces)
        assert all(later - earlier >= 0.02 for earlier, later in pairwise(timestamps))
    assert sorted(collect_rows(responses_df.select("content_type"))) == traces


def test_all_urls_are_requested_despite_earlier_host_failures(spark):
    requested_urls = []

    def transport(url, headers, timeout):
        requested_urls.append(url)
        if len(requested_urls) <= 3:
            raise TimeoutError("slow")
        return HttpResponse(200, content_type=str(len(requested_urls)))

    crawler = Crawler(connections_per_host=1, pause_seconds=0, transport=transport)
    responses_df = crawler.request(
        create_urls_df(spark, *(f"https://shaky.example/{n}" for n in range(200)))
    )
    assert_same_rows(
        responses_df["status", "content_type", "fetch_error"],
        [(None, None, "TimeoutError: slow")] * 3
        + [(200, str(n), None) for n in range(4, 201)],
    )


class FakeSocket:
    def __init__(self, *responses):
        self.answers, self.sent = list(responses), b""

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        return io.BytesIO(self.answers.pop(0) if self.answers else b"")

    def close(self):
        pass


class SlowSocket(io.RawIOBase):
    """Fake socket that returns an HTTP status line, then one byte at a time until shutdown."""

    def __init__(self):
        self.unsent = b"HTTP/1.1 200 X\r\n\r\n"
        self.stopped = threading.Event()

    def sendall(self, data):
        pass

    def makefile(self, mode):
        return io.BufferedReader(self)

    def readable(self):
        return True

    def readinto(self, buffer):
        data, self.unsent = b"" if self.stopped.wait(0.01) else self.unsent, b"."
        buffer[: len(data)] = data
        return len(data)

    def shutdown(self, how):
        self.stopped.set()

    def close(self):
        pass


@pytest.fixture
def sockets(monkeypatch):
    """Return a queue of fake sockets that new connections consume in order."""
    socket_queue = []
    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda self: setattr(self, "sock", socket_queue.pop(0)),
    )
    return socket_queue


def build_http_response(status):
    head = f"HTTP/1.1 {status} X\r\nLocation: /next\r\nContent-Type: text/html\r\nContent-Length: 2"
    return head.encode() + b"\r\n\r\n\xffa"


@pytest.mark.parametrize("status", [200, 301, 404])
def test_transport_returns_any_status_without_following_redirects(sockets, status):
    sockets.append(socket := FakeSocket(build_http_response(status)))
    headers = {"Authorization": f"Bearer {TOKEN}"}

    response = HttpTransport()("http://docs.example/é b%20?q=ü", headers, 60)

    assert response == HttpResponse(status, b"\xffa", "text/html", "/next")
    assert socket.sent.startswith(b"GET /%C3%A9%20b%20?q=%C3%BC HTTP/1.1")
    assert socket.sent.count(f"Authorization: Bearer {TOKEN}".encode()) == 1


def test_connection_is_reused_until_server_closes_it(sockets):
    sockets += [
        FakeSocket(build_http_response(200), build_http_response(201)),
        FakeSocket(build_http_response(202)),
    ]
    transport = HttpTransport()
    assert [transport("http://docs.example", {}, 60).status for _ in range(3)] == [
        200,
        201,
        202,
    ]


def test_certificates_are_loaded_once_for_all_connections(sockets, monkeypatch):
    ssl_contexts, transport = [], HttpTransport()
    monkeypatch.setattr(
        ssl.SSLContext,
        "load_default_certs",
        lambda ssl_context, _: ssl_contexts.append(ssl_context),
    )
    monkeypatch.setattr(
        http.client.HTTPSConnection, "connect", http.client.HTTPConnection.connect
    )
    sockets += [FakeSocket(build_http_response(200)) for _ in range(4)]

    assert [transport(f"https://docs{n}.example", {}, 60).status for n in range(3)] == [
        200
    ] * 3

    (ssl_context,) = ssl_contexts
    assert ssl_context.check_hostname and ssl_context.verify_mode == ssl.CERT_REQUIRED
    assert (
        pickle.loads(pickle.dumps(transport))("https://docs0.example", {}, 60).status
        == 200
    )


def test_proxy_request_uses_absolute_url(sockets, monkeypatch):
    sockets.append(socket := FakeSocket(build_http_response(200)))
    monkeypatch.setenv("no_proxy", "other.example")
    monkeypatch.setenv("http_proxy", "http://made:up@proxy.example:3128")
    HttpTransport()("http://docs.example/a", {}, 60)
    assert socket.sent.startswith(
        b"GET http://docs.example/a HTTP/1.1\r\nHost: docs.example"
    )
    assert b"Proxy-Authorization: Basic " + b64encode(b"made:up") in socket.sent


def test_slow_response_body_times_out(sockets):
    sockets.append(SlowSocket())
    with pytest.raises(TimeoutError):
        HttpTransport()("http://docs.example", {}, 0.2)


def test_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="http"):
        HttpTransport()("file:///etc/hostname", {}, 1)
