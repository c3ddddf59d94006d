"""Offline tests for the default HTTP transport and retry policy. The API key is a dummy value."""

import json
from unittest.mock import Mock

import pytest

from tests.support import make_df
from wattledger.reporting import logger
from wattledger.sources import http

URL = "https://readings.example.invalid/daily"


def test_connection_is_reused_until_failure_or_host_change(monkeypatch):
    monkeypatch.setattr(http, "HTTPSConnection", mock_connect := Mock())
    mock_connect.return_value.getresponse.return_value = Mock(
        status=429, read=lambda: b'{"error": "slow down"}'
    )
    transport = http.KeepAliveTransport()
    assert (
        transport(URL, 1)
        == transport(f"{URL}?offset=2", 1)
        == (429, '{"error": "slow down"}')
    )
    assert mock_connect.call_count == 1

    mock_connect.return_value.request.side_effect = [ConnectionResetError(), None, None]
    with pytest.raises(OSError):
        transport(URL, 1)
    transport(URL, 1)
    transport("https://other.example.invalid", 1)
    assert mock_connect.call_count == 3


def test_transport_rejects_file_urls():
    with pytest.raises(OSError, match="not an HTTP"):
        http.KeepAliveTransport()("file:///etc/hostname", 1)


def test_backoff_increases_with_each_retry(monkeypatch):
    delays = []
    monkeypatch.setattr(http.time, "sleep", delays.append)
    source = http.PagedSource("made-up-key", transport=lambda url, timeout: (502, ""))
    assert [attempt["attempt"] for attempt in source.attempts(URL)] == [0, 1, 2, 3]
    assert delays == [0, 1.5, 3, 4.5]


def test_repr_omits_api_key():
    assert "made-up-key" not in repr(http.PagedSource("made-up-key"))


def test_successful_response_redacts_all_api_key_formats_and_remains_valid_json(spark):
    def make_payload(api_key: str) -> dict:
        return {
            "url": f"{URL}?api_key={api_key}",
            "note": f"{{'API_KEY': '{api_key}'}}",
            "api_key": api_key,
            "response": {},
        }

    body = json.dumps(make_payload("made-up/key")).replace("/", "\\/")
    schema = "feed_id BIGINT, pull_no INT, kind STRING, page_offset BIGINT, endpoint STRING, length INT"
    source = http.PagedSource(
        "made-up/key", connections=1, transport=lambda url, timeout: (200, body)
    )
    (attempt,) = source.fetch(
        make_df(spark, schema, [(1, 1, "page", 0, URL, 5)])
    ).collect()
    assert json.loads(attempt.body) == make_payload("***REDACTED***")


def test_library_logger_redacts_api_key(caplog):
    url = f"{URL}?api_key=made-up-key&offset=0"
    logger.error("could not read %s", url, exc_info=OSError(url))
    assert (
        caplog.text.count("api_key=***REDACTED***&offset=0") == 2
        and "made-up-key" not in caplog.text
    )
