"""Tests for web service requests. No network is used; API keys and responses are fake."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from panelmend.folders import Location
from panelmend.plans import ingest, releases
from panelmend.service.calls import Service, read_journal_responses
from panelmend.service.transport import HttpTransport
from panelmend.sources.tables import REPLIES, Inputs
from tests.helpers import REACH, collect_rows

REQUEST = {"method": "POST", "path": "cells", "query": "value=1"}


@pytest.fixture
def http(monkeypatch):
    """Return a factory for a transport with stubbed results and the list of requests it sends."""

    def make_transport(*results):
        pending_results, sent_requests = list(results), []

        def urlopen(request, timeout):
            sent_requests.append(request)
            result = pending_results.pop(0)
            if isinstance(result, Exception):
                raise result
            status, body = result
            response = urllib.error.HTTPError(
                request.full_url, status, "", {}, io.BytesIO(body)
            )
            if status >= 400:
                raise response
            return response

        monkeypatch.setenv("TEST_KEY", "made up&key")
        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return HttpTransport("https://example.invalid/api/", "TEST_KEY"), sent_requests

    return make_transport


def test_api_key_is_sent_and_redacted_from_response(http):
    transport, sent_requests = http(
        (401, b"made up&key is wrong in ?apiKey=made+up%26key")
    )
    assert transport(REQUEST) == (401, "[key] is wrong in ?apiKey=[key]")
    [request] = sent_requests
    assert (
        request.full_url
        == "https://example.invalid/api/cells?apiKey=made+up%26key&value=1"
    )
    assert request.method == "POST"


def get_request_attempts(transport):
    attempts = Service(transport, 0, retries=2, backoff_seconds=0).tries(REQUEST)
    return [
        (attempt["status"], attempt["body"], attempt["settled"]) for attempt in attempts
    ]


def test_transient_errors_are_retried(http):
    transport, _ = http(ConnectionResetError("reset"), (503, b""), (200, b"OK"))
    assert get_request_attempts(transport) == [
        (None, "reset", False),
        (503, "", False),
        (200, "OK", True),
    ]


def test_persistent_connection_error_is_returned_as_final_response(http):
    transport, _ = http(*[TimeoutError("timed out")] * 3)
    assert get_request_attempts(transport)[-1] == (None, "timed out", True)


def test_missing_api_key_raises():
    with pytest.raises(RuntimeError, match="NO_SUCH_VARIABLE"):
        HttpTransport("https://example.invalid", "NO_SUCH_VARIABLE")(REQUEST)


def test_rate_limit_applies_across_connections_and_retries(spark, tmp_path):
    service = Service(
        lambda request: (503, ""), 0.05, connections=4, retries=1, backoff_seconds=0
    )
    requests_df = spark.range(12).selectExpr("'cells' AS path", "string(id) AS query")
    journal = Location(spark, str(tmp_path))
    service.call(requests_df, "GET", journal)
    # Intentionally truncated line, simulating a task that crashes mid-write.
    (tmp_path / "torn.json").write_text('{"query": "12", "status": 200, "body": "O')
    timestamps = collect_rows(
        read_journal_responses(journal, "query string").select(unix_micros("sent_at"))
    )
    assert len(timestamps) == 24
    assert (
        min(later - earlier for (earlier,), (later,) in zip(timestamps, timestamps[1:]))
        >= 50_000
    )


def test_rate_limit_requires_connection_count():
    with pytest.raises(ValueError, match="connections"):
        Service(lambda request: (200, "OK"), connections=None)


def make_fake_service(failing_year=None):
    def transport(request):
        params = dict(parse_qsl(request["query"]))
        if request["path"] == "indicator":
            return 200, json.dumps(
                [{"KPI_Code": "KPI_New", "KPI_Note": "NS Reach - CPD"}]
            )
        entity = f"E{params['page']}"
        if request["path"] == "entities/ns/":
            return 200, json.dumps([{"KPI_DON_code": entity}])
        assert params["showunpublished"] == "true"
        if request["path"] != "KpiValue" or params["kpicode"] not in (REACH, "KPI_New"):
            return 200, "[]"
        if params["year"] == failing_year:
            return 503, ""
        return 200, json.dumps(
            [{"doncode": entity, "value": 6}] if params["year"] == "2022" else []
        )

    return Service(transport, seconds_per_request=0)


def test_partially_failed_fetch_resumes_and_feeds_release(spark, tmp_path):
    data_dir = str(tmp_path)
    first_fetch_df = ingest.fetch_from_service(
        spark, data_dir, service=make_fake_service("2022"), pages=2
    )
    num_good, num_bad = first_fetch_df.agg(
        F.sum("good_replies"), F.sum("bad_replies")
    ).first()
    assert (num_good + num_bad, num_bad) == (1 + 2 * (1 + 9 * 4 + 9 * 2), 4)

    ingest.fetch_from_service(spark, data_dir, service=make_fake_service(), pages=2)
    raw_df = Inputs(spark, data_dir).read(REPLIES)
    assert (
        raw_df.count()
        == raw_df.select("reply_id").distinct().count()
        == num_good + 2 * num_bad
    )
    assert (
        collect_rows(ingest.scan_rejects(spark, data_dir), "recovered")
        == [(True,)] * num_bad
    )
    changes_df = releases.release_from_replies(spark, data_dir)
    assert collect_rows(changes_df, "doncode", "kpi_code", "value") == [
        (entity, f"{code}_IP", 6)
        for entity in ("E0", "E1")
        for code in ("KPI_New", REACH)
    ]
