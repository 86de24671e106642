from __future__ import annotations

import io
import json
import time
import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib import error, parse, request

import pytest

from climalake.operators.requests import plan_requests
from climalake.plans.ingest import FetchError, ingest_raw
from climalake.queries.ingest import SERVICE_URL_SETTING, ingest_live
from climalake.queries.inputs import read_locations
from climalake.sources.service import (
    HttpClient,
    HttpService,
    default_locations,
    http_get,
)
from tests.rows import (
    assert_rows,
    collect_multiset,
    parse_date,
    snapshot_files,
    make_locations_df,
)

RUN_DATE = parse_date("2025-02-01")


def make_fake_service(
    calls_dir: Path, failures=(), delay_seconds: float = 0.0, max_connections: int = 4
) -> HttpService:
    """Build a fake service that records each call to a file and returns ``failures`` in order before each request succeeds."""
    calls_dir.mkdir(exist_ok=True)

    def fake_transport(url, params, timeout):
        prefix = f"{params['latitude']}_{params['start_date']}_"
        previous_attempts = len(list(calls_dir.glob(f"{prefix}*")))
        started_at = time.time()
        time.sleep(delay_seconds)
        call_record = {
            "parameters": params,
            "timeout": timeout,
            "started": started_at,
            "ended": time.time(),
        }
        (calls_dir / f"{prefix}{uuid.uuid4()}").write_text(json.dumps(call_record))
        if previous_attempts < len(failures):
            return failures[previous_attempts]
        temp_max = float(params["latitude"])
        values = {
            "temperature_2m_max": [temp_max],
            "temperature_2m_min": [0],
            "precipitation_sum": [0],
        }
        return 200, json.dumps(
            {"daily": {"time": [params["start_date"]], **values}, "new": {"a": 1}},
            indent=2,
        )

    return HttpService(
        HttpClient(transport=fake_transport, first_pause=0), max_connections
    )


def read_recorded_calls(calls_dir: Path) -> list[dict]:
    return [json.loads(path.read_text()) for path in calls_dir.iterdir()]


def test_ingest_sends_expected_params_and_stores_response_with_metadata(
    spark, lake, tmp_path
):
    locations_df = make_locations_df(spark, [('B"UE', -34.61, -58.38)])
    report = ingest_raw(
        spark, lake.root, RUN_DATE, locations_df, make_fake_service(tmp_path / "calls")
    )

    (call,) = read_recorded_calls(tmp_path / "calls")
    assert call["timeout"] == 30
    assert call["parameters"] == {
        "latitude": "-34.61",
        "longitude": "-58.38",
        "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum",
        "timezone": "auto",
        "start_date": "2025-01-02",
        "end_date": "2025-01-31",
    }
    (document,) = lake.raw.read().collect()
    envelope = json.loads(document.content)
    (payload,) = envelope.pop("data")
    assert envelope == {"run_date": "2025-02-01"}
    assert payload.pop("daily")["time"] == ["2025-01-02"]
    assert payload == {
        "new": {"a": 1},
        "_city_code": 'B"UE',
        "_start_date": "2025-01-02",
        "_end_date": "2025-01-31",
    }
    assert (report.requests, report.failed, report.days, report.landed) == (
        1,
        0,
        1,
        True,
    )


def test_requests_succeed_after_three_retries(spark, lake, tmp_path):
    flaky_service = make_fake_service(
        tmp_path / "calls", [(None, None), (429, "slow down"), (200, '{"daily": {}}')]
    )
    report = ingest_raw(spark, lake.root, RUN_DATE, service=flaky_service)
    assert_rows(
        report.outcomes,
        "city_code attempts fault",
        [(code, 4, None) for code in ("BUE", "SCL", "MAD", "MIA")],
    )


def test_failed_run_leaves_raw_unchanged_and_successful_run_overwrites_only_its_partition(
    spark, lake, tmp_path
):
    for run_date in (parse_date("2025-01-31"), RUN_DATE):
        ingest_raw(
            spark, lake.root, run_date, service=make_fake_service(tmp_path / "good")
        )
    files_before = snapshot_files(lake.raw.root)

    failing_service = make_fake_service(tmp_path / "bad", [(500, "")] * 4)
    with pytest.raises(FetchError) as exc_info:
        ingest_raw(spark, lake.root, RUN_DATE, service=failing_service)
    assert_rows(
        exc_info.value.report.outcomes,
        "attempts status fault",
        [(4, 500, "http_error")] * 4,
    )
    assert snapshot_files(lake.raw.root) == files_before

    single_location_df = make_locations_df(spark, [("A", 1.0, 1.0)])
    ingest_raw(
        spark,
        lake.root,
        RUN_DATE,
        single_location_df,
        make_fake_service(tmp_path / "good"),
    )
    assert_rows(
        lake.raw.read(), "run_folder", [("2025-01-31",)] * 4 + [("2025-02-01",)]
    )


def test_every_location_is_requested_during_outage(spark, lake, tmp_path):
    locations_df = make_locations_df(spark, [("A", float(n), 0.0) for n in range(20)])
    unresponsive_service = make_fake_service(
        tmp_path / "calls", [(None, None)] * 4, max_connections=1
    )
    with pytest.raises(FetchError) as exc_info:
        ingest_raw(spark, lake.root, RUN_DATE, locations_df, unresponsive_service)
    assert_rows(exc_info.value.report.outcomes, "attempts fault", [(4, "timeout")] * 20)


def test_client_backs_off_once_per_retry_round(spark, monkeypatch):
    backoff_delays = []
    # Patch only the client's time module because the session's background threads also call sleep.
    fake_time = SimpleNamespace(sleep=backoff_delays.append, monotonic=time.monotonic)
    monkeypatch.setattr("climalake.sources.service.time", fake_time)
    request_batches = (
        plan_requests(default_locations(spark), RUN_DATE).toArrow().to_batches()
    )
    calls = HttpClient(transport=lambda *_: (None, None)).fetch(iter(request_batches))
    assert [call["attempt"][0].as_py() for call in calls] == sorted([1, 2, 3, 4] * 4)
    assert backoff_delays == [1, 2, 4]


def test_ingest_live_reports_every_location_when_service_is_unreachable(
    spark, small_archive, tmp_path
):
    spark.conf.set(SERVICE_URL_SETTING, (tmp_path / "no_service").as_uri())
    try:
        outcomes_df = ingest_live(spark, small_archive)
    finally:
        spark.conf.unset(SERVICE_URL_SETTING)
    assert collect_multiset(outcomes_df, "location_id") == collect_multiset(
        read_locations(spark, small_archive), "location_id"
    )
    assert outcomes_df.filter("landed OR fault IS NULL").isEmpty()


def test_backfill_is_split_into_contiguous_non_overlapping_ranges(spark):
    requests_df = plan_requests(
        default_locations(spark).filter("city_code = 'MAD'"),
        RUN_DATE,
        days_back=7,
        days_per_request=3,
    )
    expected_ranges = [
        ("2025-01-25", "2025-01-27"),
        ("2025-01-28", "2025-01-30"),
        ("2025-01-31", "2025-01-31"),
    ]
    assert_rows(requests_df, "start_date end_date", expected_ranges)
    with pytest.raises(ValueError, match="days_back"):
        plan_requests(default_locations(spark), RUN_DATE, days_back=0)


def test_http_get_maps_success_error_and_timeout_to_status_and_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        outcome = parse.parse_qs(parse.urlsplit(url).query)["outcome"][0]
        if outcome == "refused":
            raise error.HTTPError(url, 429, "Too Many Requests", None, None)
        if outcome == "silent":
            raise TimeoutError
        return FakeResponse(f"{outcome} in {timeout}".encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    responses = [
        http_get("https://weather.invalid/v1", {"outcome": name}, 30)
        for name in ("°,&", "refused", "silent")
    ]
    assert responses == [(200, "°,& in 30"), (429, "Too Many Requests"), (None, None)]
