"""The executors' fetcher with an in-process transport (no network)."""

from __future__ import annotations

import json

from citylake.sources.fetch import fetch, forecast_request, poi_request, replay_forecasts_job, replay_pois_job


def test_fetch_returns_status_and_body_per_location(spark):
    def fake_transport(url, params, timeout):
        # Made-up responses for the test: one city succeeds, one fails, one raises.
        if params.get("lat") == 30.0:
            return 200, json.dumps({"results": []})
        if params.get("lat") == 31.0:
            return 500, "server error"
        raise TimeoutError(f"timed out calling {url}?key={params.get('key')}")

    locations = spark.createDataFrame([("A", 30.0, 1.0), ("B", 31.0, 1.0), ("C", 32.0, 1.0)],
                                      "city string, lat double, lon double")
    out = {r.city: r for r in fetch(locations, "TomTom API", poi_request("secret-key"), fake_transport, 2).collect()}
    assert (out["A"].status, out["B"].status, out["C"].status) == (200, 500, -1)
    assert out["C"].body == "TimeoutError"
    assert all("secret-key" not in (r.body or "") for r in out.values())
    url, params = forecast_request(30.0, 1.0)
    assert "temperature_2m_max" in params["daily"] and params["timezone"] == "Africa/Cairo"


def test_recorded_answers_cover_every_location(spark, data_root):
    for job in (replay_forecasts_job, replay_pois_job):
        out = job(spark, f"{data_root}/sf0.01")
        assert out.count() == spark.read.parquet(f"{data_root}/sf0.01/locations.parquet").count()
        assert out.where("status = 200 and body is not null").count() > 0
