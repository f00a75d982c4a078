"""Raw API responses: usable bodies, quarantine reasons and number handling."""

from __future__ import annotations

from datetime import datetime

import pytest
from layercake.sources.http import fetch_pages, land_pages, page_urls

T = datetime(2026, 3, 2, 8, 0)
SCHEMA = "response_id long, endpoint string, request_url string, http_status int, fetched_at timestamp_ntz, body string"

# made-up response bodies covering each outcome
USERS_OK = ('{"users": [{"id": 7, "firstName": "Ren\\u00e9e", "lastName": null, "age": 31, "extra": 1,'
            ' "company": {"address": {"city": "Lyon", "state": "ARA", "stateCode": "A", "country": "France"}}},'
            ' {"id": 8, "firstName": "Renée"}], "total": 2, "skip": 0, "limit": 30}')
CARTS_OK = ('{"carts": [{"id": 1, "userId": 7, "total": 30.5, "products": ['
            '{"id": 11, "title": "Lamp", "price": "10.25", "quantity": 2, "total": 20.5},'
            '{"id": 12, "title": "Mug", "price": "$5", "quantity": "1", "total": 10}]},'
            ' {"id": 2, "userId": 8, "total": "0", "products": []}, {"id": 3, "userId": 8}]}')
ROWS = [
    (1, "users", "u?skip=0", 200, T, USERS_OK),
    (2, "carts", "c?skip=0", 200, T, CARTS_OK),
    (3, "users", "u?skip=30", None, T, None),
    (4, "users", "u?skip=60", 429, T, '{"message": "slow down"}'),
    (5, "carts", "c?skip=30", 200, T, '{"carts": [{"id": 1'),
    (6, "carts", "c?skip=60", 200, T, '{"carts": null}'),
    (7, "users", "u?skip=90", 200, T, '{"users": []}'),
    (8, "users", "u?skip=120", 200, T, None),
    (9, "carts", "c?skip=90", 200, T, '[1, 2]'),
]


def test_fetch_pages_with_injected_fetcher(spark):
    urls = page_urls(spark, "https://shop.invalid/users", total=95, limit=30)
    assert urls.count() == 4

    def fake_fetch(url):
        skip = int(url.rsplit("=", 1)[1])
        return (200, '{"users": []}') if skip < 90 else (None, None)

    got = {r.request_url.rsplit("=", 1)[1]: r.http_status for r in fetch_pages(urls, fetch=fake_fetch).collect()}
    assert got == {"0": 200, "30": 200, "60": 200, "90": None}


def test_landing_goes_on_where_it_stopped(spark, tmp_path):
    """A made-up endpoint notes each request; page 60 never answers, and the first run stops at page 90."""
    log, path = tmp_path / "requests", str(tmp_path / "landed")
    urls = page_urls(spark, "https://shop.invalid/users", total=300, limit=30)

    def answer(stops):
        def fetch(url):
            skip = url.rsplit("=", 1)[1]
            if stops and skip == "90":
                raise RuntimeError("stopped")
            with open(log, "a") as f:
                f.write(skip + "\n")
            return (503, "busy") if skip == "60" else (200, "{}")
        return fetch

    with pytest.raises(Exception, match="stopped"):
        land_pages(urls, path, answer(True), parts=5, pause=0)
    kept = {r.request_url for r in spark.read.parquet(path).where("http_status = 200").collect()}
    asked = log.read_text().split()
    landed = land_pages(urls.union(urls), path, answer(False), parts=5, pause=0)
    later = log.read_text().split()[len(asked):]
    assert kept and not {u.rsplit("=", 1)[1] for u in kept} & set(later)
    tries = {r.request_url.rsplit("=", 1)[1]: r["count"] for r in landed.groupBy("request_url").count().collect()}
    assert tries == {str(k): 3 if k == 60 else 1 for k in range(0, 300, 30)}
    land_pages(urls, path, answer(False), pause=0)
    assert len(log.read_text().split()) == len(asked) + len(later)


def test_long_bodies_come_in_parts():
    """Forty bodies of a million characters are handed on a few at a time, not all at once."""
    from unittest.mock import MagicMock

    import pandas as pd

    urls = MagicMock()
    urls.select.return_value.mapInPandas = lambda run, schema: run
    run = fetch_pages(urls, lambda url: (200, url.ljust(1_000_000)))
    asked = [f"page {k}" for k in range(40)]
    parts = list(run(iter([pd.DataFrame({"request_url": asked})])))
    assert max(map(len, parts)) <= 5
    assert [b.rstrip() for part in parts for b in part["body"]] == asked
