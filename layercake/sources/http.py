"""JSON pages fetched over HTTP on the executors and landed raw.

The page URLs are a DataFrame (one row per page, e.g. from
:func:`page_urls`), so Spark spreads the requests over tasks. Each request is
a GET with a timeout; a task retry repeats only GETs. The raw body, status
and fetch time are returned as rows and should be landed before parsing, so
that parsing can be rerun without fetching again.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bodies are handed to Spark whenever they add up to so many characters.
HANDED_ON = 4_000_000

RESPONSE_SCHEMA = "request_url string, http_status int, fetched_at timestamp_ntz, body string"


def page_urls(spark: SparkSession, endpoint_url: str, total: int, limit: int = 30) -> DataFrame:
    """One URL per page of ``limit`` records: ``<endpoint_url>?limit=<limit>&skip=<skip>``."""
    pages = spark.range(0, max(total, 0), limit).select(F.col("id").alias("skip"))
    sep = "&" if "?" in endpoint_url else "?"
    return pages.select(F.concat(F.lit(f"{endpoint_url}{sep}limit={limit}&skip="), F.col("skip").cast("string"))
                        .alias("request_url"))


def get_json(url: str, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """GET ``url``: (status, body text). No response gives (None, None)."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"}, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = resp.getcode() or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (http.client.HTTPException, OSError):  # no answer, or one cut short
        return None, None


def fetch_pages(urls: DataFrame, fetch: Callable[[str], tuple[int | None, str | None]] = get_json,
                url_column: str = "request_url") -> DataFrame:
    """Fetch every URL in ``urls`` on the executors: request_url, http_status, fetched_at, body."""

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["request_url", "http_status", "fetched_at", "body"])
        return out.astype({"http_status": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for url in batch[url_column]:
                status, body = fetch(url)
                out.append((url, status, datetime.now(), body))
                held += len(body or "")
                if held >= HANDED_ON:
                    yield frame(out)
                    out, held = [], 0
            yield frame(out)

    return urls.select(url_column).mapInPandas(run, RESPONSE_SCHEMA)


def landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """The raw responses in the landing folder ``path``; none if it does not exist yet."""
    try:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], RESPONSE_SCHEMA)


def open_pages(urls: DataFrame, landed: DataFrame, attempts: int, url_column: str = "request_url") -> DataFrame:
    """The different URLs that no landed response has answered and that were tried fewer than ``attempts`` times.

    An answer is a body with a status from 200 to 299.
    """
    answer = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    closed = landed.groupBy("request_url").agg(F.count(F.lit(1)).alias("tries"), F.count_if(answer).alias("answers")).where(
        (F.col("answers") > 0) | (F.col("tries") >= attempts))
    return urls.select(F.col(url_column).alias("request_url")).distinct().join(closed, "request_url", "left_anti")


def land_pages(urls: DataFrame, path: str, fetch: Callable[[str], tuple[int | None, str | None]] = get_json,
               url_column: str = "request_url", parts: int = 1, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """Fetch every URL that has no answer yet and append the raw responses to the Parquet folder ``path``.

    The folder is the record of what was fetched: a run that is started again
    asks only for pages still open. ``parts`` splits the URLs into appends of their
    own, so a run that stops loses at most the part it was at. Pages without an answer
    are asked for again after ``pause`` seconds, up to ``attempts`` times over all runs; each try is a row.
    Parsing then reads the landed copy, so it can be rerun without fetching.
    Returns the landed folder as a DataFrame.
    """
    spark = urls.sparkSession
    part = F.pmod(F.xxhash64("request_url"), F.lit(parts))
    for attempt in range(attempts):
        if attempt:
            if open_pages(urls, landed_pages(spark, path), attempts, url_column).isEmpty():
                break
            time.sleep(pause)
        for k in range(parts):
            missing = open_pages(urls, landed_pages(spark, path), attempts, url_column)
            fetch_pages(missing.where(part == k), fetch).write.mode("append").parquet(path)
    return landed_pages(spark, path)
