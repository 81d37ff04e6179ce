"""Fetching, landing and loading feed days; small helpers."""

import datetime as dt
import json
import os
import statistics

import pytest

from shoplens.__main__ import query_job
from shoplens.functions.dates import day_range, days_between
from shoplens.operators import projections
from shoplens.plans import regional
from shoplens.sources import feed


def payload(day: str, deaths: str = "1") -> str:
    """Made up for the test: one region and the national total, with odd white space."""
    item = {"gubun": "r1", "deathCnt": deaths, "defCnt": "1,024", "localOccCnt": "-", "qurRate": "2.5", "stdDay": day}
    return json.dumps({"items": [item, {**item, "gubun": "합계"}]}, ensure_ascii=False, indent=1) + "\n\n"


def service(day: str) -> str:
    if day.endswith("-03"):
        raise ConnectionError("timeout at https://feed.example/?serviceKey=made-up-key%3D%3D&day=" + day)
    return payload(day)


def broken(day: str) -> str:
    raise TimeoutError("no answer")


def test_days_are_landed_unchanged_and_failures_recorded(spark, scratch):
    got = feed.ingest_days(spark, days_between(spark, "2024-01-01", "2024-01-05"), service, scratch, tasks=2)
    rows = {str(r.day): (r.landed, r.item_count, r.error) for r in got.collect()}
    assert len(rows) == 5 and rows["2024-01-02"] == (True, 2, None)
    assert rows["2024-01-03"] == (False, None, "timeout at https://feed.example/?serviceKey=***&day=2024-01-03")
    landed = feed.read_fetches(spark, scratch).where("payload is not null")
    assert {r.payload for r in landed.collect()} == {payload(f"2024-01-0{d}") for d in (1, 2, 4, 5)}
    records = [json.loads(r.value) for r in spark.read.text(f"{scratch}/failures").collect()]
    assert records == [{"status": "failed", "type": "ConnectionError", "day": "2024-01-03", "error": rows["2024-01-03"][2],
                        "parameters": {"start_day": "2024-01-03", "end_day": "2024-01-03"}}]


def test_loads_follow_the_landed_payloads(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"

    def run(first, last, fetch):
        feed.ingest_days(spark, days_between(spark, first, last), fetch, landing, tasks=2)
        rows = regional.load_landed_days(spark, landing, store).collect()
        return sorted((str(r.day), r.deaths, r.confirmed, r.local_cases, r.case_rate) for r in rows)

    fact = lambda day, deaths=1: (f"2024-01-0{day}", deaths, 1024, None, 2.5)
    assert run("2024-01-04", "2024-01-05", service) == [fact(4), fact(5)]
    # Earlier days may come later, and a failed fetch changes nothing.
    assert run("2024-01-01", "2024-01-02", service) == [fact(1), fact(2), fact(4), fact(5)]
    assert run("2024-01-01", "2024-01-05", broken) == [fact(1), fact(2), fact(4), fact(5)]
    assert run("2024-01-02", "2024-01-02", lambda day: payload(day, "7")) == [fact(1), fact(2, 7), fact(4), fact(5)]
    assert run("2024-01-04", "2024-01-04", lambda day: '{"items": []}') == [fact(1), fact(2, 7), fact(5)]


@pytest.mark.parametrize("text,clean", [
    ("apiKey=a%2Bb&x=1", "apiKey=***&x=1"), ('{"token": "t0"}', '{"token": "***"}'), ("Password: p w", "Password: *** w"),
    ("the monkey=5 bananas", "the monkey=5 bananas"), ("no data for 2024-01-03", "no data for 2024-01-03")])
def test_secrets_are_blanked(text, clean):
    assert feed.without_secrets(text) == clean


def test_day_ranges(spark):
    assert [r.day for r in day_range(spark, "2024-01-06", 1, 3).collect()] == ["2024-01-05", "2024-01-04"]
    assert [r.day for r in days_between(spark, "2024-02-28", "2024-03-01").collect()] == ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert not days_between(spark, "2024-01-02", "2024-01-01").collect()


def test_helpers(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", None, 2)], "category1 string, name string, n int")
    assert projections.drop_incomplete(df).count() == 1
    out = projections.sql_over_views(spark, {"t": df}, "SELECT count(*) AS c FROM t WHERE n > 1")
    assert out.first().c == 1


def test_sql_over_the_raw_tables(spark, data_root):
    got = query_job(spark, os.path.join(data_root, "odd"), "SELECT count(*) AS n FROM reviews JOIN products USING (product_id)")
    assert got.first().n > 0


def test_factor_correlations(spark):
    rows = [("2022-01-01", float(v), r) for v, r in ((1, 2.0), (2, 4.0), (3, 6.0))]
    rows += [("2022-01-02", 5.0, r) for r in (1.0, 2.0)] + [("2022-01-03", None, 1.0), ("2022-01-04", 1.0, None), ("2022-01-04", 1.0, 3.0)]
    rows += [("2022-01-05", v, r) for v, r in ((1.0, 9.0), (2.0, 1.0), (4.0, 3.0))]
    mart = lambda scale: spark.createDataFrame([(d, v, r and r * scale) for d, v, r in rows], "day string, value double, case_rate double")
    got = [{r.day: (r.n, r.correlation and round(r.correlation, 9)) for r in regional.factor_correlations({"x": mart(s)}).collect()}
           for s in (1, 7)]
    assert got[0] == got[1] == {"2022-01-01": (3, 1.0), "2022-01-02": (2, None), "2022-01-04": (1, None),
                                "2022-01-05": (3, round(statistics.correlation([1, 2, 4], [9, 1, 3]), 9))}
