"""Whole-table queries against the plain-Python statement in ``bruteforce``.

Both the smallest scale and the odd-rows tables (nulls, repeated rows, repeated keys)
are checked.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoenrich.plans import common, decode, matching, messages, reports

from . import bruteforce as B
from .helpers import BASE_TS


def rows_of(folder, table):
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return [
        {k: (None if (v is None or (isinstance(v, float) and math.isnan(v))) else v) for k, v in r.items()}
        for r in df.to_dict("records")
    ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def weather(folder):
    return rows_of(folder, "weather_feed")


@pytest.fixture(scope="module")
def hotels(folder):
    return rows_of(folder, "hotel_feed")


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_weather_decode(spark, folder, weather):
    got = {}
    for r in decode.weather_json_decode(spark, folder).collect():
        got.setdefault((r.kpartition, r.koffset), r)
    for row in weather:
        r = got[(row["kpartition"], row["koffset"])]
        doc = B.decode(row["payload"])
        assert r.decoded == (doc is not None), row["payload"]
        if doc is None:
            continue
        assert same_float(r.lat, B.coordinate(doc, "lat")), row["payload"]
        assert same_float(r.lng, B.coordinate(doc, "lng")), row["payload"]
        assert same_float(r.avg_tmpr_c, B.number(doc, "avg_tmpr_c"))
        assert r.wthr_date == B.string(doc, "wthr_date")
        assert (r.year, r.month, r.day) == (B.integer(doc, "year"), B.integer(doc, "month"), B.integer(doc, "day"))


def test_weather_rejects(spark, folder, weather):
    got = Counter((r.kpartition, r.koffset, r.reason) for r in decode.weather_reject_split(spark, folder).collect())
    want = Counter()
    for row in weather:
        reason = B.weather_reason(B.decode(row["payload"]))
        if reason:
            want[(row["kpartition"], row["koffset"], reason)] += 1
    assert got == want


def test_weather_geohash(spark, folder, weather):
    got = Counter((r.kpartition, r.koffset, r.geohash) for r in decode.weather_geohash_enrich(spark, folder).collect())
    want = Counter()
    for row in weather:
        doc = B.decode(row["payload"])
        if B.weather_reason(doc) is None:
            want[(row["kpartition"], row["koffset"], B.geohash(B.coordinate(doc, "lat"), B.coordinate(doc, "lng")))] += 1
    assert got == want


def test_hotel_distinct(spark, folder, hotels):
    got = Counter((r.id, r.name, r.geohash, r.copies) for r in decode.hotel_record_distinct(spark, folder).collect())
    want = Counter((rec["id"], rec["name"], rec["geohash"], n) for rec, n in B.distinct_hotels(hotels).values())
    assert got == want


def test_hotel_rejects(spark, folder, hotels):
    got = Counter((r.kpartition, r.koffset, r.reason) for r in decode.hotel_reject_split(spark, folder).collect())
    want = Counter()
    for row in hotels:
        reason = B.hotel_reason(B.decode(row["payload"]))
        if reason:
            want[(row["kpartition"], row["koffset"], reason)] += 1
    assert got == want


@pytest.fixture(scope="module")
def expected_matches(weather, hotels):
    recs = [rec for rec, _ in B.distinct_hotels(hotels).values()]
    out = {}
    for key, (row, doc, cell) in B.valid_messages(weather).items():
        p, bucket = B.longest_prefix(cell, recs)
        out[key] = (row, doc, cell, p, bucket)
    return out


def test_longest_prefix_match(spark, folder, expected_matches):
    got = {(r.kpartition, r.koffset): (r.geohash, r.precision, r.bucket_size) for r in matching.longest_prefix_match(spark, folder).collect()}
    want = {k: (cell, p, len(bucket)) for k, (_, _, cell, p, bucket) in expected_matches.items()}
    assert got == want


def test_match_fanout(spark, folder, expected_matches):
    got = Counter((r.kpartition, r.koffset, r.precision, r.hotel_id) for r in matching.match_fanout(spark, folder).collect())
    want = Counter()
    for k, (_, _, _, p, bucket) in expected_matches.items():
        for rec in bucket:
            want[(*k, p, rec["id"])] += 1
    assert got == want


def test_precision_summary_laws(spark, folder, expected_matches):
    got = {r.precision: (r.messages, r.forecast_rows) for r in reports.precision_summary(spark, folder).collect()}
    want = {p: (0, 0) for p in (5, 4, 3, None)}
    for _, _, _, p, bucket in expected_matches.values():
        m, f = want[p]
        want[p] = (m + 1, f + len(bucket))
    assert got == want


def test_message_dedup_counts_deliveries(spark, folder, weather):
    got = {(r.kpartition, r.koffset): r.deliveries for r in messages.weather_message_dedup(spark, folder).collect()}
    assert got == dict(Counter((r["kpartition"], r["koffset"]) for r in weather))


def test_late_messages(spark, folder, weather):
    msgs = sorted({(r["kpartition"], r["koffset"]): r["kts"] for r in weather}.items())
    want = {}
    best = {}
    for (part, _), ts in msgs:
        n, late, worst = want.get(part, (0, 0, 0.0))
        prev = best.get(part)
        if prev is not None and prev > ts:
            late += 1
            worst = max(worst, (prev - ts).total_seconds())
        best[part] = ts if prev is None else max(prev, ts)
        want[part] = (n + 1, late, worst)
    got = {r.kpartition: (r.messages, r.late, r.max_lateness_s) for r in messages.late_message_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for part, (n, late, worst) in want.items():
        assert got[part][:2] == (n, late)
        assert got[part][2] == pytest.approx(worst, abs=1e-6)


def test_no_task_decodes_much_of_a_topic(spark, table_dir, monkeypatch):
    # Made-up payloads that don't compress, in 60 row groups of 100 rows.
    rng = random.Random(3)
    rows = [{"kpartition": 0, "koffset": i, "kts": BASE_TS, "msg_key": None, "payload": rng.randbytes(500).hex()} for i in range(6000)]
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(table_dir, "weather_feed.parquet"), row_group_size=100)
    monkeypatch.setattr(common, "TOPIC_SPLIT_BYTES", 100_000)
    per_task = common.weather_feed(spark, table_dir).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 6000
    assert max(r["count"] for r in per_task) <= 300
