"""Report and variant queries against plain-Python versions on the odd-rows tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from geoenrich.plans import  matching, reports

from . import bruteforce as B
from .test_tables import rows_of


@pytest.fixture(scope="module")
def world(data_root):
    folder = os.path.join(data_root, "odd")
    weather = rows_of(folder, "weather_feed")
    hotel_rows = rows_of(folder, "hotel_feed")
    distinct = B.distinct_hotels(hotel_rows)
    recs = [(key, rec) for key, (rec, _) in distinct.items()]
    msgs = B.valid_messages(weather)
    matches = {}
    for k, (row, doc, cell) in msgs.items():
        p, bucket = B.longest_prefix(cell, [rec for _, rec in recs])
        matches[k] = (row, doc, cell, p, bucket)
    return folder, weather, hotel_rows, distinct, matches


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_hotel_match_counts(spark, world):
    folder, _, _, distinct, matches = world
    per = Counter()
    for _, _, _, p, bucket in matches.values():
        for rec in bucket:
            per[(B.canonical(rec), p)] += 1
    want = Counter()
    for key, (rec, _) in distinct.items():
        at = [per[(key, p)] for p in (5, 4, 3)]
        want[(rec["id"], rec["geohash"], *at, sum(at))] += 1
    got = Counter((r.id, r.geohash, r.at_5, r.at_4, r.at_3, r.total) for r in reports.hotel_match_counts(spark, folder).collect())
    assert got == want


def test_hotel_daily_weather(spark, world):
    folder, _, _, _, matches = world
    groups = defaultdict(list)
    for _, doc, _, p, bucket in matches.values():
        for rec in bucket:
            groups[(rec["id"], B.string(doc, "wthr_date"))].append((p, B.number(doc, "avg_tmpr_f"), B.number(doc, "avg_tmpr_c")))
    got = {(r.hotel_id, r.wthr_date): r for r in reports.hotel_daily_weather(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        r = got[key]
        f = [v[1] for v in vals if v[1] is not None]
        c = [v[2] for v in vals if v[2] is not None]
        assert r.readings == len(vals) and r.best_precision == max(v[0] for v in vals)
        assert close(r.avg_tmpr_f, sum(f) / len(f) if f else None)
        assert close(r.avg_tmpr_c, sum(c) / len(c) if c else None)


def test_country_monthly_temperature(spark, world):
    folder, _, _, _, matches = world
    groups = defaultdict(list)
    for _, doc, _, _, bucket in matches.values():
        for rec in bucket:
            groups[(rec["country"], B.integer(doc, "year"), B.integer(doc, "month"))].append((rec["id"], B.number(doc, "avg_tmpr_c")))
    got = {(r.country, r.year, r.month): r for r in reports.country_monthly_temperature(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        c = [v[1] for v in vals if v[1] is not None]
        r = got[key]
        assert (r.match_rows, r.hotels) == (len(vals), len({v[0] for v in vals if v[0] is not None}))
        assert close(r.avg_tmpr_c, sum(c) / len(c) if c else None)


def test_hot_cells_and_station_ranking(spark, world):
    folder, _, _, _, matches = world
    cells = defaultdict(lambda: [0, None, 0])
    keys = defaultdict(lambda: [0, 0])
    for row, _, cell, p, bucket in matches.values():
        c = cells[cell]
        c[0] += 1
        c[1] = p
        c[2] += len(bucket)
        k = keys[row["msg_key"]]
        k[0] += 1
        k[1] += len(bucket)
    top = sorted(cells.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    want = [(i + 1, g, n, p, f) for i, (g, (n, p, f)) in enumerate(top)]
    got = sorted((r.rank, r.geohash, r.messages, r.precision, r.forecast_rows) for r in reports.hot_cell_readings(spark, folder).collect())
    assert got == want
    total = sum(v[1] for v in keys.values())
    order = sorted(keys.items(), key=lambda kv: (-kv[1][1], -kv[1][0], kv[0] is not None, kv[0] or ""))[:10]
    want = [(i + 1, k, n, f) for i, (k, (n, f)) in enumerate(order)]
    rows = sorted(reports.station_fanout_top(spark, folder).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.msg_key, r.messages, r.forecast_rows) for r in rows] == want
    assert all(close(r.share, r.forecast_rows / total if total else 0.0) for r in rows)


def test_partition_skew(spark, world):
    folder, weather, _, _, matches = world
    want = {}
    for r in weather:
        p = want.setdefault(r["kpartition"], {"rows": 0, "offs": set()})
        p["rows"] += 1
        p["offs"].add(r["koffset"])
    got = {r.kpartition: r for r in reports.partition_skew_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for part, w in want.items():
        valid = [m for k, m in matches.items() if k[0] == part]
        r = got[part]
        assert (r.rows, r.messages, r.min_offset, r.max_offset) == (w["rows"], len(w["offs"]), min(w["offs"]), max(w["offs"]))
        assert (r.valid, r.forecast_rows) == (len(valid), sum(len(m[4]) for m in valid))


def test_fanout_histogram(spark, world):
    folder, _, _, _, matches = world
    want = Counter()
    rows = Counter()
    for _, _, _, p, bucket in matches.values():
        if p is not None:
            b = int(math.floor(math.log2(len(bucket))))
            want[(p, b, 2**b)] += 1
            rows[(p, b, 2**b)] += len(bucket)
    got = {(r.precision, r.bin, r.lo): (r.messages, r.forecast_rows) for r in reports.fanout_histogram(spark, folder).collect()}
    assert got == {k: (n, rows[k]) for k, n in want.items()}


def test_hotel_coverage_by_city(spark, world):
    folder, _, _, distinct, matches = world
    hit = {B.canonical(rec) for *_, bucket in matches.values() for rec in bucket}
    want = defaultdict(lambda: [0, 0])
    for key, (rec, _) in distinct.items():
        g = want[(rec["country"], rec["city"])]
        g[0] += 1
        g[1] += key in hit
    got = {(r.country, r.city): (r.hotels, r.matched) for r in reports.hotel_coverage_by_city(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def group_positions(folder, group="forecast-enricher"):
    latest, high = {}, {}
    for r in rows_of(folder, "group_offsets"):
        if r["group_id"] == group and r["topic"] == "weather_readings":
            p = r["kpartition"]
            cand = (r["commit_ts"], r["committed_offset"])
            latest[p] = max(latest.get(p, cand), cand)
            high[p] = max(high.get(p, r["committed_offset"]), r["committed_offset"])
    return {p: v[1] for p, v in latest.items()}, high


def test_as_of_hotel_time(spark, world):
    folder, _, hotel_rows, distinct, matches = world
    first = B.hotel_first_seen(hotel_rows)
    want = Counter()
    for (part, off), (row, _, cell, _, _) in matches.items():
        known = [rec for key, (rec, _) in distinct.items() if first[key] <= row["kts"]]
        p, bucket = B.longest_prefix(cell, known)
        for rec in bucket:
            want[(part, off, p, rec["id"])] += 1
    got = Counter((r.kpartition, r.koffset, r.precision, r.hotel_id) for r in matching.forecast_as_of_hotel_time(spark, folder).collect())
    assert got == want
