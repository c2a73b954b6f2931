"""Hotel-side and payload-profile queries against plain-Python versions (odd-rows tables)."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from geoenrich.plans import decode

from . import bruteforce as B
from .test_tables import rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, rows_of(folder, "hotel_feed"), rows_of(folder, "weather_feed")


def test_prefix_buckets(spark, odd):
    folder, hotel_rows, _ = odd
    buckets = defaultdict(list)
    for rec, _ in B.distinct_hotels(hotel_rows).values():
        for key in B.index_keys(rec["geohash"]):
            buckets[key].append(rec["id"])
    want = {k: (len(k), len(v), len({i for i in v if i is not None})) for k, v in buckets.items()}
    got = {r.prefix: (r.prefix_len, r.hotel_count, r.id_count) for r in decode.hotel_prefix_buckets(spark, folder).collect()}
    assert got == want


def as_text(v):
    """A JSON value as the text the normalised columns hold."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def test_normalised_fields(spark, odd):
    folder, hotel_rows, _ = odd
    want = Counter()
    for row in hotel_rows:
        doc = B.decode(row["payload"])
        if B.hotel_reason(doc) is None:
            rec = B.normalise_hotel(doc)
            want[(row["kpartition"], row["koffset"], as_text(rec["id"]), as_text(rec["name"]), rec["geohash"], len(rec) - 8)] += 1
    got = Counter(
        (r.kpartition, r.koffset, r.id, r.name, r.geohash, r.extra_fields) for r in decode.hotel_field_normalize(spark, folder).collect()
    )
    assert got == want


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_payload_field_profile(spark, odd):
    folder, hotel_rows, weather_rows = odd
    want = {}
    for source, rows in (("weather", weather_rows), ("hotel", hotel_rows)):
        msgs = {(r["kpartition"], r["koffset"]): r["payload"] for r in rows}
        docs = [d for d in (B.decode(p) for p in msgs.values()) if d is not None]
        seen = defaultdict(lambda: [0, set()])
        for d in docs:
            for name, value in d.items():
                seen[name][0] += 1
                seen[name][1].add(json_type(value))
        for name, (n, types) in seen.items():
            want[(source, name)] = (n, round(n / len(docs), 9), len(types))
    got = {(r.source, r.field): (r.messages, round(r.share, 9), r.json_types) for r in decode.payload_field_profile(spark, folder).collect()}
    assert got == want
