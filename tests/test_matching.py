"""The prefix index and the longest-prefix fallback join on hand-built hotels and readings."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from geoenrich.operators import hotels as H
from geoenrich.operators import weather as W
from geoenrich.operators.index import HotelIndex, prefix_buckets, prefix_expand
from geoenrich.operators.match import fanout, longest_prefix

from .helpers import feed, hotel_payload, weather_payload


# Hotels, readings and records here are made up for the tests.


def build_index(spark, payloads, precisions=(5, 4, 3), max_broadcast_bytes=None):
    hotels = H.distinct_hotels(feed(spark, payloads))
    kwargs = {} if max_broadcast_bytes is None else {"max_broadcast_bytes": max_broadcast_bytes}
    return HotelIndex(hotels, precisions, **kwargs)


def matches(spark, readings, index):
    msgs = W.messages(feed(spark, [weather_payload(lat, lng) for lat, lng in readings], keys=[f"w{i+1}" for i in range(len(readings))]))
    out = fanout(longest_prefix(msgs, index), index, ("id",))
    return Counter((r.msg_key, r.id, r.precision) for r in out.collect())


def test_one_hotel_is_filed_under_three_keys(spark):
    entries = prefix_expand(H.distinct_hotels(feed(spark, [hotel_payload("4100000000017", "u09wh")])))
    got = sorted((r.prefix, r.prefix_len, r.id, r.name) for r in entries.collect())
    name = "Hotel 4100000000017"
    assert got == [("u09", 3, "4100000000017", name), ("u09w", 4, "4100000000017", name), ("u09wh", 5, "4100000000017", name)]


def test_neighbouring_hotels_share_only_the_short_bucket(spark):
    rows = feed(spark, [hotel_payload("1", "u09wh"), hotel_payload("1", "u0900")])
    buckets = {r.prefix: r.hotel_count for r in prefix_buckets(prefix_expand(H.distinct_hotels(rows))).collect()}
    assert buckets == {"u09": 2, "u09w": 1, "u09wh": 1, "u090": 1, "u0900": 1}
    ids = {r.prefix: r.id_count for r in prefix_buckets(prefix_expand(H.distinct_hotels(rows))).collect()}
    assert ids["u09"] == 1


def test_precision_falls_back_from_five_to_three(spark):
    index = build_index(spark, [hotel_payload("A", "9euzy"), hotel_payload("B", "9suu0"), hotel_payload("C", "9tu11")])
    got = matches(spark, [(22.4791, -105.5412), (27.4791, -105.5412), (32.4791, -105.5412)], index)
    assert got == Counter({("w1", "A", 5): 1, ("w2", "B", 4): 1, ("w3", "C", 3): 1})


def fanout_hotels():
    return [
        hotel_payload("A", "u09wh"),
        hotel_payload("A", "u09wh"),
        hotel_payload("B", "u09wh"),
        hotel_payload("C", "u09wj"),
        hotel_payload("D", "u0900"),
        hotel_payload("E", "u09wh12"),
        hotel_payload("F", "u09w"),
    ]


FANOUT_READINGS = [(48.8702, 2.3021), (48.87, 2.33), (48.95, 2.2), (48.5, 2.0), (0.0, 0.0)]

FANOUT_EXPECTED = Counter(
    {("w1", "A", 5): 1, ("w1", "B", 5): 1, ("w2", "C", 5): 1}
    | {("w3", h, 4): 1 for h in "ABCEF"}
    | {("w4", h, 3): 1 for h in "ABCDEF"}
)


def test_fanout_duplicates_and_no_match(spark):
    got = matches(spark, FANOUT_READINGS, build_index(spark, fanout_hotels()))
    assert sum(got.values()) == 14
    assert got == FANOUT_EXPECTED


def test_same_rows_when_the_index_is_not_broadcast(spark):
    index = build_index(spark, fanout_hotels(), max_broadcast_bytes=0)
    assert not index.keys_dim.broadcastable and not index.entries_dim.broadcastable
    assert matches(spark, FANOUT_READINGS, index) == FANOUT_EXPECTED


def test_salted_fanout_gives_the_same_rows(spark):
    index = build_index(spark, fanout_hotels(), max_broadcast_bytes=0)
    msgs = W.messages(feed(spark, [weather_payload(lat, lng) for lat, lng in FANOUT_READINGS], keys=["w1", "w2", "w3", "w4", "w5"]))
    out = fanout(longest_prefix(msgs, index), index, ("id",), salt=4)
    assert Counter((r.msg_key, r.id, r.precision) for r in out.collect()) == FANOUT_EXPECTED


def test_empty_hotel_topic_matches_nothing(spark):
    index = build_index(spark, [])
    msgs = W.messages(feed(spark, [weather_payload(0.0, 0.0)]))
    lp = longest_prefix(msgs, index).collect()
    assert [(r.precision, r.bucket_size) for r in lp] == [(None, 0)]
    assert fanout(longest_prefix(msgs, index), index, ("id",)).count() == 0


def test_upper_case_geohash_is_indexed_but_never_matches(spark):
    index = build_index(spark, [hotel_payload("U", "U09WH")])
    assert {r.prefix for r in index.entries.collect()} == {"U09WH", "U09W", "U09"}
    assert matches(spark, [(48.8702, 2.3021)], index) == Counter()


def test_repeated_reading_repeats_its_output_but_redelivery_does_not(spark):
    index = build_index(spark, [hotel_payload("A", "u09wh")])
    p = weather_payload(48.8702, 2.3021)
    rows = feed(spark, [p, p], keys=["s", "s"])
    redelivered = rows.unionByName(rows.where(F.col("koffset") == 100))
    out = fanout(longest_prefix(W.messages(redelivered), index), index, ("id",))
    assert out.count() == 2


def test_plan_has_no_python_and_no_nested_loop(spark):
    index = build_index(spark, fanout_hotels())
    msgs = W.messages(feed(spark, [weather_payload(lat, lng) for lat, lng in FANOUT_READINGS]))
    plan = fanout(longest_prefix(msgs, index), index, ("id",))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_forecast_record_keeps_nulls_extra_fields_and_key(spark):
    import json

    from geoenrich.plans.common import envelope_messages, forecast_value

    index = build_index(spark, ['{"Id":"H1","geohash":"u09wh","Stars":4,"Tags":["a"]}'])
    rows = feed(spark, ['{"lat":48.8702,"lng":"2.3021","geohash":"old","station":{"b":1,"a":2}}'], keys=[None])
    msgs = envelope_messages(rows)
    out = fanout(longest_prefix(msgs, index), index, ("id", "hotel_json", "hotel_fields"))
    (r,) = out.select(
        "msg_key", "weather_fields", "hotel_fields", forecast_value(F.col("weather_json"), F.col("hotel_json"), F.col("precision")).alias("v")
    ).collect()
    value = json.loads(r.v)
    assert r.msg_key is None
    assert set(value) == {"weather", "hotel", "precision"} and value["precision"] == 5
    assert value["weather"] == {"lat": 48.8702, "lng": "2.3021", "geohash": "u09wh", "station": {"a": 2, "b": 1}}
    assert value["hotel"] == {
        "id": "H1", "name": None, "country": None, "city": None, "address": None,
        "latitude": None, "longitude": None, "geohash": "u09wh", "Stars": 4, "Tags": ["a"],
    }
    assert (r.weather_fields, r.hotel_fields) == (4, 10)
