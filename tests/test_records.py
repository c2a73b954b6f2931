"""Decoding, validation and renaming of single records, including awkward payloads."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from geoenrich.operators import hotels as H
from geoenrich.operators import weather as W
from geoenrich.session import configure

from .helpers import feed, hotel_payload, weather_payload


# The payloads below are made up for the tests, many of them deliberately corrupted.


def decoded(spark, payloads):
    return W.with_reason(feed(spark, payloads)).orderBy("koffset").collect()


def test_invalid_payloads_do_not_decode(spark):
    rows = decoded(spark, [None, "", "4g0j3459h0j340ttj", "}", "42", "[1]", "null", '"x"', "true", "{'lat':0,'lng':0}", '{"lat":NaN,"lng":0}', '{"lat":1,'])
    assert all(not r.decoded for r in rows)
    assert all(r.reason == "unparsable" for r in rows)
    assert all(r.lat is None and r.year is None for r in rows)


def test_valid_reading_fields(spark):
    (r,) = decoded(spark, [weather_payload(22.4791, -105.5412)])
    assert r.decoded and r.reason is None
    assert (r.lat, r.lng, r.avg_tmpr_f, r.avg_tmpr_c) == (22.4791, -105.5412, 71.6, 22.0)
    # month and day are passed through, never recomputed from the date
    assert (r.wthr_date, r.year, r.month, r.day) == ("2017-04-09", 2017, 9, 4)


def test_coordinate_coercions(spark):
    payloads = [
        '{"lat":0,"lng":0} x',
        '{"lat":50,"lat":0,"lng":0}',
        '{"lng":0}',
        '{"lat":"22.4791","lng":"-105.5412"}',
        '{"lat":null,"lng":"abc"}',
        '{"lat":91,"lng":0}',
        '{"lat":"NaN","lng":0}',
        '{"lat":true,"lng":[1]}',
        '  {\n "lat" : 1.5 ,\n "lng" : {"a": 1}\n}  ',
    ]
    rows = decoded(spark, payloads)
    got = [(r.reason, r.lat, r.lng) for r in rows]
    assert got[0] == (None, 0.0, 0.0)
    assert got[1] == (None, 0.0, 0.0)
    assert got[2][0] == "missing_coordinate"
    assert got[3] == (None, 22.4791, -105.5412)
    assert got[4] == (None, 0.0, 0.0)
    assert got[5][0] == "out_of_range"
    assert got[6][0] == "out_of_range" and math.isnan(got[6][1])
    assert got[7] == (None, 1.0, 0.0)
    assert got[8] == (None, 1.5, 0.0)


def test_typed_field_rules(spark):
    (r,) = decoded(spark, ['{"lat":1,"lng":2,"avg_tmpr_f":"70","avg_tmpr_c":null,"wthr_date":20170803,"year":2017.5,"month":"3","day":8}'])
    assert r.avg_tmpr_f is None and r.avg_tmpr_c is None
    assert r.wthr_date is None and r.year is None and r.month is None and r.day == 8


def test_names_are_case_sensitive(spark):
    (r,) = decoded(spark, ['{"Lat":1,"lng":2}'])
    assert r.decoded and r.reason == "missing_coordinate"


def test_enriched_geohash_replaces_old_one_and_keeps_other_fields(spark):
    rows = W.readings(feed(spark, ['{"lat":0,"lng":0,"geohash":"old","x":{"y":[1]}}']))
    (r,) = rows.select("geohash", W.weather_json(F.col("doc"), F.col("geohash")).alias("j")).collect()
    assert r.geohash == "s0000"
    assert json.loads(r.j) == {"lat": 0, "lng": 0, "geohash": "s0000", "x": {"y": [1]}}


def test_numeric_string_coordinates_stay_strings_in_output(spark):
    rows = W.readings(feed(spark, ['{"lat":"22.4791","lng":"-105.5412"}']))
    (r,) = rows.select("geohash", W.weather_json(F.col("doc"), F.col("geohash")).alias("j")).collect()
    assert r.geohash == "9euzy"
    assert json.loads(r.j) == {"lat": "22.4791", "lng": "-105.5412", "geohash": "9euzy"}


def hotel_rows(spark, payloads):
    return H.with_reason(feed(spark, payloads)).orderBy("koffset").collect()


def test_hotel_reject_reasons(spark):
    payloads = ['{"Id":"7"}', '{"Id":"7","geohash":"u09"}', '{"Id":"7","geohash":null}', '{"Id":"7","geohash":5}', "[1]", '{"Id":"7","geohash":"U09WH"}', '{"id":"7","geohash":"u09w"}']
    got = [r.reason for r in hotel_rows(spark, payloads)]
    assert got == ["no_geohash", "short_geohash", "no_geohash", "no_geohash", "unparsable", None, None]


def test_hotel_rename_overwrites_lower_case_names(spark):
    norm = H.normalise(feed(spark, ['{"id":"7","geohash":"u09wh","Stars":4}', hotel_payload("4100000000017", "u09wh")]))
    rows = norm.orderBy("koffset").collect()
    assert [rows[0][c] for c in H.NORMALISED_FIELDS] == [None] * 7
    assert rows[0].geohash == "u09wh" and rows[0].extra_fields == 1
    assert rows[1].id == "4100000000017" and rows[1].extra_fields == 0
    assert rows[1].latitude == "48.8702"


def test_hotel_raw_text_keeps_blanks_and_unicode(spark):
    rows = H.decode_hotels(feed(spark, ['{"Id":12,"Name":"\\tH\\u00f4tel \\u00e9 ","Stars":true,"geohash":"u09wh"}'])).collect()
    assert rows[0].raw_id == "12"
    assert rows[0].raw_name == "\tHôtel é "


def test_equal_records_collapse_in_any_field_order(spark):
    a = '{"Id":"1","Name":"A","geohash":"u09wh","Stars":4}'
    b = '{ "Stars": 4.0, "geohash": "u09wh", "Name": "A", "Id": "1" }'
    c = '{"Id":"1","Name":"A ","geohash":"u09wh","Stars":4}'
    out = H.distinct_hotels(feed(spark, [a, b, c, a])).orderBy("name").collect()
    assert [(r.name, r.copies) for r in out] == [("A", 3), ("A ", 1)]


def test_only_decimal_text_is_a_coordinate(spark):
    texts = ["inf", "Infinity", "-INF", "1d", "2f", "0x1p3", "nan", "", " 7.5 ", "1e1", "-3", "+4", "NaN"]
    got = [r.lat for r in decoded(spark, ['{"lat":"%s","lng":1}' % t for t in texts])]
    assert got[:-1] == [0.0] * 8 + [7.5, 10.0, -3.0, 4.0] and math.isnan(got[-1])


def test_nested_names_keep_their_last_value(spark):
    configure(spark)
    rows = W.readings(feed(spark, ['{"lat":0,"lng":0,"x":{"y":1,"y":2}}']))
    (r,) = rows.select(W.weather_json(F.col("doc"), F.col("geohash")).alias("j")).collect()
    assert json.loads(r.j)["x"] == {"y": 2}


def test_numbers_compare_by_value_at_any_depth(spark):
    groups = [
        ["4", "4.0", "4e0", "0.4E+1", "400e-2"],
        ["100000000000000000000", "1e20", "1.0E20"],
        ["0.1", "0.10", "1e-1"],
        ["0", "0.0", "-0.0", "0e5"],
        ["-12.5", "-1.25e1"],
        ["0.12345678901234567890123", "0.123456789012345678901230"],
        ["0.12345678901234567890124"],
        ['"4"'], ['"4.0"'], ['"a \\" 4.0 \\\\"'], ["true"], ["null"], ['"' + 'x\\"1.0' * 3000 + '"'],
    ]
    payloads, copies = [], []
    for shape in ("%s", "[1,%s]", '{"b":{"a":[%s,"1.0"]}}'):
        for group in groups:
            payloads += ['{"Id":"1","geohash":"u09wh","Extra":%s}' % (shape % text) for text in group]
            copies.append(len(group))
    out = H.distinct_hotels(feed(spark, payloads)).collect()
    assert sorted(r.copies for r in out) == sorted(copies)
    extras = [json.loads(r.hotel_json)["Extra"] for r in out]
    for number in (4, 10**20, 0.1, 0, -12.5):
        assert number in extras and [1, number] in extras and {"b": {"a": [number, "1.0"]}} in extras
