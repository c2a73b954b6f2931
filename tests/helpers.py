from __future__ import annotations

import datetime as dt
from collections import Counter

from geoenrich.sources.topics import TOPIC_SCHEMA

BASE_TS = dt.datetime(2017, 9, 20, tzinfo=dt.timezone.utc)


# Every record built here is made up for the tests.


def feed(spark, payloads, keys=None, partition=0, start=100):
    """A topic table of ``payloads`` at consecutive offsets of one partition."""
    keys = keys or [f"k{i}" for i in range(len(payloads))]
    rows = [
        (partition, start + i, BASE_TS + dt.timedelta(minutes=i), keys[i], p) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def weather_payload(lat, lng, **extra):
    import json

    doc = {"lng": lng, "lat": lat, "avg_tmpr_f": 71.6, "avg_tmpr_c": 22.0, "wthr_date": "2017-04-09", "year": 2017, "month": 9, "day": 4}
    doc.update(extra)
    return json.dumps(doc)


def hotel_payload(hotel_id, geohash, **extra):
    import json

    doc = {
        "Id": hotel_id,
        "Name": f"Hotel {hotel_id}",
        "Country": "FR",
        "City": "Paris",
        "Address": "1 Rue Exemple",
        "Latitude": "48.8702",
        "Longitude": "2.3021",
        "geohash": geohash,
    }
    doc.update(extra)
    return json.dumps(doc)


def multiset(rows):
    return Counter(tuple(r) for r in rows)
