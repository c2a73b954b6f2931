"""Plain-Python statements of what the queries compute, for checking the Spark plans.

Everything here runs row by row on small inputs (the smallest scale and the odd-rows
tables): strict JSON through the standard ``json`` module, the geohash by interval
bisection, and the longest-prefix match by scanning every hotel.  It shares no code with
the library.
"""

from __future__ import annotations

import json
import math
import re

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CAPITALISED = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]


def _no_constants(name):
    raise ValueError(f"non-numeric literal {name}")


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def decode(text):
    """The JSON object in ``text`` (trailing text ignored, last repeated name wins), or
    None when ``text`` is null, empty, malformed or not an object."""
    if text is None:
        return None
    body = text.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def coordinate(doc, name):
    if name not in doc:
        return None
    v = doc[name]
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*", v, re.ASCII):
        return float(v)
    return 0.0


def number(doc, name):
    v = doc.get(name)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def integer(doc, name):
    v = doc.get(name)
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def string(doc, name):
    v = doc.get(name)
    return v if isinstance(v, str) else None


def geohash(lat, lng, precision=5):
    """Geohash by bisection: longitude first, a value on a split goes to the upper half."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    point = [lng, lat]
    bits = []
    for i in range(5 * precision):
        axis = i % 2
        mid = (lo[axis] + hi[axis]) / 2
        if point[axis] >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    out = []
    for c in range(precision):
        n = 0
        for b in bits[5 * c : 5 * c + 5]:
            n = n * 2 + b
        out.append(ALPHABET[n])
    return "".join(out)


def weather_reason(doc):
    if doc is None:
        return "unparsable"
    if "lat" not in doc or "lng" not in doc:
        return "missing_coordinate"
    lat, lng = coordinate(doc, "lat"), coordinate(doc, "lng")
    if math.isnan(lat) or math.isnan(lng) or not (-90 <= lat <= 90) or not (-180 <= lng <= 180):
        return "out_of_range"
    return None


def hotel_reason(doc):
    if doc is None:
        return "unparsable"
    g = doc.get("geohash")
    if not isinstance(g, str):
        return "no_geohash"
    if len(g) < 4:
        return "short_geohash"
    return None


def normalise_hotel(doc):
    renamed = {name.lower(): doc.get(name) for name in CAPITALISED}
    drop = set(CAPITALISED) | set(renamed)
    return {**renamed, **{k: v for k, v in doc.items() if k not in drop}}


def _numbers_as_float(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_numbers_as_float(x) for x in v]
    return {k: _numbers_as_float(x) for k, x in v.items()}


def canonical(record):
    return json.dumps(_numbers_as_float(record), sort_keys=True, ensure_ascii=False)


def distinct_hotels(hotel_rows):
    """``{canonical json: (normalised record, copies)}`` over valid hotel rows."""
    out = {}
    for row in hotel_rows:
        doc = decode(row["payload"])
        if hotel_reason(doc) is not None:
            continue
        rec = normalise_hotel(doc)
        key = canonical(rec)
        prev = out.get(key)
        out[key] = (rec, (prev[1] if prev else 0) + 1)
    return out


def index_keys(g, precisions=(5, 4, 3)):
    longest, *shorter = sorted(precisions, reverse=True)
    return {g} | {g[:p] for p in shorter}


def valid_messages(weather_rows):
    """``{(kpartition, koffset): (row, doc, geohash)}`` for valid weather rows."""
    out = {}
    for row in weather_rows:
        doc = decode(row["payload"])
        if weather_reason(doc) is None:
            cell = geohash(coordinate(doc, "lat"), coordinate(doc, "lng"))
            out[(row["kpartition"], row["koffset"])] = (row, doc, cell)
    return out


def longest_prefix(cell, hotels, precisions=(5, 4, 3)):
    """``(precision, [hotel records])`` of the longest prefix of ``cell`` with hotels."""
    for p in sorted(precisions, reverse=True):
        bucket = [rec for rec in hotels if cell[:p] in index_keys(rec["geohash"], precisions)]
        if bucket:
            return p, bucket
    return None, []


def haversine_km(lat1, lng1, lat2, lng2, radius=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2 - lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(a)))


def hotel_first_seen(hotel_rows):
    """``{canonical json: smallest kts of its valid rows}``."""
    out = {}
    for row in hotel_rows:
        doc = decode(row["payload"])
        if hotel_reason(doc) is None:
            key = canonical(normalise_hotel(doc))
            out[key] = min(out.get(key, row["kts"]), row["kts"])
    return out


def cell_xy(g):
    """Integer cell indexes ``(x, y)`` of a 5-character geohash."""
    bits = []
    for ch in g:
        n = ALPHABET.index(ch)
        bits.extend((n >> (4 - i)) & 1 for i in range(5))
    x = y = 0
    for i, b in enumerate(bits):
        if i % 2 == 0:
            x = x * 2 + b
        else:
            y = y * 2 + b
    return x, y
