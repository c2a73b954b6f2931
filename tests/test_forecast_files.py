"""Forecasts repeat the text of messages and hotels many times; their files must not."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geoenrich.plans import  matching
from geoenrich.sources.topics import TOPIC_SCHEMA
from tests.helpers import BASE_TS, hotel_payload, weather_payload

# Messages and hotels are made up for the tests.
MESSAGES, HOTELS = 300, 200
CITY_MESSAGES, CITY_HOTELS = 60, 5000
# The text of a forecast is longer than this.
TEXT_BYTES = 300
PLACES = [(48.8702, 2.3021, "u09w"), (40.7128, -74.006, "dr5r"), (35.6895, 139.6917, "xn77")]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Messages in turn from three places, each with many hotels."""
    folder = str(tmp_path_factory.mktemp("crowded"))
    weather = [weather_payload(*PLACES[i % 3][:2], avg_tmpr_c=i / 7, wthr_date=f"2017-04-{i % 5 + 1:02}") for i in range(MESSAGES)]
    hotels = [hotel_payload(str(i * 7919), PLACES[i % 3][2], Name=f"{i * 104729 % 99991:x}", Address=f"{i * 15485863 % 999983:x}") for i in range(HOTELS * 3)]
    for name, payloads in (("weather_feed", weather), ("hotel_feed", hotels)):
        rows = [(0, i, BASE_TS, f"k{i % 11}", p) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("forecast-enricher", "weather_readings", 0, 100, BASE_TS)], "group_id string, topic string, kpartition int, committed_offset long, commit_ts timestamp").write.parquet(f"{folder}/group_offsets.parquet")
    return folder


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


@pytest.fixture
def written_bytes(spark, monkeypatch, table_dir):
    """Bytes that jobs have written to their run folders during the test."""
    monkeypatch.setattr("geoenrich.session.run_dir", lambda _, job: f"{table_dir}/{job}-{len(os.listdir(table_dir))}")
    return lambda: stored_bytes(table_dir)


def test_envelopes_are_stored_in_few_bytes(spark, crowded, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("envelopes"))
    matching.forecast_envelope(spark, crowded).write.mode("overwrite").parquet(out)
    text = spark.read.parquet(out).agg(F.count("*"), F.sum(F.length("value"))).first()
    assert text[0] == MESSAGES * HOTELS
    assert stored_bytes(out) < text[1] / 50


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Messages from one place with more hotels than a Parquet page can hold the text of several times."""
    folder = str(tmp_path_factory.mktemp("city"))
    hotels = [hotel_payload(str(i * 7919), "u09w", Name=sha256(b"%d" % i).hexdigest(), Address=sha256(b"-%d" % i).hexdigest() * 4) for i in range(CITY_HOTELS)]
    weather = [weather_payload(48.8702, 2.3021, avg_tmpr_c=i / 7) for i in range(CITY_MESSAGES)] + ["[1]", "[1]"]
    for name, payloads in (("weather_feed", weather), ("hotel_feed", hotels)):
        rows = [(0, i, BASE_TS, "k", p) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("other", "weather_readings", 0, 100, BASE_TS)], "group_id string, topic string, kpartition int, committed_offset long, commit_ts timestamp").write.parquet(f"{folder}/group_offsets.parquet")
    return folder


def forecast_bytes_a_row(spark, city, table_dir, job) -> float:
    job(spark, city)
    folders = [d for d, names, _ in os.walk(table_dir) if os.path.basename(d) == "forecasts" and "checkpoints" not in d]
    assert len(folders) == 1
    held = spark.read.option("recursiveFileLookup", "true").parquet(folders[0]).where("value is not null")
    assert held.count() == CITY_MESSAGES * CITY_HOTELS
    return stored_bytes(folders[0]) / (CITY_MESSAGES * CITY_HOTELS)
