"""Market, port and vessel jobs on small payloads made up for the tests, with results worked out by hand."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from quaysight.operators import vessels
from quaysight.sources.tables import SCHEMAS

AS_OF = datetime(2026, 8, 13, tzinfo=timezone.utc)


def table(spark, name, rows, columns):
    """Rows of an input table; columns that aren't given are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    given = [schema[c.strip()] for c in columns.split(",")]
    rows = [tuple(float(v) if f.dataType.typeName() == "double" and v is not None else v for f, v in zip(given, row)) for row in rows]
    return spark.createDataFrame([], schema).unionByName(spark.createDataFrame(rows, StructType(given)), allowMissingColumns=True)


def listed(df, columns):
    return sorted((tuple(r[c] for c in columns.split()) for r in df.collect()), key=str)


@pytest.fixture
def payloads(spark):
    day = lambda d, h=0: datetime(2026, 8, d, h)
    freight = {"FBX11": [{"date": "a", "value": 1}, {"date": "b", "value": 6000}], "FBX13": [100, 1600], "FBX21": [1250], "FBX51": [None], "FBX31": []}
    bodies = [
        (1, "freight", day(10), None, json.dumps(freight)), (2, "freight", day(11), None, '{"FBX11": [300'), (3, "freight", day(20), None, '{"FBX11": [3000]}'),
        (4, "fx", day(10), None, json.dumps({"base": "USD", "rates": {"EUR": 0.9, "CNY": 7.0}})), (5, "fx", day(12), None, None),
        (6, "weather", day(1), "USLAX", json.dumps({"weather": [{"description": "fog"}, {"description": "rain"}], "wind": {"speed": 2.5}, "main": {"temp": 18.25}})),
        (7, "weather", day(1), "USLAX", json.dumps({"weather": [], "wind": {"speed": 1}, "main": {"temp": 1}})),
        (8, "weather", day(2), "NLRTM", json.dumps({"weather": [{"description": "sun"}], "wind": {"speed": 0}, "visibility": 4550, "main": {"temp": -3}})),
        (9, "positions", day(1), None, json.dumps({"features": [
            {"mmsi": 111111111, "geometry": {"coordinates": [4.5, 51.5]}, "properties": {"sog": 9.5}},
            {"geometry": {"coordinates": [5, 52, 0]}, "properties": {"mmsi": 222222222, "cog": 90}},
            {"mmsi": 333333333, "geometry": {"coordinates": [1]}, "properties": {}}]})),
        (10, "positions", day(2), None, json.dumps({"features": [
            {"mmsi": 111111111, "geometry": {"coordinates": [6, 53]}, "properties": {}}, {"mmsi": 111111111, "geometry": {"coordinates": [7, 54]}, "properties": {}}]})),
        (11, "vessels", day(3), None, json.dumps([
            {"MMSI": "111111111", "name": " blue star ", "IMO": 9000001, "SHIPTYPE": 70, "dwt": 50000}, {"mmsi": "444444444", "vessel_name": "Red Star", "imo": 9000002, "shipType": 79},
            {"mmsi": "555555555", "name": "Tanker", "imo": 9000003, "shipType": 80}, {"mmsi": "666666666", "name": "Small", "imo": 1000000, "shipType": 71},
            {"mmsi": "", "name": "Mute", "imo": 9000004, "shipType": 71}])),
    ]
    return table(spark, "api_payloads", bodies, "payload_id, source, fetched_at, port_code, body")


def test_vessel_registry(spark, payloads):
    assert listed(vessels.flatten_positions(payloads), "mmsi lat lon sog cog") == [("111111111", 54.0, 7.0, 0.0, 0.0), ("222222222", 52.0, 5.0, 0.0, 90.0)]
    pings = table(spark, "ais_pings", [(1, "OLD", 9000002, "444444444", 1.0, 1.0), (2, "RED STAR", 9000002, "444444444", 2.0, 3.0), (3, "KNOWN", 9000009, "777777777", 8.0, 9.0),
                                       (4, "GHOST", 0, "888888888", 8.0, 9.0)], "ingest_seq, vessel_name, imo_number, mmsi, current_lat, current_lon")
    found = vessels.normalize_vessels(payloads, pings.where("imo_number > 0"))
    assert listed(found, "imo_number mmsi vessel_name dwt operator lat lon position_source") == [
        (9000001, "111111111", "BLUE STAR", 50000, "Unknown", 54.0, 7.0, "live_ais"), (9000002, "444444444", "RED STAR", 80000, "Unknown", 2.0, 3.0, "estimated")]
    assert listed(vessels.merge_vessel_registry(found, pings), "imo_number vessel_name lat position_source") == [
        (9000001, "BLUE STAR", 54.0, "live_ais"), (9000002, "RED STAR", 2.0, "estimated"), (9000009, "KNOWN", 8.0, "estimated")]
