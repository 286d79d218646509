"""Event-body validation on made-up deliveries against Python's json module."""

from __future__ import annotations

import datetime as dt
import json

from estrato.functions.time import iso_instant
from estrato.sources.events import FEED_SCHEMA, field_types, validate_events

FIELDS = [("event_id", str), ("event_type", str), ("event_timestamp", str), ("uf_sigla", str),
          ("ano", int), ("taxa_alfabetizacao", (int, float)), ("meta_pactuada", (int, float))]

# Made-up bodies covering the shapes a feed delivers, broken ones included.
BODIES = [
    '{"event_id": "a", "ano": 2024, "taxa_alfabetizacao": 61.5, "meta_pactuada": 70}',
    '\n\t{"event_id": "b", "uf_sigla": " sp"}\r\n',
    '{\n  "event_id": "c",\n  "event_type": "NOVA_MEDICAO_DESEMPENHO",\n  "extra": {"x": [1, 2]}\n}',
    '{"event_id": "d", "ano": "2024"}',
    '{"event_id": "e", "ano": 2024.5}',
    '{"event_id": "f", "taxa_alfabetizacao": null}',
    '{"event_id": 7}',
    '{"event_id": "g", "ano": true}',
    '{"event_id": "h"',
    "", "null", "[]", "{}", "   ",
]


def python_view(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    values = []
    for name, kind in FIELDS:
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, kind)):
            return False, None
        values.append(float(v) if v is not None and kind is not str and kind is not int else v)
    return True, tuple(values)


def test_validation_agrees_with_python(spark):
    ts = dt.datetime(2025, 1, 1)
    feed = spark.createDataFrame([(i, ts, b) for i, b in enumerate(BODIES)], FEED_SCHEMA)
    got = {r.seq: r for r in validate_events(feed).collect()}
    for i, body in enumerate(BODIES):
        ok, values = python_view(body)
        assert got[i].valid == ok, body
        if ok:
            assert tuple(got[i][3:]) == values, body
        else:
            assert all(v is None for v in tuple(got[i][3:])), body


def test_only_one_whole_json_object_is_valid(spark):
    """Made-up bodies: whatever follows the object makes a delivery invalid."""
    bodies = ['{"event_id":"a"}', ' {"event_id":"a"}\n', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} junk }',
              '{"event_id":"a"} // {}', '{"event_id":"a"},"mark":{}']
    feed = spark.createDataFrame([(k, None, b) for k, b in enumerate(bodies)], FEED_SCHEMA)
    rows = {r.seq: r.valid for r in validate_events(feed).collect()}
    assert [rows[k] for k in range(len(bodies))] == [True, True, False, False, False, False]


def test_a_body_cannot_add_fields_from_outside(spark):
    """Made-up bodies that would be valid only together with what is written around them."""
    bodies = ['{"event_id":"a"},"x":{"event_id":"b"}', '{"event_id":"a"},"b"', '{"event_id":"a"}]', '{"event_id":"a"},{"ano":1}',
              '[{"event_id":"a"}', '{"event_id":"a"}, ', '{"event_id":"a"}']
    feed = spark.createDataFrame([(k, None, b) for k, b in enumerate(bodies)], FEED_SCHEMA)
    assert [r.seq for r in validate_events(feed).collect() if r.valid] == [6]


def test_only_whole_utc_instants_are_read(spark):
    whole = ["2025-03-01T10:00:00Z", "2025-03-01T10:00:00+00:00", "2025-03-01T10:00:00.5Z", "2025-03-01T10:00:00.123456+00:00"]
    other = ["2024", "10:00", "2025-03-01", "2025-03-01T10:00Z", "2025-03-01 10:00:00", "2025-03-01T10:00:00", "2025-13-01T10:00:00Z",
             "2025-03-01T10:00:00.1234567Z", "2025-03-01T10:00:00Z\n", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(whole + other)], "k int, t string")
    read = {r.k: r.v for r in df.select("k", iso_instant("t").alias("v")).collect()}
    assert [k for k in sorted(read) if read[k] is not None] == list(range(len(whole)))
    assert read[3] == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)


def test_field_types_of_made_up_objects(spark):
    bodies = ['{"ano":1,"ano":"x","Ano":2,"é":null}', '{"ano":2.5,"uf_sigla":{"ano":1},"é":[1]}', '{}', "[]", "null", '{"ano":1}{}', '{"a":1},{"b":1}', ""]
    days = [dt.datetime(2026, 3, k + 1) for k in range(len(bodies))]
    rows = field_types(spark.createDataFrame([(k, days[k], b) for k, b in enumerate(bodies)], FEED_SCHEMA)).collect()
    got = {(r.campo, r.tipo): tuple(r)[2:] for r in rows}
    assert got.pop(("event_id", "missing")) == ("string", 3, days[0], days[2])
    assert {k: v for k, v in got.items() if k[1] != "missing"} == {
        ("ano", "string"): ("number", 1, days[0], days[0]), ("ano", "number"): ("number", 1, days[1], days[1]),
        ("Ano", "number"): (None, 1, days[0], days[0]), ("uf_sigla", "object"): ("string", 1, days[1], days[1]),
        ("é", "null"): (None, 1, days[0], days[0]), ("é", "array"): (None, 1, days[1], days[1]),
    }
    assert got["ano", "missing"][1] == 1 and got["uf_sigla", "missing"][1] == 2
