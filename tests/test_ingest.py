import json

from clickwatch.operators.ingest import ingest_lines, parse_events, promote_type

# Lines made up for the test: valid events and each kind of damage.
CASES = [
    ('{"unix_time":"100","category_id":1001,"ip":"172.10.0.1","type":"click"}', "clicks", None, {"category_id": 1001}),
    ('{"unix_time":100,"category_id":"1001","ip":"172.10.0.1","type":"view"}', "views", None, {"category_id": "1001"}),
    ('{"unix_time":"100","category_id":1001,"ip":"a","type":"view","x":{"y":1}}', "views", None, {"category_id": 1001, "x": {"y": 1}}),
    ('{"unix_time":"100","category_id":1001,"ip":"a","type":"view","type":"click"}', "clicks", None, {"category_id": 1001}),
    ('  {"unix_time":"100","category_id":1001,"ip":"a","type":"view"}\r', "views", None, {"category_id": 1001}),
    ('{"unix_time":"100","category_id":', "nonvalid", "malformed_json", None),
    ("{'type':'click'}", "nonvalid", "malformed_json", None),
    ('[{"type":"click"}]', "nonvalid", "malformed_json", None),
    ("", "nonvalid", "malformed_json", None),
    ("\x00\x00\x00", "nonvalid", "malformed_json", None),
    ('{"a":1} trailing', "nonvalid", "malformed_json", None),
    ('{"category_id":1001,"ip":"a","type":"click"}', "nonvalid", "missing_time", None),
    ('{"unix_time":null,"category_id":1001,"ip":"a","type":"click"}', "nonvalid", "missing_time", None),
    ('{"unix_time":"abc","category_id":1001,"ip":"a","type":"click"}', "nonvalid", "bad_time", None),
    ('{"unix_time":"","category_id":1001,"ip":"a","type":"click"}', "nonvalid", "bad_time", None),
    ('{"unix_time":"99999999999999999","category_id":1001,"ip":"a","type":"click"}', "nonvalid", "bad_time", None),
    ('{"unix_time":-5,"category_id":1001,"ip":"a","type":"click"}', "nonvalid", "bad_time", None),
    ('{"unix_time":"0","category_id":1001,"ip":"a","type":"click"}', "clicks", None, {"category_id": 1001}),
    ('{"unix_time":"253402300799","category_id":1,"ip":"a","type":"click"}', "clicks", None, {"category_id": 1}),
    ('{"unix_time":"253402300800","category_id":1,"ip":"a","type":"click"}', "nonvalid", "bad_time", None),
    ('{"unix_time":"100","category_id":1001,"ip":"a"}', "nonvalid", "missing_type", None),
    ('{"unix_time":"100","category_id":1001,"ip":"a","type":"Click"}', "nonvalid", "unknown_type", None),
    ('{"unix_time":"100","category_id":1001,"ip":"a","type":" click"}', "nonvalid", "unknown_type", None),
    ('{"unix_time":"100","category_id":1001,"type":"click"}', "nonvalid", "missing_ip", None),
    ('{"unix_time":"100","category_id":1001,"ip":null,"type":"click"}', "nonvalid", "missing_ip", None),
    ('{"unix_time":"100","ip":"a","type":"click"}', "nonvalid", "missing_category", None),
    ('{"unix_time":"100","ip":"a","type":"click","category_id":null}', "nonvalid", "missing_category", None),
]


def test_routes_reasons_and_bodies(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "line_no bigint, value string")
    got = {r.line_no: r for r in ingest_lines(lines).collect()}
    assert len(got) == len(CASES)
    for i, (line, topic, reason, body) in enumerate(CASES):
        r = got[i]
        assert (r.topic, r.reject_reason) == (topic, reason), line
        if reason is None:
            assert json.loads(r.body) == body and r.raw is None and r.ip is not None
            assert r.event_time == int(json.loads(line.strip())["unix_time"])
        else:
            assert r.raw == line and r.body is None and r.ip is None and r.event_time is None


def test_fields_as_text_and_default_type(spark):
    lines = spark.createDataFrame([(1, '{"unix_time":1772409600,"category_id":"1003","ip":"10.0.0.1"}'),
                                   (2, '[1]')], "line_no bigint, value string")
    rows = {r.line_no: r for r in promote_type(parse_events(lines)).collect()}
    assert rows[1].is_object and rows[1].unix_time == "1772409600" and rows[1].category_id == "1003"
    assert rows[1].type_header == "none"
    assert not rows[2].is_object and rows[2].unix_time is None
