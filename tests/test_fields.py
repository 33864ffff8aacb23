import datetime as dt

from clickwatch.operators.fields import field_inventory


def test_fields_of_odd_lines(spark):
    # Made-up lines, some damaged on purpose.
    lines = [
        r'{"unix_time":"1","type":"view","ip":"a","category_id":1003}',
        r' {"category_id" : "10~#03" , "geo":{"cc":"x","ip":null,"type":true}} ',
        r'{"tags":[1,"2",{"id":-1.5e+7},[]],"tags2":[],"none":{}}',
        r'{"a":1,"a":{"b":1,"b":"x"}}', r'{"a":{"b":2}}', r'{"a.b":3}',
        r'{"q\"uo:te~#":"say \"1\": {","A ":12,"A ":[["~"]],"é":"\\"}',
        '{"long":"' + r"\\x" * 20_000 + '"}',
        "", "[1]", "{'a':1}", '{"a":1', '{"a":1} x', None,
    ]
    start = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(v, start + dt.timedelta(seconds=i)) for i, v in enumerate(lines)],
                                 "value string, arrived_at timestamp")
    got = {(r.path, r.json_type): (r.n_lines, (r.first_arrived_at - start).seconds, (r.last_arrived_at - start).seconds)
           for r in field_inventory(rows).collect()}
    once = {
        1: ["category_id string", "geo object", "geo.cc string", "geo.ip null", "geo.type boolean"],
        0: ["category_id number"],
        2: ["tags array", "tags.[] number", "tags.[] string", "tags.[] object", "tags.[] array", "tags.[].id number",
            "tags2 array", "none object"],
        3: ["a.b string"],
        6: ['q"uo:te~# string', "A  array", "A .[] array", "A .[].[] string", "é string"],
        7: ["long string"],
    }
    expected = {tuple(name.rsplit(" ", 1)): (1, i, i) for i, names in once.items() for name in names}
    assert got == expected | {("a", "object"): (2, 3, 4), ("a.b", "number"): (2, 4, 5)}
