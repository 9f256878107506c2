"""Request bodies at the edges of validity, and a scoring stream that stops, restarts and gets late requests."""
from __future__ import annotations

import datetime as dt

import pytest
from orderlens.sources.timestamps import parse_milestone

#: Made-up bodies with what each is read as: None if malformed, else each order's features.
BODIES = [
    ('{"is_late": -15.0, "a": 1e3, "b": "x\\"1", "c": null, "d": true}', [{"is_late": "-15.0", "a": "1e3", "b": 'x"1', "c": None, "d": "true"}]),
    ('{"is_late": 1} xyz', None), ('{"a": 1}, {"b": 2}', None), ("", None), ("[1, 2]", None), ('{"orders": "all"}', None),
    ('{"orders": [{"is_late": 1.50}, 3, {"b": "q"}]}', [{"is_late": "1.50"}, None, {"b": "q"}]), ("{}", [{}]),
    ('{"is_late": 1, "x": "5", "is_late": 2.0}', [{"x": "5", "is_late": "2.0"}]),
    ('{"a": {"b": 1e3, "c": "7"}, "d": [1.50, "2"]}', [{"a": '{"b":1e3,"c":"7"}', "d": '[1.50,"2"]'}]),
    ('{"orders": [{"a": {"b": 1}, "a": 3}]}', [{"a": "3"}]),
]


def requests(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")


def test_milestones_take_no_trailing_line_end(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "t string").coalesce(1)
    assert [r[0] for r in df.select(parse_milestone("t")).collect()] == [None, dt.datetime(2024, 1, 1, 10)]
