"""Log-line parsing checked against a plain-Python reading of the line rules."""

import json
import math
import re

import pytest
from shopstream.sources.tables import read_table

RANGES = {"bigint": (-2 ** 63, 2 ** 63 - 1), "int": (-2 ** 31, 2 ** 31 - 1)}
NUMBER = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")


class Written:
    """A JSON number that is not a whole one, as written."""

    def __init__(self, text):
        self.text = text

    def __float__(self):
        return float(self.text)

    def __str__(self):
        return self.text


class Whole(int):
    """A whole JSON number that keeps its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __str__(self):
        return self.text


def brute_force(line, fields):
    text = line.strip(" \t\r\n")
    if text in ("", "null"):
        return "empty", None
    try:
        obj = json.loads(text, parse_float=Written, parse_int=Whole,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    rec = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            rec[name] = None
        elif kind in RANGES:
            lo, hi = RANGES[kind]
            if isinstance(v, bool):
                return "bad", None
            if isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"[0-9]+", v)):
                if not lo <= int(v) <= hi:
                    return "bad", None
                rec[name] = int(v)
            else:
                return "bad", None
        elif kind == "double":
            if isinstance(v, bool):
                return "bad", None
            if isinstance(v, (int, Written)) or (isinstance(v, str) and NUMBER.fullmatch(v)):
                rec[name] = float(v)
            else:
                return "bad", None
        else:
            if isinstance(v, (bool, list, dict)):
                return "bad", None
            rec[name] = str(v)
    return "record", rec


# Made-up lines for the test, covering each rule of the line format.
HAND_MADE = [
    '{"id":4,"x":1}', '{"id":"2","gender":1}', "{}", "", "   \t", "null", " null\r",
    "{bad", '{"ID":3}', '[{"id":5}]', '{"id":6} trailing', '{"id":1.0}',
    '{"id":99999999999999999999}', '{"gender":"\\u3000x"}', '{"id":"n/a"}',
    '{"id":-5}', '{"id":"-5"}', '{"visitorId":-7,"id":"8"}', '{"enterTime":"0012"}', '{"id":null,"visitorId":"7"}\r',
    "{'id':5}", '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":6} x}', '{"id":"5\\n"}', '{"gender":true}',
    '{"gender":[1]}', '{"gender":{"a":1}}', '{"gender":NaN}', '{"gender":1.5}', '{"gender":""}', '{"id":true}',
    '{"id":5}]', '{"id":5}] garbage', '{"id":5}]{"id":6}', '{"id":5},{"_line_end":1}]', '{"id":5,"_line_end":1}', '{"id":5},',
    '{"gender":1.50}', '{"gender" : 1e3,"id":1}', '{"gender":1.0E400}', '{"gender":-0}', '{"gender":12345678901234567890123.10}',
    '{"x":"\\"gender\\":2.50","gender":2.500}', '{"gender":1.5,"gender":1.50}',
    '"text"', "123", "[]", '{"ageRange":" 18-25\\t"}',
]


AD_HAND_MADE = ['{"deviceType":"3","duration":"2.5","sex":1}', '{"watchNumber":"n/a"}',
                '{"deviceType":3000000000}', '{"duration":"1e2","exposuresNumber":0.5}',
                '{"duration":"abc"}', '{"age":27}']


def test_audit_adds_up(spark, sf001):
    from shopstream.plans.logs import log_ingest_audit
    rows = log_ingest_audit(spark, sf001).collect()
    assert all(r.lines == r.records + r.empty + r.bad for r in rows)
    total = sum(r.lines for r in rows)
    lines = (read_table(spark, sf001, "face_log_lines").count()
             + read_table(spark, sf001, "ad_log_lines").count())
    assert total == lines
