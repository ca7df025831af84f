"""Tests for parsing JSON object members. The malformed payloads are synthetic."""

from spanwise.functions.json_members import with_json_members
from spanwise.sources.tables import create_local_dataframe
from tests.support import rows

JSON_OBJECT_CASES = {
    ' \n{ "a" : 1.50 , "A":-0, "e":1E+2 }\t': {"a": "1.50", "A": "-0", "e": "1E+2"},
    '{"a":1,"b":true,"\\u0061":null}': {"a": None, "b": "true"},
    '{"":"null","q":"\\"\\u00e9\\n{, }","e":""}': {
        "": "null",
        "q": '"é\n{, }',
        "e": "",
    },
    '{"n": {"z": [1, "a b", {}], "a": "\\u00e9"}}': {
        "n": '{"z":[1,"a b",{}],"a":"\\u00e9"}'
    },
    f'{{"long":"{"x\\t" * 20_000}"}}': {"long": "x\t" * 20_000},
}
EMPTY_OR_INVALID_INPUTS = [
    *(
        None,
        "",
        "{}",
        "[1]",
        '"a"',
        "null",
        '[{"a":1}]',
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a"}',
    ),
    *(
        '{"a":1',
        '{"a":1}}',
        '{"a":1} 2',
        '{"a":1}{"b":2}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\n"}',
    ),
    *(
        '{"a":[1,]}',
        '{"a":[1}}',
        '{"a":1 2}',
        '﻿{"a":1}',
        '{"a":"\\x"}',
        '{"a":truenull}',
    ),
]


def test_parses_only_single_valid_objects_and_preserves_value_text(spark):
    payloads = create_local_dataframe(
        spark,
        [(text,) for text in (*JSON_OBJECT_CASES, *EMPTY_OR_INVALID_INPUTS)],
        "payload string",
    )
    actual = {
        text: dict(members)
        for text, members in rows(with_json_members(payloads, "payload", "own"))
    }
    assert actual == JSON_OBJECT_CASES | dict.fromkeys(EMPTY_OR_INVALID_INPUTS, {})
