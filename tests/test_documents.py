"""Tests for strict JSON parsing. All inputs are synthetic, and some are deliberately malformed."""

import json
from random import Random

from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from funnelworks.sources.documents import with_parsed_json
from tests.support.comparing import collect_by_key
from tests.support.rows import make_df

DOCUMENT_SCHEMA = (
    "name string, n bigint, sizes array<bigint>, inner struct<ok: boolean, x: double>"
)
ALL_NULL_DOCUMENT = dict.fromkeys(["name", "n", "sizes", "inner"])


def parse(spark, texts, schema: str = DOCUMENT_SCHEMA) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return collect_by_key(
        with_parsed_json(df, "parsed", col("text"), schema), "text", "parsed"
    )


def test_returns_null_unless_input_is_single_valid_json_object(spark):
    texts = [None, "", " ", "null", "7", '"text"', "[]", '[{"n":1}]', "<html>"]
    texts += [
        '{"n":1} x',
        '{"n":1}{"n":2}',
        '{"n":1},{"n":2}',
        '{"n":1}]}',
        '{"n":"x"}}',
    ]
    texts += [
        "{'n':1}",
        "{n:1}",
        '{"n":NaN}',
        '{"n":01}',
        '{"skipped":[1,}',
        '{"name":"a\nb"}',
    ]
    texts += ['{"n":1', '{"n":1,}', '{"n":1},{"_end_of_text":0}]}']
    assert parse(spark, texts) == dict.fromkeys(texts)


def test_type_mismatch_nulls_only_affected_value(spark):
    expected = {
        ' \n{"name":"a\\u00f1o","n":-3}\t': {"name": "año", "n": -3},
        "{}": {},
        '{"n":1,"n":2,"other":{"a":1,"a":2}}': {"n": 2},
        '{"Name":"a","N":1}': {},
        '{"name":12,"n":1}': {"n": 1},
        '{"name":["a"],"n":1}': {"n": 1},
        '{"name":"12","n":"1"}': {"name": "12"},
        '{"name":"a","n":1.5}': {"name": "a"},
        '{"name":"a","n":99999999999999999999}': {"name": "a"},
        '{"sizes":[1,"2",null,3.5,true,[],4],"n":1}': {
            "sizes": [1, *[None] * 5, 4],
            "n": 1,
        },
        '{"sizes":{"0":1},"inner":[],"n":1}': {"n": 1},
        '{"sizes":"","inner":"","n":1}': {"n": 1},
        '{"inner":{"ok":"true","x":2}}': {"inner": {"ok": None, "x": 2.0}},
        '{"inner":{"ok":true,"x":"2.5"}}': {"inner": {"ok": True, "x": None}},
    }
    assert parse(spark, expected) == {
        text: ALL_NULL_DOCUMENT | fields for text, fields in expected.items()
    }


def test_fuzzed_documents_match_strict_reference_parser(spark):
    schema_ddl = (
        f"a string, b array<struct<{DOCUMENT_SCHEMA}>>, c map<string, array<bigint>>"
    )
    schema = StructType.fromDDL(schema_ddl)
    rng = Random(1)
    texts = set()
    for _ in range(3000):
        text = json.dumps(
            _generate_mostly_valid_value(schema, rng), ensure_ascii=rng.random() < 0.5
        )
        offset = rng.randrange(len(text))
        texts |= {
            text,
            text[:offset],
            text[:offset] + rng.choice('{}[]",:\\ 0-') + text[offset + 1 :],
        }

    parsed = parse(spark, texts, schema_ddl)
    assert sum(document is not None for document in parsed.values()) > 2000
    assert [text for text in texts if parsed[text] != _parse_strict(text, schema)][
        :3
    ] == []


def _generate_mostly_valid_value(data_type: DataType, rng: Random):
    if rng.random() < 0.06:
        return rng.choice(
            [None, "", "NaN", "1", 1, 2.5, 1e30, 2**70, True, [], [[1]], {"n": 1}]
        )
    indices = range(rng.randrange(3))
    match data_type:
        case StructType():
            fields = rng.sample(data_type.fields, len(data_type))
            return {
                f.name: _generate_mostly_valid_value(f.dataType, rng) for f in fields
            }
        case ArrayType():
            return [
                _generate_mostly_valid_value(data_type.elementType, rng)
                for _ in indices
            ]
        case MapType():
            return {
                "xyz"[i]: _generate_mostly_valid_value(data_type.valueType, rng)
                for i in indices
            }
    scalar_values = {
        "string": 'ñ"\n📱',
        "bigint": 2**63 - 1,
        "boolean": False,
        "double": -0.25,
    }
    return scalar_values[data_type.simpleString()]


def _parse_strict(text: str, schema: StructType):
    try:
        return _conform_to_type(json.loads(text), schema)
    except ValueError:
        return None


def _conform_to_type(value, data_type: DataType):
    match data_type, value:
        case StructType(), dict():
            return {
                f.name: _conform_to_type(value.get(f.name), f.dataType)
                for f in data_type
            }
        case ArrayType(), list():
            return [_conform_to_type(item, data_type.elementType) for item in value]
        case MapType(), dict():
            return {
                key: _conform_to_type(item, data_type.valueType)
                for key, item in value.items()
            }
        case StringType(), str():
            # Unpaired surrogates cannot be encoded in UTF-8.
            return value.encode(errors="replace").decode()
        case BooleanType(), bool():
            return value
        case _, bool():
            return None
        case LongType(), int() if -(2**63) <= value < 2**63:
            return value
        case DoubleType(), int() | float():
            return float(value)
    return None
