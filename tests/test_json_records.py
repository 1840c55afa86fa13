"""Compare the JSON parser with Python's ``json`` module. All malformed lines are synthetic."""

import json
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.sources.json_records import parse_records, parse_valid_records
from tablewright.sources.json_schema import explode_members, infer_schema, profile_keys
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_rows_equal, get_physical_plan

KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "array",
    dict: "object",
}


def make_lines(spark, lines):
    return table_from_rows(spark, enumerate(lines), "id int, line string")


def parse_json_object(line):
    """Parse ``line`` as strict JSON, returning None if it is invalid or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_age(record):
    age = record.get("age")
    if type(age) in (int, str) and re.fullmatch("-?[0-9]+", str(age)):
        return int(age) if -(2**63) <= int(age) < 2**63 else None
    return None


def assert_agrees_with_python(spark, lines):
    df = make_lines(spark, lines)
    records = [(line, parse_json_object(line)) for line in lines]
    assert_rows_equal(
        parse_records(df, "age bigint", keep=["line"]),
        [
            (line, record is not None, extract_age(record or {}))
            for line, record in records
        ],
    )
    assert_rows_equal(
        explode_members(df, keep=["line"]).drop("json"),
        [
            (line, key, KINDS[type(record[key])])
            for line, record in records
            for key in record or {}
        ],
    )


def test_record_must_be_single_valid_json_object(spark):
    assert_agrees_with_python(
        spark,
        [
            '{"age":1} x',
            '{"age":1}}',
            '{"age":1},',
            '{"age":1}]',
            '{"age":1},{"age":2}',
            '{"age":1},{"seal":"0"}]',
            '{"age":1}\f',
            '\r\n\t {"age":1}\r\n\t ',
            '{"age":1,}',
            '{"age":NaN}',
            '{"age":01}',
            '{"age":1/*c*/}',
            '{"name":"a\\x,"age":1}',
            '{"name":"a\\x,"age":1,"b":{}}',
            '{"name":"raw\ttab","age":1}',
            '{"name":"}","age":1}',
            '{"a":{"x":1,"x":2},"age":1}',
            '{"age":1E400}',
            '{"age":' + "9" * 50 + "}",
            '[{"age":1}]',
            '"{}"',
            "}",
            "",
        ],
    )


def test_parser_matches_python_on_fuzzed_lines(spark):
    rng = random.Random(5)
    valid_lines = [
        '{"name": "A\\"b:\\u00e9", "age": "12", "ok": true}',
        '{"contact":{"age":3,"tags":["x:",1.5e3,null]},"age":-40}',
    ]
    lines = []
    for _ in range(6000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(line) + 1)
            replacement = rng.choice([*'{}[]",:\\ 0.-x', ""])
            end = start + rng.randint(0, 1)
            line = line[:start] + replacement + line[end:]
        lines.append(line)
    assert_agrees_with_python(spark, lines)


texts = st.text(alphabet='ab:" \\{}[],1é\U00010437\n', max_size=5)
numbers = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
values = st.recursive(
    st.none() | st.booleans() | numbers | texts,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(texts, children, max_size=2),
    max_leaves=4,
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(texts | st.just("age"), values, max_size=4), min_size=20)
)
def test_parsing_is_independent_of_whitespace_and_escaping(spark, records):
    styles = [{}, {"separators": (",", ":"), "ensure_ascii": False}, {"indent": "\t"}]
    assert_agrees_with_python(
        spark, [json.dumps(r, **style) for r in records for style in styles]
    )


def test_fields_are_cast_independently(spark):
    line = (
        '{"name":" x ","age":"old","small":300,"tags":["a"],"at":{"n":2},"score":"1.5"}'
    )
    schema = "name string, age bigint, small tinyint, tags array<string>, at struct<n:int>, score double"
    parsed_df = parse_valid_records(make_lines(spark, [line, None]), schema)
    assert_rows_equal(parsed_df, [(" x ", None, None, ["a"], (2,), 1.5)])


def test_duplicate_key_is_counted_once(spark):
    df = make_lines(spark, ['{"age":1,"age":2}'])
    assert parse_valid_records(df, "age bigint").first().age in (1, 2)
    assert_rows_equal(profile_keys(df), [("age", "bigint", 1, 0)])


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    lines_df = spark.read.parquet(f"{tiny_dir}/people_lines.parquet")
    parsed_df = parse_records(lines_df, "name string, age bigint")
    filtered_df = parsed_df.filter("is_record AND age > 30 AND name IS NOT NULL")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df.select("age")
    ).count("from_json")


def test_parsing_is_pruned_when_no_json_field_is_selected(spark, tiny_dir):
    lines_df = spark.read.parquet(f"{tiny_dir}/people_lines.parquet")
    parsed_df = parse_records(lines_df, "age bigint", keep=["line_id"])
    assert "from_json" not in get_physical_plan(parsed_df.select("line_id"))


def test_schema_is_inferred_from_all_records(spark):
    lines = [
        *['{"n":1,"mixed":1,"wide":1,"void":null}'] * 50,
        '{"mixed":"1","wide":2.5,"rare":true,"list":[1,2.5],"none":{}}',
        '{"at":{"OBJECT<x":1,"deep":{"v":"a"}},"list":[]}',
        '{"at":{"deep":{"v":3,"w":null}}}',
        '{"lost":1',
    ]
    assert infer_schema(make_lines(spark, lines)).simpleString() == (
        "struct<at:struct<OBJECT<x:bigint,deep:struct<v:string,w:string>>,list:array<double>,"
        "mixed:string,n:bigint,none:string,rare:boolean,void:string,wide:double>"
    )


def test_colliding_column_names_are_suffixed(spark):
    df = make_lines(spark, ['{"Age":1,"age":2,"id":3,"a.b":4}'])
    parsed_df = parse_valid_records(df, infer_schema(df), keep=["id"])
    assert parsed_df.first().asDict() == {
        "id": 0,
        "Age": 1,
        "a.b": 4,
        "age_2": 2,
        "id_2": 3,
    }
