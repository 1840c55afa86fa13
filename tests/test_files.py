"""Tests for the file readers. The corrupt records are synthetic test data."""

import gzip
import json

import pytest

from tablewright.operators.results import ResultTooLarge
from tablewright.sources.files import load, load_with_corrupt_count
from tablewright.sources.json_lines import (
    CorruptRecordsError,
    infer_file_schema,
    read_json_lines,
    read_lines,
    write_lines,
)
from tablewright.sources.json_schema import infer_schema
from tablewright.sources.local import table_from_values
from tablewright.sources.storage import MissingInput
from tablewright.sources.tables import SCHEMAS, load_as_stored, load_table, load_tables
from tests.helpers import assert_rows_equal, write_tables


@pytest.fixture
def people_file(tmp_path):
    path = tmp_path / "people.json"
    path.write_bytes(
        b'{"name":"Ada","score":1}\r\n\n \t\n{"age":30,"score":2.5}\n{"name":"Cut\n'
    )
    return str(path)


def test_inferred_schema_includes_every_key(spark, people_file):
    people_df = read_json_lines(spark, people_file, corrupt_column="bad")
    assert (
        people_df.schema.simpleString()
        == "struct<age:bigint,name:string,score:double,bad:string>"
    )
    assert_rows_equal(
        people_df,
        [
            (None, "Ada", 1.0, None),
            (30, None, 2.5, None),
            (None, None, None, '{"name":"Cut'),
        ],
    )


def test_corrupt_records_are_dropped_without_corrupt_column(spark, people_file):
    assert_rows_equal(
        load(spark, people_file, "JSON", "name string"), [("Ada",), (None,)]
    )


def test_keys_differing_only_in_case_load_as_separate_columns(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Name":"A"}\n{"name":"b","bad":1}\n')
    people_df = read_json_lines(spark, str(tmp_path), corrupt_column="bad")
    assert people_df.columns == ["Name", "bad_2", "name_2", "bad"]
    assert_rows_equal(people_df, [("A", None, None, None), (None, 1, "b", None)])


def read_text(spark, directory, *lines):
    directory.mkdir()
    (directory / "lines.json").write_text("\n".join(lines))
    return read_json_lines(spark, str(directory))


def test_empty_keys_and_objects_round_trip_through_parquet(spark, tmp_path):
    line = '{"meta":{},"w":[{}],"":5,"x":{"y":{},"z":1,"Z":2},"twice":{"k":1,"k":2}}'
    read_text(spark, tmp_path / "in", line).write.parquet(str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).first().asDict(recursive=True) == {
        "": 5,
        "meta": "{}",
        "twice": '{"k":1,"k":2}',
        "w": ["{}"],
        "x": {"Z": 2, "y": "{}", "z_2": 1},
    }


def test_schema_inference_ignores_corrupt_records(spark, tmp_path):
    corrupt_lines = ['{"ghost":1} trailing', '[{"ghost2":1}]', '{"age":"x"} trailing']
    assert read_text(spark, tmp_path / "in", '{"age":1}', *corrupt_lines).dtypes == [
        ("age", "bigint")
    ]


def test_case_collision_does_not_affect_other_columns(spark, tmp_path):
    lines = ['{"big":9007199254740993,"meta":{}}', f'{{"big":{10**29}}}']
    baseline_df = read_text(spark, tmp_path / "plain", *lines)
    collision_df = read_text(
        spark, tmp_path / "clashing", *lines, '{"Name":1,"name":2}'
    )
    assert collision_df.select("big", "meta").dtypes == baseline_df.dtypes
    assert_rows_equal(
        collision_df.select("big").dropna(), baseline_df.select("big").collect()
    )
    assert baseline_df.first().big == 9007199254740993


def test_column_count_is_unlimited_unless_max_columns_is_set(spark):
    keys = ["Name", "name", *(f"k{i}" for i in range(10_000))]
    lines_df = table_from_values(spark, [json.dumps({key: 1}) for key in keys])
    assert len(infer_schema(lines_df, "value")) == len(keys)
    with pytest.raises(ResultTooLarge):
        infer_schema(lines_df, "value", max_columns=100)


def test_very_long_number_is_not_treated_as_corrupt(spark, tmp_path):
    digits = "7" * 1100
    df = read_text(spark, tmp_path / "in", f'{{"name":"Ada","n":{digits}}}')
    assert_rows_equal(df, [(digits, "Ada")])


@pytest.mark.parametrize("n_files", [1, 7])
def test_line_with_byte_order_mark_is_corrupt_regardless_of_position(
    spark, tmp_path, n_files
):
    line = '\N{ZERO WIDTH NO-BREAK SPACE}{"age":1}'
    lines_df = table_from_values(spark, [line] * 12).repartition(n_files)
    write_lines(lines_df, str(tmp_path / "out"), "value")
    loaded_df = read_json_lines(spark, str(tmp_path / "out"), "age int", "bad")
    assert_rows_equal(loaded_df, [(None, line)] * 12)


def test_parse_mode_keeps_drops_or_raises_on_corrupt_records(spark, people_file):
    def load_with_mode(mode):
        return load_with_corrupt_count(spark, people_file, "json", "name string", mode)

    permissive = load_with_mode("PERMISSIVE")
    drop_malformed = load_with_mode("dropmalformed")
    assert_rows_equal(
        permissive.table, [("Ada", None), (None, None), (None, '{"name":"Cut')]
    )
    assert_rows_equal(drop_malformed.table, [("Ada",), (None,)])
    with pytest.raises(CorruptRecordsError) as exc_info:
        load_with_mode("FAILFAST")
    assert (
        permissive.n_damaged
        == drop_malformed.n_damaged
        == exc_info.value.n_damaged
        == 1
    )
    with pytest.raises(ValueError, match="mode must be"):
        load_with_mode("lenient")


def test_loads_compressed_files(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b'{"age":1}\n'))
    assert_rows_equal(read_json_lines(spark, str(tmp_path)), [(1,)])


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        " padded\t",
        "carriage\rreturn",
        '"quoted", \\',
        "\U00010437\N{LINE SEPARATOR}.",
    ]
    write_lines(table_from_values(spark, lines), str(tmp_path / "out"), "value")
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "out")), [(line,) for line in lines]
    )


def test_infers_same_schema_from_files_and_strings(spark, sample_dir, tmp_path):
    lines_df = load_table(spark, sample_dir, "people_lines")
    write_lines(lines_df, str(tmp_path / "out"))
    assert infer_file_schema(spark, str(tmp_path / "out")) == infer_schema(lines_df)


@pytest.mark.parametrize(
    ("file_format", "options"), [("csv", {"sep": ";"}), ("orc", {})]
)
def test_loads_other_formats_by_name(spark, tmp_path, file_format, options):
    path = str(tmp_path / "out")
    spark.sql("SELECT 'Ada' AS name, 5L AS salary").write.save(
        path, file_format, **options
    )
    loaded_df = load(spark, path, file_format, "name string, salary bigint", **options)
    assert_rows_equal(loaded_df, [("Ada", 5)])


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_missing_input_error_includes_path(spark, tmp_path, file_format):
    with pytest.raises(MissingInput, match="nowhere"):
        load(spark, str(tmp_path / "nowhere"), file_format)


def test_declared_schemas_match_stored_schemas(spark, tiny_dir):
    for name in SCHEMAS:
        stored_df = load_as_stored(spark, tiny_dir, name)
        assert load_table(spark, tiny_dir, name).dtypes == stored_df.dtypes


def test_load_tables_skips_missing_tables(spark, tmp_path):
    assert list(load_tables(spark, write_tables(tmp_path, numbers=[(1,)]))) == [
        "numbers"
    ]
