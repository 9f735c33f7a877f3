"""Tests for reading and writing CSV files. All malformed files are synthetic."""

import itertools
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tallyhouse.sources.csv import (
    csv_writer,
    read_csv,
    read_csv_as_text,
    read_csv_leniently,
)
from tallyhouse.sources.inference import (
    infer_schema,
    profile_text_columns,
    read_csv_inferred,
)
from tests.support import to_multiset, create_df, settings, write_file


def test_special_character_combinations_round_trip(spark, tmp_path):
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "NULL",
        "\ufeff",
        "\u2028",
    ]
    texts = [None, "x" * 100_000]
    texts += [
        "".join(combination)
        for length in range(4)
        for combination in itertools.product(tokens, repeat=length)
    ]
    records = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = create_df(spark, records, "first string, number long, last string")
    csv_writer(df).csv(str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(records)


def test_strips_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", '\ufeffid,name\r\n1,a\r\n2,""\r\n3,\r\n')
    assert to_multiset(
        read_csv(spark, path, StructType.fromDDL("id long, name string"))
    ) == to_multiset([(1, "a"), (2, ""), (3, None)])


def test_file_without_string_columns_is_split_across_partitions(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv",
        "id,twice\n" + "".join(f"{n},{2 * n}\n" for n in range(2000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv(spark, path, StructType.fromDDL("id long, twice long"))
        assert df.rdd.getNumPartitions() > 3
        assert to_multiset(df) == to_multiset((n, 2 * n) for n in range(2000))


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1,2,3\n"])
def test_strict_read_fails_on_invalid_header_value_or_field_count(
    spark, tmp_path, text
):
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(
            spark,
            write_file(tmp_path / "in.csv", text),
            StructType.fromDDL("a long, b long"),
        ).collect()


def test_lenient_read_flags_malformed_rows_and_keeps_valid_fields(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "a,b\n1,2\n,\n(3),4\n5,99999999999\n")
    df = read_csv_leniently(spark, path, StructType.fromDDL("a long, b int"))
    assert to_multiset(df) == to_multiset(
        [
            (1, 2, False, None),
            (None, None, False, None),
            (None, 4, True, "(3),4"),
            (5, None, True, "5,99999999999"),
        ]
    )


def test_lenient_read_flags_same_rows_regardless_of_column_pruning(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "a,b\n1,2\n3,none\n")
    df = read_csv_leniently(spark, path, StructType.fromDDL("a long, b int"))
    assert to_multiset(df.select("a", "malformed")) == to_multiset(
        [(1, False), (3, True)]
    )
    assert df.where("malformed").count() == 1


def test_schema_inference_considers_every_value(spark, tmp_path):
    columns = {
        "whole": (["-1", "", "+7"], "integer", "bigint"),
        "long.id": (["1", "2", "9" * 25], "integer", "decimal(38,0)"),
        "postal": (["01234", "0", "99999"], "integer", "string"),
        "price": (["1", "2.50", ".125"], "fraction", "decimal(38,3)"),
        "measure": (["1", "2.5", "1e9"], "fraction", "double"),
        "day": (["2023-04-09", '""', "2024-02-29"], "temporal", "date"),
        "moment": (
            ["2023-04-09", "2023-04-09 17:05", "2023-04-09T17:05:00.5"],
            "temporal",
            "timestamp_ntz",
        ),
        "zoned": (
            ["2023-04-09T17:05:00Z", "2023-04-09T17:05-02:00", ""],
            "temporal",
            "timestamp",
        ),
        "impossible": (["2023-04-09", "2023-02-30", ""], "text", "string"),
        "mixed": (["2023", "2023-04-09", ""], "text", "string"),
        "suffixed": (["12d", "3f", "NaN"], "text", "string"),
        "clock": (["17:05", "17:06", ""], "text", "string"),
        "blank": (["", "", ""], "text", "string"),
    }
    lines = [columns, *zip(*(values for values, _, _ in columns.values()))]
    path = write_file(
        tmp_path / "in.csv", "".join(",".join(line) + "\n" for line in lines)
    )
    profile = profile_text_columns(read_csv_as_text(spark, path)).collect()
    assert {row.column_name: row.inferred_kind for row in profile} == {
        name: columns[name][1] for name in columns
    }
    assert [field.dataType.simpleString() for field in infer_schema(spark, path)] == [
        c[2] for c in columns.values()
    ]


def test_read_with_inferred_schema_preserves_exact_values(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv",
        'id,price,day,note\n3000000001,0.10,2023-04-09,"a\nb"\n2,"",,""\n',
    )
    expected = [
        (3000000001, Decimal("0.10"), date(2023, 4, 9), "a\nb"),
        (2, None, None, ""),
    ]
    assert to_multiset(read_csv_inferred(spark, path)) == to_multiset(expected)


def test_large_file_with_string_columns_is_split_unless_multiline(
    spark, tmp_path, as_if_huge
):
    write_file(
        tmp_path / "plain 1%.csv",
        "id,note\n" + "".join(f'{n},"a ""{n}"", b"\n' for n in range(2000)),
    )
    write_file(
        tmp_path / "broken.csv",
        "id,note\n" + "".join(f'{n},"a\n{n},b"\n' for n in range(2000, 3000)),
    )
    expected = [(n, f'a "{n}", b' if n < 2000 else f"a\n{n},b") for n in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        explicit_schema_df = read_csv(
            spark, str(tmp_path), StructType.fromDDL("id long, note string")
        )
        for df in (explicit_schema_df, read_csv_inferred(spark, str(tmp_path))):
            assert to_multiset(df) == to_multiset(expected)
            assert (
                len(
                    to_multiset(
                        df.where("id < 2000").selectExpr("spark_partition_id()")
                    )
                )
                > 5
            )


def test_special_characters_round_trip_with_split_read(spark, tmp_path, as_if_huge):
    tokens = ["a", ",", '"', "\\", " ", "\t", "\0", "#", "NULL", "\ufeff", "\u2028"]
    texts = [
        None,
        *(
            "".join(combination)
            for length in range(4)
            for combination in itertools.product(tokens, repeat=length)
        ),
    ]
    records = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = create_df(spark, records, "first string, number long, last string")
    csv_writer(df).csv(str(tmp_path / "out"))
    result_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert to_multiset(result_df) == to_multiset(records) and to_multiset(
        result_df.select("number")
    ) == to_multiset(df.select("number"))
