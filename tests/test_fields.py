"""Tests for field parsing, using Python's decimal and datetime as references. Malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import fields
from orderloom.functions.delimited import parse_header, normalize_name, split_fields
from orderloom.session import session_settings
from tests.samples import make_df

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def evaluate(spark, texts, *columns):
    return [
        tuple(row)
        for row in make_df(spark, "text string", [(text,) for text in texts])
        .select(*columns)
        .collect()
    ]


def parse_numbers(spark, texts):
    return evaluate(
        spark,
        texts,
        fields.to_money("text"),
        *(fields.to_integer("text", dtype) for dtype in ("int", "bigint")),
    )


def expected_numbers(text):
    text = text.strip(fields.WHITE_SPACE)
    if not NUMBER.fullmatch(text) or Decimal(text).copy_abs() > 10**20:
        return None, None, None
    amount = Decimal(text).quantize(
        Decimal("0.0001"), ROUND_HALF_EVEN, Context(prec=50)
    )
    truncated = int(Decimal(text).to_integral_value(ROUND_DOWN))
    integers = (
        truncated if -(2**bits) <= truncated < 2**bits else None for bits in (31, 63)
    )
    return amount if abs(amount) < 10**10 else None, *integers


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numeric_edge_cases(spark, ansi):
    texts = [
        *(
            "5",
            "5.",
            ".25",
            "+1.2E+02",
            "1e2",
            "-2.9",
            "-0",
            "007",
            "\N{NO-BREAK SPACE}3\t",
            "3\n",
        ),
        *(
            "0.00005",
            "0.00015",
            "-0.00025",
            "0.00005" + "0" * 60 + "1",
            "2." + "9" * 60,
            "2" + "9" * 60 + "e-60",
        ),
        *(
            "9999999999.99994",
            "9999999999.99995",
            "2147483647.9",
            "2147483648",
            "-2147483648.9",
            "-2147483649",
        ),
        *(
            "9223372036854775807.9",
            "9223372036854775808",
            "0e999",
            "1e999",
            "1e-999999",
            "0" * 50 + "1",
        ),
        *(
            "$5",
            "1,249.50",
            "15%",
            "12d",
            "inf",
            "NaN",
            ".",
            "e5",
            "1e",
            "- 1",
            "1 2",
            "0x10",
            "\x1f1",
            " ",
            "٣",
        ),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(texts, parse_numbers(spark, texts))) == {
            text: expected_numbers(text) for text in texts
        }


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parses_random_numeric_strings(spark, random):
    def random_digits(max_length):
        return "".join(random.choices("00459", k=random.randint(0, max_length)))

    signs = ("", "+", "-")
    texts = [
        random.choice(signs)
        + random_digits(12)
        + random.choice(("", "."))
        + random_digits(random.choice((5, 40)))
        + random.choice(("", f"e{random.randint(-45, 20)}"))
        for _ in range(500)
    ]
    assert parse_numbers(spark, texts) == [expected_numbers(text) for text in texts]


def test_parses_dates(spark):
    cases = {
        **dict.fromkeys(
            ("3/4/2023", "03/04/2023", "2023-03-04", " 3/4/2023\n"), date(2023, 3, 4)
        ),
        **dict.fromkeys(("2/29/2024 0:00", "2024-02-29 23:59:59"), date(2024, 2, 29)),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            (
                "2/29/2023",
                "13/1/2023",
                "3/4/23",
                "2023-3-4",
                "2023",
                "44927",
                "1/1/0000",
                "",
                None,
            )
        ),
        **dict.fromkeys(
            (
                "3/4/2023 24:00",
                "3/4/2023 1:5",
                "3/4/2023  1:05",
                "2023-03-04T01:05",
                "x\n2023-03-04",
            )
        ),
    }
    assert evaluate(spark, cases, fields.to_date("text")) == [
        (expected,) for expected in cases.values()
    ]


def test_strip_removes_only_unicode_whitespace(spark):
    padded = [
        text for space in fields.WHITE_SPACE for text in (f"{space}a b", f"a b{space}")
    ]
    unchanged = ["\x1fa", "a\N{ZERO WIDTH SPACE}", "à", "~~", ""]
    assert evaluate(spark, padded + unchanged, fields.strip("text")) == [
        ("a b",)
    ] * len(padded) + [(text,) for text in unchanged]


def test_is_missing_matches_null_tokens_without_trimming(spark):
    cases = {
        None: True,
        "": True,
        "N/A": True,
        "-1.#QNAN": True,
        " N/A": False,
        " ": False,
        "none": False,
    }
    assert evaluate(spark, cases, fields.is_missing("text")) == [
        (expected,) for expected in cases.values()
    ]


def test_split_fields(spark):
    cases = {
        "a\t\tb\t": ["a", "", "b", ""],
        '"a\tb"\t"say ""hi"""\t""': ["a\tb", 'say "hi"', ""],
        '14"\tback\\\t"x\\"': ['14"', "back\\", "x\\"],
        '"open\tb': ['"open', "b"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    assert evaluate(spark, cases, split_fields(F.col("text"))) == [
        (expected,) for expected in cases.values()
    ]


def test_header_normalization_matches_in_spark_and_python(spark):
    names = {
        " Row ID ": "row_id",
        "SubCategory": "sub_category",
        "Ship-Mode": "ship_mode",
        "Till/Note": "till_note",
    }
    assert [normalize_name(header) for header in names] == list(names.values())
    line = "\N{BYTE ORDER MARK}" + "\t".join(names)
    assert evaluate(spark, [line], parse_header(F.col("text"))) == [
        (list(names.values()),)
    ]
