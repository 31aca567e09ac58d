"""Test column expressions against explicit cases and Python's built-in equivalents.

All test strings are synthetic, and any mojibake is intentional.
"""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, lit, transform

from tests.support.brute_force import parse_csv, row_hash
from tests.support.tables import at
from ticketmill.cleaning.rules import TEXT_REPAIRS, VALUE_RULES
from ticketmill.functions import csv
from ticketmill.functions.hashes import hash_array, hash_of_columns
from ticketmill.functions.labels import canonical_category
from ticketmill.functions.numbers import rounded_ratio
from ticketmill.functions.text import WHITESPACE, fold, strip, title_case, words
from ticketmill.functions.times import parse_timestamp, week_start, get_week_start_date
from ticketmill.functions.variants import get_json_string, with_parsed_json
from ticketmill.operators.projections import transform_columns
from ticketmill.sources.literals import create_small_df

# Each Hypothesis example runs a Spark job, so use a few examples with many strings each.
few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def text_batches(alphabet):
    return st.lists(
        st.text(alphabet, max_size=8), min_size=150, max_size=150, unique=True
    )


def apply_steps(spark, steps, values, sql_type="string"):
    df = create_small_df(
        spark, [{"value": value} for value in values], {"value": sql_type}
    )
    return [row.value for row in transform_columns(df, {"value": steps}).collect()]


CASES = {
    "created_at": {
        "2024-11-05 09:15:30": at("2024-11-05 09:15:30"),
        "2024-11-05T09:15:30": at("2024-11-05 09:15:30"),
        "2024-11-05t09:15:30.5+05:00": at("2024-11-05 09:15:30.500"),
        "2024-03-10 02:30": at("2024-03-10 02:30"),
        "2024-11-05": at("2024-11-05"),
        "04/05/2025": at("2025-04-05"),
        "13/5/2025 7:01": at("2025-05-13 07:01"),
        "4/15/2025 12:10 AM": at("2025-04-15 00:10"),
        "4/15/2025 12:10:09 pm": at("2025-04-15 12:10:09"),
        "\t29-Feb-2024 11:03 PM ": at("2024-02-29 23:03"),
        "1700000000": at("2023-11-14 22:13:20"),
        "0001-01-01": at("0001-01-01"),
        **dict.fromkeys(
            [None, "", "N/A", "2024", "170000000", "2024-1-5", "29-Feb-2023"]
        ),
        **dict.fromkeys(
            ["0000-01-01", "13/13/2024", "2024-11-05 24:00", "2024-11-05 0:10 AM"]
        ),
        **dict.fromkeys(
            ["2024-11-05T09:15", "4/5/2025T09:15:30", "2024-11-05 09:15:30Z"]
        ),
        **dict.fromkeys(
            ["2024-11-05 09:15:60", "２０２４-11-05", "2024-11-05 09:15\nx"]
        ),
    },
    "category": {
        **dict.fromkeys(["A/C", " Climate Control ", "access", "control", "e"], "HVAC"),
        **dict.fromkeys(["ELEC", "power cut"], "Electrical"),
        "badge/access": "Security",
        "furniture": "IT/Network",
        "water": "Plumbing",
        **dict.fromkeys(["parking", "N/A", "x" * 50], "General"),
        **dict.fromkeys(
            [None, " ", "Unknown", "???", " Delete Me", "asdf", "hvac" * 13]
        ),
    },
    "priority": {
        **dict.fromkeys(["CRIT", "urgent!!!"], "Critical"),
        **{" hi": "High", "Normal": "Medium", "lo\xa0": "Low"},
        **dict.fromkeys([None, "", "urgent", "P2", "highest"]),
    },
    "status": {
        " CLOSED ": "CLOSED",
        "N/A": "N/A",
        **dict.fromkeys([None, "\t", "UNKNOWN", "???"]),
    },
    "cost": {
        **{
            "$12.345": Decimal("12.35"),
            " $$ 5.": 5,
            "1e3": 1000,
            "-0": 0,
            "1e-99999999999": 0,
        },
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            [None, "TBD", "1,200", "1_0", "inf", "1d", "0x1p3", "$ $5", "."]
        ),
        **dict.fromkeys(["-1", "-1e-999", "9999999999.995", "1e99999999999"]),
    },
    "sla_hours": {
        **{"24.9": 24, "+1000": 1000, "2.5e1": 25, "2147483647.9": 2**31 - 1},
        "998.99999999999999999999": 998,
        **dict.fromkeys(
            [None, "-1", "0", ".5", "999.5", "9.99e2", "2147483648", "$4", "24h"]
        ),
    },
    "description": {
        "it\xe2\x80\x99s 3\xe2\x80\x934 ": "it’s 3–4",
        "\xe2\x80\x9cso\xe2\x80\x9d\xe2\x80\x94": "“so”—",
        "a\xe2\x80\x85b\xe2\x80\0\x99c\0": "a—b—c",
        "\xe2\x80\nend \xe2\x80": "\xe2\x80\nend \xe2\x80",
        **{"\xe2€”": "\xe2€”", " \0 ": "", None: None},
    },
}


@pytest.mark.parametrize("field", CASES)
def test_field_rule(spark, field):
    results = apply_steps(spark, (TEXT_REPAIRS | VALUE_RULES)[field], CASES[field])
    assert dict(zip(CASES[field], results, strict=True)) == CASES[field]


def test_formatted_timestamps_round_trip(spark):
    rng = Random(1)
    timestamps = [
        at("1990-01-01") + timedelta(seconds=rng.randrange(2**31)) for _ in range(2000)
    ]
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y"]
    time_formats = ["", " %H:%M", " %X", " %I:%M:%S %p"]
    formats = [rng.choice(date_formats) + rng.choice(time_formats) for _ in timestamps]
    texts = list(map(datetime.strftime, timestamps, formats))
    expected = list(map(datetime.strptime, texts, formats))
    assert apply_steps(spark, VALUE_RULES["created_at"], texts) == expected


def test_numeric_parsing_matches_python_decimal(spark):
    def parse_decimal(text):
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text)
            and 0 <= Decimal(text) < 1e10
        ):
            return Decimal(text)
        return None

    rng = Random(2)
    texts = [
        "".join(rng.choices("0059912.e-+", k=rng.randint(1, 8))) for _ in range(5000)
    ]
    numbers = list(map(parse_decimal, texts))
    expected_costs = [
        number and number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in numbers
    ]
    truncated_hours = [int(number or 0) for number in numbers]
    assert apply_steps(spark, VALUE_RULES["cost"], texts) == expected_costs
    assert apply_steps(spark, VALUE_RULES["sla_hours"], texts) == [
        hours if 0 < hours < 2**31 and hours != 999 else None
        for hours in truncated_hours
    ]


@few_large_examples
@given(texts=text_batches(WHITESPACE + "a!~é\0\x1f\u200b🙂"))
def test_strip_matches_python(spark, texts):
    assert apply_steps(spark, [strip], texts) == [
        text.strip(WHITESPACE) for text in texts
    ]


@few_large_examples
@given(texts=text_batches("aZéØßǆİ '-.3\0\t中🙂"))
def test_title_case_matches_python(spark, texts):
    assert apply_steps(spark, [title_case], texts) == [text.title() for text in texts]


@few_large_examples
@given(texts=text_batches('a ,"\r\n\0\\é'))
def test_csv_text_round_trips(spark, texts):
    def build_csv_content(text):
        line = csv.join_fields([text, lit(None), text])
        return concat(lit("\ufeff"), line, lit("\r\n\n"), line)

    def parse_records(content):
        return transform(csv.split_records(content), csv.split_fields)

    files = apply_steps(spark, [build_csv_content], texts)
    assert [parse_csv(file)[0] for file in files] == [
        [text, "", text] for text in texts
    ]
    assert apply_steps(spark, [parse_records], files) == [
        [[text, "", text]] * 2 for text in texts
    ]


def test_whitespace_matches_unicode_property():
    python_whitespace = set(filter(str.isspace, map(chr, range(2**16))))
    information_separators = set("\x1c\x1d\x1e\x1f")
    assert set(WHITESPACE) == python_whitespace - information_separators


def test_words_extracts_alphanumeric_tokens(spark):
    assert apply_steps(spark, [words], ["A/C_unit: Café-3b", "?!"]) == [
        ["a", "c", "unit", "café", "3b"],
        [],
    ]


def test_rules_accept_options(spark):
    parse_custom_formats = partial(
        parse_timestamp, extra_formats=["d.M.yyyy", "MMMM d, yyyy"]
    )
    match_exact_category = partial(canonical_category, partial_matches=False)
    assert (
        apply_steps(
            spark,
            [fold, parse_custom_formats],
            ["3.2.2025", "February 3, 2025", "2/3/2025"],
        )
        == [at("2025-02-03")] * 3
    )
    assert apply_steps(spark, [fold, match_exact_category], ["access", "AC"]) == [
        "General",
        "HVAC",
    ]


def test_column_hash_matches_array_hash(spark):
    df = spark.sql("SELECT 'é ' AS a, '' AS b, string(NULL) AS c")
    hashes = df.select(
        hash_of_columns(("a", "b", "c")), hash_array(array(*"abc"))
    ).first()
    assert set(hashes) == {row_hash(["é ", None, None])}


def test_ratios_round_half_to_even(spark):
    halve = partial(rounded_ratio, count=lit(2))
    ratios = apply_steps(
        spark, [halve], map(Decimal, ["0.01", "0.03", "5.35"]), "decimal(3,2)"
    )
    assert list(map(str, ratios)) == ["0.00", "0.02", "2.68"]


@pytest.mark.parametrize(
    ("first_weekday", "starts"), [("TUE", [2, 9, 9]), ("MON", [8, 8, 15])]
)
def test_weeks_start_on_configured_weekday(spark, first_weekday, starts):
    days = [date(2024, 1, day) for day in (8, 9, 15)]
    expected = [date(2024, 1, day) for day in starts]
    step = partial(week_start, first_weekday=first_weekday)
    assert apply_steps(spark, [step], days, "date") == expected
    assert [get_week_start_date(day, first_weekday) for day in days] == expected


def test_json_parsing_requires_single_well_formed_value(spark):
    valid = {' {"a": "x"}\n': "x", '{"a": "x", "a": "y"}': "y"}
    invalid = [
        '{"a": "x"} 1',
        '{"a": "x"}]',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
    ]
    cases = valid | dict.fromkeys(invalid)
    texts_df = create_small_df(
        spark, [{"text": text} for text in cases], {"text": "string"}
    )
    parsed_df = with_parsed_json(texts_df, "text", "json").select(
        "text", get_json_string("json", "a")
    )
    assert dict(parsed_df.collect()) == cases
