import csv
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyward.functions import dates, fields, numbers, text
from tallyward.sources.tables import create_local_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def gives(request, spark, configured):
    """Return a helper that asserts a column function's output per input, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected):
        input_df = create_local_table(
            spark, [(value,) for value in expected], "value string"
        ).repartition(1)
        with configured({"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(input_df.select("value", column_fn("value")).collect()) == expected
            )

    return assert_outputs


def test_trim_strips_only_unicode_whitespace(gives):
    ideographic = "\N{IDEOGRAPHIC SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    gives(
        text.trimmed,
        {
            f"\t\xa0a  b{ideographic}\r\n": "a  b",
            "ção": "ção",
            "à\x85": "à",
            "à": "à",
            f"{zero_width}a": f"{zero_width}a",
            " ": "",
            "": "",
            None: None,
        },
    )


def test_missing_tokens_match_before_trimming(gives):
    null_tokens = dict.fromkeys(text.MISSING_TOKENS)
    gives(
        text.clean_text,
        null_tokens | {" NA": "NA", "Null": "Null", "007": "007", "  ": ""},
    )


def test_loader_default_applies_before_trimming(gives):
    expected = {None: "N/A", "": "N/A", " ": "", "NULL": "NULL", " x": "x"}
    gives(lambda column: text.text_or_default(column, "N/A"), expected)


def test_parses_report_dates(gives):
    date_only = ["2024-02-05", "2024-2-5", "05/02/2024", "2024/2/05", "\xa05/2/2024 "]
    with_time = ["2024-02-05 23:59:59", "2024-2-5T00:00:00"]
    out_of_range = ["2023-02-29", "0000-01-01", "2024-13-01", "2024-02-05 24:00:00"]
    malformed = [
        "2024-02-05x",
        "2024-02",
        "2024",
        "45000",
        "24-02-05",
        "05-02-2024",
        "--",
        "",
    ]
    unsupported_time = [
        "2024-02-05 10:00",
        "05/02/2024 10:00:00",
        "2024-02-05T10:00:00Z",
        "2024-02-05T",
    ]
    invalid = [*out_of_range, *malformed, *unsupported_time, "2024-02-05\nx", None]
    expected = dict.fromkeys(date_only + with_time, date(2024, 2, 5)) | dict.fromkeys(
        invalid
    )
    gives(dates.parse_date, expected | {"0001-01-01": date.min, "31/12/9999": date.max})


def test_parses_exported_dates(gives):
    valid = [
        "2024-02-05 10:00",
        " 5/2/2024T23:59:59.000Z",
        "2024/02/05T23:59-03:00",
        "2024-02-05",
    ]
    invalid = [
        "2024-02-05 25:00",
        "2024-02-05 10",
        "2024-02-05Z",
        "2024-02-05 10:00.5",
        None,
    ]
    expected = dict.fromkeys(valid, date(2024, 2, 5)) | dict.fromkeys(invalid)
    gives(dates.parse_exported_date, expected)


def test_loader_dates_reject_whitespace_and_time(gives):
    invalid = [" 2024-02-05", "2024-02-05\n", "2024-02-05 10:00:00"]
    gives(
        dates.parse_plain_date, {"5/2/2024": date(2024, 2, 5)} | dict.fromkeys(invalid)
    )


def test_parses_numbers(gives):
    valid = {
        "+1": "1",
        "\xa0-2.5 ": "-2.5",
        ".5": "0.5",
        "5.": "5",
        "3.107E+02": "310.7",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "1e-999": "0",
        "1e-10000": "0",
        "-7e-99999999999999": "0",
        "0e50": "0",
        "5e-5": "0.0001",
        "0." + "0" * 20_000 + "1e20001": "1",
        "99999999999999.9999": "99999999999999.9999",
    }
    malformed = [
        "12,5",
        "1 000",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "\N{ARABIC-INDIC DIGIT ONE}",
        ".",
        "",
    ]
    overflowing = ["1e14", "99999999999999.99995", "1e999999999", "9" * 60]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    gives(
        numbers.parse_amount, expected | dict.fromkeys([*malformed, *overflowing, None])
    )


def test_parses_loader_numbers(gives):
    gives(
        numbers.parse_comma_amount,
        {"12,5": Decimal("12.5"), "1.234,56": 0, "NaN": 0, None: 0},
    )
    quantities = {"2,9": 2, "-2.9": -2, "2147483647": 2147483647, "2147483648": 0}
    gives(
        lambda column: numbers.truncate_to_int(numbers.parse_comma_amount(column)),
        quantities,
    )


def test_delimiter_is_chosen_by_priority(gives):
    expected = {
        "a;b;c;d,e": ",",
        "a|b|c;d": ";",
        "a\tb|c": "|",
        "a\tb": "\t",
        "a": ",",
        None: ",",
    }
    gives(fields.detect_delimiter, expected)


def test_splits_lines_on_lf_or_crlf_only(gives):
    gives(fields.split_lines, {"a\r\n\r\n\nb\rc\n d": ["a", "b\rc", " d"], "": []})


def test_split_fields_matches_stdlib_csv(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('ab"""é ,;|\t\\D', k=rng.randint(1, 12)))
        for _ in range(1500)
    }
    lines.add('"' + 'long ""quoted"", ' * 5000 + '",end')
    cases = [(line, delimiter) for line in lines for delimiter in fields.DELIMITERS]
    cases_df = create_local_table(spark, cases, "line string, delimiter string")
    for line, delimiter, actual in cases_df.select(
        "*", fields.split_fields(*cases_df.columns)
    ).collect():
        assert actual == next(csv.reader([line], delimiter=delimiter)), (
            line,
            delimiter,
        )


def test_literals_support_any_year_and_ignore_session_time_zone(spark, configured):
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    literals = dates.timestamp_literal(dst_gap_timestamp), dates.month_label(
        dates.date_literal(date.min)
    )
    with configured({"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert spark.range(1).select(*literals).first() == (
            dst_gap_timestamp,
            "0001-01",
        )
