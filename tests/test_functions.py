"""Tests for column expressions against manually verified values. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat_ws, lit, transform

from ledgerloom.functions import amounts, dates, delimited, keywords, text
from ledgerloom.session import create_local_dataframe

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def assert_maps(spark, column_fn, expected):
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "value string"
    )
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def make_amount_parser(bank_code):
    return lambda value: amounts.parse_amount(value, lit(bank_code)).cast("double")


def test_comma_is_decimal_separator_unless_amount_contains_point(spark):
    expected = {
        "1,234.56": 1234.56,
        "1234,56": 1234.56,
        "1,234": 1.234,
        "1.234,56": 1.23456,
    }
    expected |= {"1,234,567.89": 1234567.89, "-45,10": -45.1, "1,234,567": None}
    assert_maps(spark, make_amount_parser("bbva"), expected)


def test_itau_amounts_with_commas_parse_to_null(spark):
    assert_maps(
        spark,
        make_amount_parser("itau"),
        {"1234.5": 1234.5, "1234,5": None, "1,234.5": None},
    )


def test_parse_amount_accepts_only_decimal_and_scientific_notation(spark):
    valid_cases = {
        " 12.5 ": 12.5,
        "+5.": 5.0,
        ".5": 0.5,
        "1e3": 1000.0,
        "0.0000005": 0.000001,
    }
    invalid_inputs = [
        None,
        "",
        "  ",
        ".",
        "1.5d",
        "1_000",
        "NaN",
        "inf",
        "$5",
        "5\n",
        "\t5",
        "٣",
        "1e",
    ]
    assert_maps(
        spark, make_amount_parser("itau"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_extreme_amounts_do_not_raise_or_hang(spark):
    expected = {"999999999999": 999999999999.0, "1000000000000": None, "-1e12": None}
    expected |= {
        "1e999999999": None,
        "1e-999999999": 0.0,
        "0e99999999999": 0.0,
        "9" * 500: None,
    }
    assert_maps(
        spark, make_amount_parser("itau"), expected | {"0" * 60 + "1." + "0" * 60: 1.0}
    )


def test_parse_date_accepts_only_iso_and_day_first_formats(spark):
    valid_cases = dict.fromkeys(["2024-05-03", "03/05/2024"], date(2024, 5, 3))
    valid_cases |= {
        "01/01/0001": date.min,
        "9999-12-31": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        None,
        "",
        "31/02/2024",
        "2023-02-29",
        " 2024-05-03",
        "2024-05-03\n",
        "3/5/2024",
    ]
    invalid_inputs += ["2024-05-03 00:00:00", "05-03-2024", "0000-01-01", "01/01/0000"]
    assert_maps(spark, dates.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_period_labels_change_at_midyear(spark):
    def format_period_labels(value):
        day = value.cast("date")
        month = dates.month_number_label(dates.month_number(day))
        parts = [
            dates.date_key(day),
            month,
            dates.quarter_label(day),
            dates.semester_label(day),
        ]
        return concat_ws(" ", *parts)

    expected = {
        "2024-06-30": "20240630 2024-06 2024-Q2 2024-S1",
        "2024-07-01": "20240701 2024-07 2024-Q3 2024-S2",
        "0024-12-31": "241231 0024-12 0024-Q4 0024-S2",
    }
    assert_maps(spark, format_period_labels, expected)


@pytest.mark.parametrize("month", ["2024-5", "2024-13", "May", "2024-05-01"])
def test_parse_month_rejects_malformed_input(month):
    with pytest.raises(ValueError):
        dates.parse_month(month)


def test_keywords_ignore_ascii_case_but_not_accents(spark):
    expected = {
        "Imprenta": True,
        "InVersion": True,
        "INVERSIÓN": False,
        "İNVERSION": False,
    }
    assert_maps(spark, keywords.CONCEPTS.found_in, expected | {None: None})


def test_prefix_match_is_anchored_literal_and_case_sensitive(spark):
    expected = {"DEB. VARIOS 1": True, " DEB. VARIOS": False, "deb. varios": False}
    assert_maps(spark, keywords.CYCLE_DEBIT.found_in, expected | {"DEBX VARIOS": False})


def test_multipart_keyword_allows_any_text_between_parts(spark):
    expected = {
        "VTO.\nde LETRA": True,
        "vtoletra": True,
        "LETRA VTO": False,
        "vto" * 10**6: False,
    }
    assert_maps(spark, keywords.MONTHLY.found_in, expected)


def test_text_cleaning_normalises_ascii_case_and_spaces(spark):
    assert_maps(spark, text.tidy, {f" A {NO_BREAK_SPACE}É 1\t": "a É 1\t", None: ""})
    assert_maps(
        spark, text.wording, {"12 PAGO7LUZ  99": "pago luz", "1": "", None: None}
    )


def test_delimited_fields_must_be_fully_quoted_or_contain_no_quotes(spark):
    expected = {
        'a, b ,,"c,""d"""': ["a", " b ", "", 'c,"d"'],
        '"",""""': ["", '"'],
        "": [""],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        "," * 20_000: [""] * 20_001,
    }
    malformed_cases = dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""'])
    assert_maps(
        spark,
        lambda line: transform(delimited.split_fields(line), delimited.unquote),
        expected | malformed_cases,
    )
