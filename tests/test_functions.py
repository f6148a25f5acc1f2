from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.functions import network, text, times
from feedlake.functions.times import utc
from tests.support import evaluate, create_df, collect_sorted_tuples

SAMPLE_TIMESTAMP = utc(2024, 1, 5, 1, 2) + timedelta(seconds=3)


def assert_cases(spark, function, cases, input_type="string"):
    results = evaluate(spark, function(F.col("value")), input_type, list(cases))
    assert dict(zip(cases, results)) == cases


def test_provider_timestamps_are_parsed_strictly(spark):
    cases = {
        "2024-01-05T01:02:03Z": SAMPLE_TIMESTAMP,
        "2024-1-5T1:2:3Z": SAMPLE_TIMESTAMP,
        "2024-01-05T01:02:03": None,
        "2024-01-05T01:02:03.5Z": None,
        "2024-01-05T01:02:03+00:00": None,
        "2024-01-05T01:02:03Z\n": None,
        "2024-02-30T01:02:03Z": None,
        "2024-01-05T24:00:00Z": None,
        "0000-01-05T01:02:03Z": None,
        "": None,
        None: None,
    }
    assert_cases(spark, times.parse_provider_time, cases)


def test_message_timestamps_allow_fractional_seconds_and_missing_timezone(spark):
    cases = {
        "2024-01-05T01:02:03": SAMPLE_TIMESTAMP,
        "2024-1-5T1:2:3.25Z": SAMPLE_TIMESTAMP + timedelta(milliseconds=250),
        "2024-01-05 01:02:03": None,
        "2024-01-05": None,
    }
    assert_cases(spark, times.parse_message_time, cases)


def test_iso_text_omits_zero_fractional_seconds(spark):
    cases = {
        SAMPLE_TIMESTAMP: "2024-01-05T01:02:03",
        SAMPLE_TIMESTAMP + timedelta(milliseconds=120): "2024-01-05T01:02:03.120000",
    }
    assert_cases(spark, times.iso_text, cases, "timestamp")


def test_day_and_week_boundaries_use_utc(spark):
    sunday_night = utc(2024, 1, 7, 23, 59)
    pre_epoch = utc(1969, 12, 31, 23)
    day_cases = {sunday_night: date(2024, 1, 7), pre_epoch: date(1969, 12, 31)}
    assert_cases(spark, times.utc_day, day_cases, "timestamp")
    assert_cases(spark, times.utc_week, {sunday_night: date(2024, 1, 1)}, "timestamp")


def test_to_utc_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.to_utc_date(SAMPLE_TIMESTAMP.replace(tzinfo=None))


def test_words_tokenizes_unicode_letters_and_digits(spark):
    cases = {
        "Ana's 3.14 Λόγο_塔": ["Ana", "s", "3", "14", "Λόγο", "塔"],
        "--": [],
        None: None,
    }
    assert_cases(spark, text.words, cases)


def test_stemming_strips_plurals_only(spark):
    cases = {
        "queries": "query",
        "ties": "ty",
        "logs": "log",
        "gas": "gas",
        "class": "class",
    }
    assert_cases(spark, text.stem, cases | {"status": "status"})


def test_clean_html_strips_markup_before_decoding_entities(spark):
    cases = {
        '<p>a</p><SCRIPT src="x">if (a<b) "</p>"\n</script >b': "a b",
        "a<!-- <script> -->b<style>p {}</style>": "a b",
        "1 < 2 and <b unclosed": "1 < 2 and <b unclosed",
        "&amp;lt; &lt;i&gt;&nbsp;&#39;&copy;": "&lt; <i> '&copy;",
        "<scripted>kept</script>": "kept",
        " \t<br/>\r\n": "",
        None: None,
    }
    assert_cases(spark, text.clean_html, cases)


def test_person_name_is_reordered_only_with_single_comma(spark):
    cases = {" Oru ,\tAna  Li ": "Ana Li Oru", "Oru, Ana, Jr": "Oru, Ana, Jr"}
    assert_cases(spark, text.person_name, cases | {"Oru,": "Oru", ",": ""})


def test_citations_require_prefix(spark):
    cases = {
        "ARXIV:2401.00001v2, x.example/abs/2401.000012, arXiv:2401.00001": [
            "2401.00001",
            "2401.000012",
        ],
        "arXiv: 2401.00001 or 2401.00002": [],
    }
    assert_cases(spark, text.cited_papers, cases)


def test_domain_normalization_and_zone_extraction(spark):
    assert_cases(
        spark,
        network.canonical_domain,
        {"A.Example.": "a.example", "a..": "a.", ".": ""},
    )
    assert_cases(
        spark, network.zone, {"a.b.example": "b.example", "example": "example"}
    )


def test_ipv4_number_requires_four_valid_octets(spark):
    invalid = dict.fromkeys(
        ["256.0.0.1", "1.2.3", "1.2.3.4.5", " 1.2.3.4", "1.2.3.0004", None]
    )
    assert_cases(
        spark,
        network.ipv4_number,
        {"255.255.255.255": 2**32 - 1, "0.0.001.02": 258} | invalid,
    )


def assert_json_cases(spark, function, cases):
    input_df = create_df(spark, "text string", [(case,) for case in cases])
    result_df = J.with_json(input_df, "value", "text").select(
        "text", function(F.col("value"))
    )
    assert dict(collect_sorted_tuples(result_df)) == cases


def test_json_must_be_one_complete_value(spark):
    invalid = dict.fromkeys(
        ['{"a": 1} x', '{"a": 1},{}', '{"a": ', "{'a': 1}", "NaN", ""], False
    )
    assert_json_cases(
        spark, F.isnotnull, {' {"a": 1} ': True, "null": True, "[]": True} | invalid
    )


def test_duplicate_json_key_uses_last_value(spark):
    assert_json_cases(
        spark, lambda value: J.text_at(value, "a"), {'{"a": 1, "a": 2}': "2"}
    )


def test_has_keys_accepts_null_value_but_not_null_parent(spark):
    cases = {'{"a": {"b": null}}': True, '{"a": null}': False, '{"A": {"b": 1}}': False}
    assert_json_cases(spark, lambda value: J.has_keys(value, ["a.b"]), cases)


def test_as_integer_accepts_integers_and_digit_strings(spark):
    invalid = dict.fromkeys(
        ["7.0", '"-7"', '" 7"', "true", "1e2", "99999999999999999999", "[7]"]
    )
    assert_json_cases(spark, J.as_integer, {"-7": -7, '"007"': 7} | invalid)


def test_json_types(spark):
    cases = {
        "{}": "object",
        "[]": "array",
        '"1"': "string",
        "-1.5": "number",
        "false": "boolean",
    }
    assert_json_cases(spark, J.json_type, cases | {"null": "null"})
