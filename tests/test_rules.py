"""Column rules: cleaning, statistics typing, dates, event times, geometry, rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sketchrank.functions import (
    day_name,
    drawing_date,
    event_time,
    fixed5,
    is_clean,
    q5,
    recognized_from_text,
    stats_flag,
    stats_number,
    valid_countrycode,
    valid_key_id,
    valid_word,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def evaluate(spark, values, expr, type_="string"):
    return [r[0] for r in one_col(spark, values, type_).select(expr(F.col("v"))).collect()]


def test_word_rule_is_whole_value_ascii(spark):
    vals = ["kite", "box kite", "kite ", "Kite", "kite2", "kàte", "", None, "kite\n", "a-b", "a_b"]
    assert evaluate(spark, vals, valid_word) == [True, True, True, True, False, False, False, False, False, False, False]


def test_country_rule_rejects_newline_and_case(spark):
    vals = ["US", "us", "USA", "U5", "US\n", " US", "", None, "X9"]
    assert evaluate(spark, vals, valid_countrycode) == [True, False, False, False, False, False, False, False, False]


def test_key_rule_needs_sixteen_digits(spark):
    vals = ["0000000000000001", "000000000000007", "00000000000000001", "000000000000000a", None]
    assert evaluate(spark, vals, valid_key_id) == [True, False, False, False, False]


def test_recognized_text_any_case(spark):
    vals = ["true", "TRUE", "False", "yes", "1", "", None, " true"]
    assert evaluate(spark, vals, recognized_from_text) == [True, True, False, None, None, None, None, None]


def test_is_clean_combines_rules(spark):
    df = spark.createDataFrame(
        [("kite", "US", "0000000000000001", "true"), ("kite", "US", "0000000000000001", "maybe")],
        "word string, countrycode string, key_id string, recognized string",
    )
    assert [r[0] for r in df.select(is_clean()).collect()] == [True, False]


def test_stats_flag_spellings(spark):
    vals = ["True", " false ", "t", "F", "yes", "N", "0", "1", "", None, "maybe"]
    assert evaluate(spark, vals, stats_flag) == [True, False, True, False, True, False, False, True, None, None, None]


def test_stats_number_is_lenient(spark):
    vals = [" 5 ", "7.0", "1e1", "-1", "junk", "", "n/a", "NaN", None, "Infinity", "1e400", "\t3\t"]
    assert evaluate(spark, vals, stats_number) == [5.0, 7.0, 10.0, -1.0, None, None, None, None, None, None, None, 3.0]


def test_drawing_date_is_strict_and_zone_free(spark):
    vals = ["2026-04-05 10:11:12 UTC", "2026-04-05T10:11:12Z", "2026-02-30 00:00:00 UTC", "2026/04/05 10:00", "", None, "2026-4-05 1"]
    got = evaluate(spark, vals, drawing_date)
    assert got == [dt.date(2026, 4, 5), dt.date(2026, 4, 5), None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_day_names_do_not_depend_on_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        vals = ["2024-01-06 00:00:00 UTC", "2024-01-07 23:59:59 UTC", "2024-01-08 09:00:00 UTC", "bad"]
        got = evaluate(spark, vals, lambda c: day_name(drawing_date(c)))
        assert got == ["SATURDAY", "SUNDAY", "MONDAY", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_event_time_accepts_only_the_utc_form(spark):
    vals = [
        "2026-03-02 00:13:05.01826 UTC", "2026-03-02 00:13:05 UTC", "2026-03-02 00:13:05.1234567 UTC",
        "2026-03-02T00:13:05Z", "2026-02-30 00:00:00 UTC", "2026-03-02 00:13:05", None,
    ]
    got = [r[0] for r in one_col(spark, vals).select(F.unix_micros(event_time(F.col("v")))).collect()]
    base = int(dt.datetime(2026, 3, 2, 0, 13, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 18260, base, None, None, None, None, None]


def test_q5_breaks_ties_up_and_fixed5_formats(spark):
    vals = [1.015625, 0.638755, 0.15, 2.0, None, 1234567.5]
    got = evaluate(spark, vals, q5, "double")
    assert got[:4] == [1.01563, 0.63876, 0.15, 2.0]
    text = evaluate(spark, vals, fixed5, "double")
    assert text == ["1.01563", "0.63876", "0.15000", "2.00000", "0.00000", "1234567.50000"]


def test_only_single_objects_with_text_fields_are_records(spark):
    from sketchrank.sources.drawings import parse_drawing_lines, quarantined_lines

    # Lines made up for the test.
    good = '{"word":"kite","countrycode":"US","timestamp":"2024-01-06 00:00:00 UTC","recognized":true,"key_id":"0000000000000001","drawing":[[[1],[2]]]}'
    lines = [good, good + " xyz", good + '{"a":1}', "[" + good + "]", good.replace('"kite"', "true"), good.replace('"US"', "7"),
             good.replace('"0000000000000001"', "1000000000000001"), good.replace('"0000000000000001"', "1.5"), "  "]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    rows = {r.n: r for r in parse_drawing_lines(df).collect()}
    assert rows.keys() == {0, 4, 5, 6, 7} and {r.n for r in quarantined_lines(df).collect()} == {1, 2, 3}
    assert rows[0].clean and rows[6].clean and rows[6].key_id == "1000000000000001"
    assert rows[4].word is None and rows[5].countrycode is None and rows[7].key_id is None
    assert not (rows[4].clean or rows[5].clean or rows[7].clean)


def test_dates_and_point_counts_do_not_depend_on_the_session(spark):
    from sketchrank.functions.dates import day_name, drawing_date
    from sketchrank.functions.geometry import n_points

    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        df = spark.createDataFrame([("2011-12-30 10:00:00 UTC", [[[1, 2], [3, 4]], [], None])],
                                   "timestamp string, drawing array<array<array<int>>>")
        row = df.select(drawing_date().cast("string").alias("date"), day_name(drawing_date()).alias("day"), n_points().alias("n")).first()
        assert (row.date, row.day, row.n) == ("2011-12-30", "FRIDAY", 2)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
