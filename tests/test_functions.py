"""Column rules on hand-made odd values, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.functions import columns as C
from cinelake.functions.text import shingles, words


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, fn, values, ddl="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_whole_numbers(session):
    vals = ["12", "-3", "+7", "123.0", "0.0", "1.5", "1e3", " 12", "nan", None, "",
            "99999999999999999999", "007"]
    assert _apply(session, C.whole_number, vals) == [
        12, -3, 7, 123, 0, None, None, None, None, None, None, None, 7]


def test_decimals(session):
    vals = ["3.25", "7", ".5", "5.", "1e2", "nan", "NaN", "abc", None, "-0.5"]
    assert _apply(session, C.decimal_float, vals) == [
        3.25, 7.0, 0.5, 5.0, 100.0, None, None, None, None, -0.5]


def test_flags(session):
    vals = ["True", " false ", "YES", "n", "1", "0", "nan", "", None, "t", "maybe"]
    assert _apply(session, C.parse_flag, vals) == [
        True, False, True, False, True, False, None, None, None, True, None]


def test_list_text(session):
    # Made-up list cells in the shapes the extract files use.
    vals = ["['Drama', 'Action']", "[]", "[\"Côte d'Ambrelle\", 'Korvia, North']",
            "[None]", "nan", None, "['']", "['a, b']", "['A']] junk", "['A'],['B']", "['A'] x"]
    assert _apply(session, C.parse_list_text, vals) == [
        ["Drama", "Action"], [], ["Côte d'Ambrelle", "Korvia, North"], None, None, None,
        [""], ["a, b"], None, None, None]


def test_strict_dates(session):
    vals = ["2021-02-28", "2021-02-30", "1987", "14/06/2019", "2023-2-3", "", None]
    assert _apply(session, C.strict_date, vals) == [
        dt.date(2021, 2, 28), None, None, None, None, None, None]


def test_clean_text_keeps_tabs_and_inner_spaces(session):
    vals = ["  Fan Gethim ", "Dryzou Ben\t", "None", "A  B", None]
    assert _apply(session, C.clean_text, vals) == [
        "fan gethim", "dryzou ben\t", "none", "a  b", None]


def test_profit_percentage_rules(session):
    df = session.createDataFrame(
        [(100, 250), (100, 0), (0, 500), (-5, 10), (None, 10), (100, None), (3, 4)],
        "budget bigint, revenue bigint")
    got = [r[0] for r in df.select(C.profit_percentage("revenue", "budget")).collect()]
    assert got == [150.0, -100.0, 0.0, 0.0, 0.0, 0.0, 33.33]


def test_pooled_return_zero_cost_is_null(session):
    df = session.createDataFrame([(10, 0), (10, None), (30, 20)], "g bigint, c bigint")
    got = [r[0] for r in df.select(C.pooled_return("g", "c")).collect()]
    assert got == [None, None, 50.0]


def test_fetch_year_and_base_name(session):
    vals = ["landing/run=2024-09-05/p00/movies_data_1999 (1).csv",
            "landing/x/combined_movies_data_with_date.csv", "a/b/movies_data_2013.csv.tmp"]
    assert _apply(session, C.file_base_name, vals) == [
        "movies_data_1999 (1).csv", "combined_movies_data_with_date.csv",
        "movies_data_2013.csv.tmp"]
    assert _apply(session, C.extract_fetch_year, vals) == [1999, None, 2013]


def test_words_split_on_non_letters(session):
    vals = ["Héllo, wörld 12 don't", "ÉCOLE-élève", None, "   "]
    assert _apply(session, words, vals) == [
        ["héllo", "wörld", "don", "t"], ["école", "élève"], None, []]


def test_shingles(session):
    df = session.createDataFrame([("a b c d a b c",), ("a b",)], "v string")
    got = [sorted(r[0]) for r in df.select(shingles(words("v"), 3)).collect()]
    assert got == [["a b c", "b c d", "c d a", "d a b"], []]


def test_json_object_check(session):
    vals = ['{"a": 1}', "[1, 2]", "null", '{"a": ', "", None, '"text"']
    assert _apply(session, C.is_json_object, vals) == [
        True, False, False, False, False, False, False]


def test_text_after_a_value_spoils_it(spark):
    # Made-up cells with something after the number, list or object.
    rows = spark.createDataFrame([("12\n", "['A'] junk", '{"id": 3} junk'), ("12.0", "['A', \"B's\"]", '{"id": 3}')],
                                 "n string, l string, o string")
    got = rows.select(C.whole_number("n"), C.parse_list_text("l"), C.is_json_object("o")).collect()
    assert [tuple(r) for r in got] == [(None, None, False), (12, ["A", "B's"], True)]
