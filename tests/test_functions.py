import re
from datetime import date

from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caregauge.functions.dates import first_window_date, minutes_between
from caregauge.functions.problem_sets import (
    bitmask_positions,
    problem_field,
    answer_bitmask,
)
from caregauge.functions.text import as_number, as_yes_no, fold
from caregauge.functions.words import extract_ascii_words, extract_content_words
from caregauge.period import Period, months
from caregauge.questionnaire import PROBLEMS
from tests.records import at
from tests.support import create_df, collect_rows


def parse_int(text: str) -> int | None:
    trimmed = text.strip(" ") or "0"
    return (
        int(trimmed)
        if re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**31) <= int(trimmed) < 2**31
        else None
    )


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text(" \t\n+-.0179eYyEsSNno٣K", max_size=5), min_size=200, max_size=200)
)
@example(
    [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 30 + "7",
        "YES  ",
        " yes",
        "5\n",
        "+",
        "1e1",
    ]
)
def test_answers_are_parsed_strictly(spark, texts):
    parsed_df = create_df(spark, "text string", zip(texts)).select(
        "text", as_number("text"), as_yes_no("text"), fold("text")
    )
    for text, number, yes_no, normalized in collect_rows(parsed_df):
        assert normalized == text.rstrip(" ").lower()
        assert number == parse_int(text)
        assert yes_no == {"yes": 1, "no": 0}.get(normalized, number)


def test_tokenizes_text_into_words(spark):
    texts_df = create_df(
        spark,
        "text string",
        [("Can't SLEEP,naïvely\nworried2day about Zoë's sleep",), (None,)],
    )
    tokens_df = texts_df.select(
        extract_ascii_words("text", 4), extract_content_words("text")
    )
    assert collect_rows(tokens_df) == [
        (
            ["SLEEP", "vely", "worried", "about", "sleep"],
            ["sleep", "naïvely", "worried", "day", "zoë"],
        ),
        (None, None),
    ]


def test_every_label_round_trips_through_bitmask(spark):
    answers = [(problem.item, problem.label.upper() + " ") for problem in PROBLEMS]
    answers += [("family", "pain"), ("physical", " pain"), ("physical", None)]
    bitmasks_df = create_df(spark, "item string, value string", answers).select(
        answer_bitmask().alias("problems")
    )
    labels_df = bitmasks_df.select(
        F.explode(bitmask_positions("problems")).alias("at")
    ).select(problem_field("label", "at"))
    assert collect_rows(labels_df) == [(problem.label,) for problem in PROBLEMS]


def test_time_arithmetic_ignores_dst_transition(spark):
    timestamps_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2015-03-08"), at("2015-03-08 03:30:30"))],
    )
    result_df = timestamps_df.select(
        minutes_between("a", "b"), first_window_date("a"), first_window_date("b")
    )
    assert collect_rows(result_df) == [(210.5, date(2015, 3, 7), date(2015, 3, 8))]


def test_months_are_whole_calendar_months():
    assert months(date(2015, 12, 31), date(2016, 2, 1)) == [
        Period(date(2015, 12, 1), date(2015, 12, 31)),
        Period(date(2016, 1, 1), date(2016, 1, 31)),
        Period(date(2016, 2, 1), date(2016, 2, 29)),
    ]
