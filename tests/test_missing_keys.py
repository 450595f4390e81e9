"""Rows without a case number or date are treated like any other key."""

import os

from caseflow.operators import cases as case_ops
from caseflow.operators import daily as daily_ops
from caseflow.operators.sequence import with_next
from caseflow.functions.feedback import question_bounds
from caseflow.plans import daily
from tests.rows import cases, questions, surveys


def test_merging_live_rows_without_a_date_again_adds_nothing(spark, scratch):
    history = daily_ops.case_daily_from_history(cases(spark, [("C1", "Open", None, None), ("C2", "Open", None, "x")]))
    live = daily_ops.case_daily_from_store(cases(spark, [("C1", "Open", None, None), ("C2", "Open", None, "x")]))
    once = daily.merge_daily(history, live)
    assert once.count() == 2 and daily.merge_daily(once, live).count() == 2
    for _ in range(3):
        daily.run_load_case_daily(spark, live, os.path.join(scratch, "daily"), os.path.join(scratch, "stage"))
        assert spark.read.schema(live.schema).orc(os.path.join(scratch, "daily")).count() == 2


def test_history_of_an_untouched_date_is_kept_though_a_live_row_repeats_it(spark):
    # the live load reads no date from such a text, the backfill does
    rows = [("C1", "Open", "2024-03-01x", None)]
    merged = daily.merge_daily(daily_ops.case_daily_from_history(cases(spark, rows)), daily_ops.case_daily_from_store(cases(spark, rows)))
    assert sorted(str(r["create_date"]) for r in merged.collect()) == ["2024-03-01", "None"]


def test_surveys_merge_by_their_own_date_and_fields(spark):
    rows = surveys(spark, [("S1", "C1", "2024-03-01 10:00:00", 1, "Y"), ("S2", "C1", None, 1, "Y")])
    history = daily_ops.survey_daily_from_history(rows.union(rows.limit(1)))
    fields = ["survey_id", "case_no", "survey_timestamp", "q1", "q2", "q3", "q4", "q5"]
    assert daily.merge_daily(history, daily_ops.survey_daily_from_store(rows), "survey_date", fields).count() == 2
    assert daily.merge_daily(history, daily_ops.survey_daily_from_store(rows.where("survey_id = 'S2'")), "survey_date", fields).count() == 3


def test_events_without_a_case_number_are_one_case(spark):
    events = cases(spark, [(None, "Open", "2024-03-01 00:00:00", f"2024-03-01 00:00:{i:02}") for i in range(40)] + [("C1", "Open", "a", "b")])
    assert {(r["case_no"], r["events"]) for r in case_ops.final_case_status(events).collect()} == {(None, 40), ("C1", 1)}
    answers = surveys(spark, [("S1", None, "2024", 1, "Y"), ("S2", None, "2023", 1, "Y")])
    assert [(r["survey_id"], r["surveys"]) for r in case_ops.first_survey_per_case(answers).collect()] == [("S2", 2)]
    order = ["last_modified_timestamp"]
    last = with_next(events, "case_no", order, "last_modified_timestamp", "until", num_ranges=4).where("until is null")
    assert sorted(str(r["case_no"]) for r in last.collect()) == ["C1", "None"]


def test_further_pieces_of_a_range_are_ignored(spark):
    row = question_bounds(questions(spark, neg="1-4-9", neu="7", pos="-5")).where("question_id = 'Q1'").first()
    assert tuple(row)[1:] == (1, 4, 7, None, None, 5)
