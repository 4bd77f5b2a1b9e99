"""Rule engine semantics on small hand-built tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tablewright.operators import quality as q

NOW = "2026-10-01T00:00:00"


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def issues(df, col="_errors"):
    return {
        r["id"]: (sorted(i["name"] for i in r[col]) if r[col] is not None else None)
        for r in df.collect()
    }


@pytest.fixture()
def people(spark):
    # Made-up people for the test, with a bad e-mail, future birth dates and a repeated row.
    rows = [
        (1, "Ann", 30, "F", "ann@x.org", dt.date(1990, 1, 1)),
        (2, None, -5, "Q", "bad", dt.date(2030, 1, 1)),
        (3, "  ", None, None, None, None),
        (4, "Bo", 200, "M", "bo@x.org", dt.date(2026, 10, 1)),
        (4, "Bo", 200, "M", "bo@x.org", dt.date(2026, 10, 1)),
    ]
    return spark.createDataFrame(rows, "id int, name string, age int, gender string, email string, dob date")


def test_null_passes_value_checks_and_clean_rows_are_null(people):
    rules = [
        q.Rule("is_in_range", {"column": "age", "min_limit": 0, "max_limit": 120}, name="age_ok"),
        q.Rule("is_in_list", {"column": "gender", "allowed": ["F", "M"]}, name="gender_ok"),
        q.Rule("regex_match", {"column": "email", "regex": "^[^@]+@[^@]+$"}, name="email_ok"),
    ]
    out = issues(q.annotate(people, rules, as_of=NOW))
    assert out[1] is None
    assert out[2] == ["age_ok", "email_ok", "gender_ok"]
    assert out[3] is None  # every value NULL: NULL passes
    assert out[4] == ["age_ok"]


def test_not_null_not_empty_trims_only_when_asked(people):
    trimmed = q.Rule("is_not_null_and_not_empty", {"column": "name", "trim_strings": True}, name="n")
    raw = q.Rule("is_not_null_and_not_empty", {"column": "name"}, name="n")
    assert issues(q.annotate(people, [trimmed], as_of=NOW))[3] == ["n"]
    assert issues(q.annotate(people, [raw], as_of=NOW))[3] is None
    assert issues(q.annotate(people, [raw], as_of=NOW))[2] == ["n"]


def test_future_dates_compare_by_day(people):
    rule = q.Rule("is_not_in_future", {"column": "dob"}, name="dob_past")
    out = issues(q.annotate(people, [rule], as_of=NOW))
    assert out[2] == ["dob_past"]
    assert out[4] is None  # the same day as now is not in the future


def test_filter_scopes_a_rule_and_null_filter_skips(people):
    rule = q.Rule("is_not_less_than", {"column": "age", "limit": 0}, name="age_pos", filter="gender = 'Q'")
    out = issues(q.annotate(people, [rule], as_of=NOW))
    assert out[2] == ["age_pos"]
    assert all(out[k] is None for k in (1, 3, 4))


def test_unique_flags_every_member_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "k int, v string"
    ).withColumn("id", F.monotonically_increasing_id())
    rule = q.Rule("is_unique", {"columns": ["k", "v"]}, name="kv_unique")
    out = q.annotate(df, [rule], as_of=NOW)
    rows = out.collect()
    flagged = sorted(((r["k"] if r["k"] is not None else -1), r["_errors"] is not None) for r in rows)
    assert flagged == [(-1, False), (-1, False), (1, True), (1, True), (2, False)]


def test_issue_structure_and_levels(people):
    rules = q.rules_from_dicts(
        [
            {"criticality": "warn", "check": {"function": "is_not_null", "for_each_column": ["name", "gender"]},
             "user_metadata": {"owner": "crm"}},
            {"name": "expr", "criticality": "error",
             "check": {"function": "sql_expression", "arguments": {"expression": '"age < 150"', "msg": '"too old"'}}},
        ],
        json_arguments=True,
    )
    out = q.annotate(people, rules, as_of=NOW).filter("id = 3").first()
    assert [i["name"] for i in out["_warnings"]] == ["gender_is_not_null"]
    assert out["_warnings"][0]["columns"] == ["gender"]
    assert out["_warnings"][0]["user_metadata"] == {"owner": "crm"}
    assert out["_errors"] is None  # NULL age: the expression is NULL, not false
    big = q.annotate(people, rules, as_of=NOW).filter("id = 4").first()
    assert big["_errors"][0]["columns"] is None and big["_errors"][0]["message"] == "too old"


def test_validation_reports_every_problem_before_running(people):
    rules = q.rules_from_dicts(
        [
            {"name": "a", "criticality": "fatal", "check": {"function": "is_not_null", "arguments": {"column": '"age"'}}},
            {"name": "b", "check": {"function": "is_positive", "arguments": {"column": '"age"'}}},
            {"name": "c", "check": {"function": "is_not_null", "arguments": {"column": '"agee"'}}},
            {"name": "d", "check": {"function": "is_in_list", "arguments": {"column": '"gender"', "allowed": "F,M"}}},
            {"name": "e", "check": {"function": "is_not_null", "arguments": {"column": '"AGE"'}}},
        ],
        json_arguments=True,
    )
    problems = q.rule_problems(rules, people.schema)
    assert problems == [
        ("a", "unknown_level"), ("b", "unknown_function"), ("c", "unknown_column"), ("d", "argument_not_json"),
    ]
    with pytest.raises(q.RuleError):
        q.annotate(people, rules)


def test_split_keeps_warning_rows_in_both_sides(people):
    rules = [
        q.Rule("is_in_range", {"column": "age", "min_limit": 0, "max_limit": 120}, name="age_ok"),
        q.Rule("is_in_list", {"column": "gender", "allowed": ["F"]}, criticality="warn", name="gender_f"),
    ]
    valid, quarantine = q.split(q.annotate(people, rules, as_of=NOW))
    assert sorted(r["id"] for r in valid.collect()) == [1, 3]
    assert sorted(r["id"] for r in quarantine.collect()) == [2, 4, 4]
    assert "_errors" not in valid.columns
    disjoint_valid, disjoint_q = q.split(q.annotate(people, rules, as_of=NOW), quarantine_warnings=False)
    assert disjoint_valid.count() + disjoint_q.count() == people.count()


def test_row_rules_plan_has_no_shuffle_or_python(people):
    rules = [
        q.Rule("is_in_range", {"column": "age", "min_limit": 0, "max_limit": 120}, name="age_ok"),
        q.Rule("is_in_list", {"column": "gender", "allowed": ["F"]}, criticality="warn", name="g"),
    ]
    plan = plan_text(q.annotate(people, rules, as_of=NOW))
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "*(1) Project" in plan  # the checks run inside whole-stage codegen


def test_rules_round_trip_through_a_rule_table(spark):
    rules = [
        q.Rule("is_in_list", {"column": "gender", "allowed": ["F", "M"]}, name="g", criticality="warn",
               user_metadata={"k": "v"}),
    ]
    back = q.load_rules(q.rules_to_table(spark, rules, "people"), "people")
    assert back[0].arguments == rules[0].arguments and back[0].criticality == "warn"
    assert back[0].user_metadata == {"k": "v"}


def test_yaml_rules_and_saving_one_rule_set(spark, tmp_path):
    text = """
- criticality: warn
  check:
    function: is_not_null
    for_each_column: [name, gender]
- name: age_ok
  criticality: error
  filter: gender = 'F'
  check:
    function: is_in_range
    arguments: {column: age, min_limit: 0, max_limit: 120}
"""
    rules = q.rules_from_yaml(text, "people")
    assert [r.rule_name for r in rules] == ["name_is_not_null", "gender_is_not_null", "age_ok"]
    assert rules[2].arguments["max_limit"] == 120 and rules[2].filter == "gender = 'F'"
    assert q.rule_problems(rules, spark.createDataFrame([], "name string, gender string, age int").schema) == []
    other = q.rules_to_table(spark, [q.Rule("is_not_null", {"column": "x"}, name="x_set")], "other")
    path = str(tmp_path / "rules")
    q.save_rules(spark, rules, other, "people", path)
    stored = spark.read.parquet(path)
    assert len(q.load_rules(stored, "people")) == 3 and len(q.load_rules(stored, "other")) == 1


def test_list_values_that_cannot_match_a_numeric_column_are_ignored(people):
    rule = q.Rule("is_in_list", {"column": "age", "allowed": ["30", "abc", 200]}, name="ages")
    out = issues(q.annotate(people, [rule], as_of=NOW))
    assert out[1] is None and out[4] is None and out[2] == ["ages"]


def test_unique_sees_a_file_that_lands_in_the_same_session(spark, tmp_path):
    rule = q.Rule(function="is_unique", arguments={"columns": ["k"]})
    path = str(tmp_path / "t")
    flagged = lambda: q.annotate(spark.read.parquet(path), [rule], as_of=NOW).where("_errors is not null").count()
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(path)
    assert flagged() == 0
    spark.createDataFrame([(2,)], "k int").write.mode("append").parquet(path)
    assert flagged() == 2


def test_fractional_limits_on_whole_numbers(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,)], "n int")
    passing = lambda function, **a: [
        r.n for r in q.annotate(df, [q.Rule(function=function, arguments={"column": "n", **a})], as_of=NOW).where("_errors is null").orderBy("n").collect()
    ]
    assert passing("is_in_range", min_limit=0.5, max_limit=2.5) == [1, 2]
    assert passing("is_in_list", allowed=[1.5, 2]) == [2]
    assert passing("is_not_less_than", limit=1.5) == [2, 3]


def test_issue_resolution_and_rates(spark):
    rows = [(1, 1, None), (1, 2, 5), (2, 1, None), (2, 1, None), (3, 1, 5), (3, 2, None), (4, 1, 5)]
    df = spark.createDataFrame(rows, "line int, version int, amount int")
    found = q.annotate(df, [q.Rule(function="is_not_null", arguments={"column": "amount"}, name="amount_set")], as_of=NOW)
    # line 1 was repaired; line 2 (loaded twice) and line 3 are open
    assert [tuple(r) for r in q.issue_resolution(found, ["line"], "version").collect()] == [("amount_set", "error", 3, 1, 2)]
    rates = q.rates_by_group(found, version=F.col("version")).orderBy("version").collect()
    assert [(r.version, r.rows, r.error_rows, r.warning_rows, str(r.error_pct)) for r in rates] == [(1, 5, 3, 0, "60.00"), (2, 2, 1, 0, "50.00")]
