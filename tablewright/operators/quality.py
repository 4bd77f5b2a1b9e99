"""Declarative data-quality rules: validation, annotation, split and reports.

A rule names a check function, its arguments, a criticality (``error`` or
``warn``), an optional SQL filter that scopes it, and free user metadata.
Row rules become one boolean ``Column`` each, so checking a table is a single
projection with no shuffle. Only ``is_unique`` needs the whole table: it is
computed as a partial aggregate of the key columns joined back, which keeps
a heavily repeated key from landing in one task.

Checking keeps every row and adds ``_errors`` and ``_warnings``: arrays of
issue structs in rule-name order, NULL when the row has none.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import utc_instant

LEVELS = ("error", "warn")

ISSUE_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("message", T.StringType()),
        T.StructField("filter", T.StringType()),
        T.StructField("user_metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)
ISSUES_TYPE = T.ArrayType(ISSUE_TYPE)

RULE_TABLE_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("criticality", T.StringType()),
        T.StructField(
            "check",
            T.StructType(
                [
                    T.StructField("function", T.StringType()),
                    T.StructField("arguments", T.MapType(T.StringType(), T.StringType())),
                    T.StructField("for_each_column", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField("filter", T.StringType()),
        T.StructField("run_config_name", T.StringType()),
        T.StructField("user_metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)


class RuleError(ValueError):
    """Raised before any job runs when a rule set cannot be applied."""


@dataclass(frozen=True)
class Rule:
    """One check of one column (or column list) at one criticality."""

    function: str
    arguments: dict = field(default_factory=dict)
    criticality: str = "error"
    name: str | None = None
    filter: str | None = None
    user_metadata: dict = field(default_factory=dict)
    rule_set: str = "default"
    # Arguments whose stored text was not JSON and was taken literally.
    literal_arguments: tuple = ()
    # A caller-supplied check: f(column, **kwargs) -> Column true when the row is bad.
    check_func: Callable[..., Column] | None = None

    @property
    def column(self) -> str | None:
        c = self.arguments.get("column")
        return c if isinstance(c, str) else None

    @property
    def columns(self) -> list[str] | None:
        if self.function == "is_unique":
            cols = self.arguments.get("columns")
            return list(cols) if isinstance(cols, (list, tuple)) else None
        if self.column is not None:
            return [self.column]
        return None

    @property
    def rule_name(self) -> str:
        if self.name:
            return self.name
        cols = self.columns or []
        return f"{'_'.join(cols)}_{self.function}" if cols else self.function


def for_each_column(columns: Iterable[str], function: str, **kwargs) -> list[Rule]:
    """One rule per column, each named ``<column>_<function>`` unless named."""
    args = dict(kwargs.pop("arguments", {}) or {})
    return [
        Rule(function=function, arguments={**args, "column": c}, **kwargs)
        for c in columns
    ]


def _decode(value):
    """Stored arguments are JSON text; text that is not JSON is taken literally."""
    if value is None:
        return None, False
    try:
        return json.loads(value), False
    except (TypeError, ValueError):
        return value, True


def rules_from_dicts(
    checks: Sequence[dict], rule_set: str = "default", json_arguments: bool = False
) -> list[Rule]:
    """Rules from metadata dicts (as held in YAML, JSON or a rule table).

    Each dict has ``criticality``, ``check: {function, arguments,
    for_each_column}`` and optional ``name``, ``filter``, ``user_metadata``.
    With ``json_arguments`` (rule tables store arguments as JSON text),
    argument text is decoded as JSON, and text that is not JSON is taken
    literally and reported by validation.
    """
    out: list[Rule] = []
    for d in checks:
        check = d.get("check") or {}
        raw_args = check.get("arguments") or {}
        args, literal = {}, []
        for k, v in raw_args.items():
            if json_arguments and isinstance(v, str):
                dv, lit_ = _decode(v)
                args[k] = dv
                if lit_:
                    literal.append(k)
            else:
                args[k] = v
        base = dict(
            function=check.get("function"),
            criticality=d.get("criticality") or "error",
            name=d.get("name"),
            filter=d.get("filter"),
            user_metadata=dict(d.get("user_metadata") or {}),
            rule_set=d.get("run_config_name") or rule_set,
            literal_arguments=tuple(literal),
        )
        each = check.get("for_each_column")
        if each:
            for c in each:
                out.append(Rule(arguments={**args, "column": c}, **base))
        else:
            out.append(Rule(arguments=args, **base))
    return out


def load_rules(rule_table: DataFrame, rule_set: str) -> list[Rule]:
    """Read one named rule set from a rule table (a small configuration table)."""
    rows = (
        rule_table.filter(F.col("run_config_name") == rule_set)
        .select("name", "criticality", "check", "filter", "run_config_name", "user_metadata")
        .collect()
    )
    dicts = []
    for r in rows:
        chk = r["check"]
        dicts.append(
            dict(
                name=r["name"],
                criticality=r["criticality"],
                check=dict(
                    function=chk["function"],
                    arguments=dict(chk["arguments"] or {}),
                    for_each_column=list(chk["for_each_column"] or []) or None,
                ),
                filter=r["filter"],
                run_config_name=r["run_config_name"],
                user_metadata=dict(r["user_metadata"] or {}),
            )
        )
    return rules_from_dicts(dicts, rule_set, json_arguments=True)


def rules_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Rules as rows of a rule table, arguments as JSON text; ``load_rules`` reads them back."""
    schema = (
        "name string, criticality string, "
        "check struct<function: string, arguments: map<string, string>, for_each_column: array<string>>, "
        "filter string, run_config_name string, user_metadata map<string, string>"
    )
    rows = [
        (r.name, r.criticality, (r.function, {k: json.dumps(v) for k, v in r.arguments.items()}, None),
         r.filter, r.rule_set, dict(r.user_metadata) or None)
        for r in rules
    ]
    return spark.createDataFrame(rows, schema)


def rules_from_yaml(text: str, rule_set: str = "default") -> list[Rule]:
    """Rules from YAML text holding a list of rule mappings (as ``rules_from_dicts``)."""
    import yaml

    checks = yaml.safe_load(text) or []
    if not isinstance(checks, list):
        raise RuleError("YAML rules must be a list of mappings")
    return rules_from_dicts(checks, rule_set)


def save_rules(spark, rules: Sequence[Rule], rule_table: DataFrame | None, rule_set: str, out_path: str) -> None:
    """Write a rule table in which ``rule_set`` holds exactly ``rules``.

    Other rule sets are kept as they are; the result goes to a new location,
    so the table being read is never overwritten.
    """
    new = rules_to_table(spark, rules, rule_set)
    if rule_table is not None:
        kept = rule_table.filter(~F.coalesce(F.col("run_config_name") == rule_set, F.lit(False)))
        new = kept.select(*new.columns).unionByName(new)
    new.write.mode("errorifexists").parquet(out_path)


def rules_to_table(spark, rules: Sequence[Rule], rule_set: str) -> DataFrame:
    """Store rules as rows of the rule-table schema; arguments become JSON text."""
    rows = []
    for r in rules:
        args = {k: json.dumps(v) for k, v in r.arguments.items()}
        rows.append(
            (
                r.name,
                r.criticality,
                (r.function, args, None),
                r.filter,
                rule_set,
                dict(r.user_metadata),
            )
        )
    return spark.createDataFrame(rows, RULE_TABLE_TYPE)


# ---------------------------------------------------------------- validation

KNOWN_FUNCTIONS = (
    "is_not_null",
    "is_not_null_and_not_empty",
    "is_in_list",
    "is_in_range",
    "is_not_less_than",
    "greater_than",
    "regex_match",
    "sql_expression",
    "is_not_in_future",
    "is_unique",
)


def _resolve(schema: T.StructType, name: str) -> str | None:
    """The schema's spelling of ``name``, matched ignoring case like Spark does."""
    low = name.lower()
    for f in schema.fields:
        if f.name.lower() == low:
            return f.name
    return None


def rule_problems(rules: Sequence[Rule], schema: T.StructType) -> list[tuple[str, str]]:
    """(rule name, problem) for every rule that cannot run against ``schema``."""
    problems: list[tuple[str, str]] = []
    for r in rules:
        name = r.rule_name
        if r.criticality not in LEVELS:
            problems.append((name, "unknown_level"))
        if r.check_func is None and r.function not in KNOWN_FUNCTIONS:
            problems.append((name, "unknown_function"))
        cols = r.columns or []
        if any(_resolve(schema, c) is None for c in cols):
            problems.append((name, "unknown_column"))
        if r.literal_arguments:
            problems.append((name, "argument_not_json"))
    return problems


def validate_rules(rules: Sequence[Rule], schema: T.StructType) -> None:
    """Raise before any job starts if a rule cannot run."""
    problems = rule_problems(rules, schema)
    if problems:
        text = ", ".join(f"{n}: {p}" for n, p in problems)
        raise RuleError(f"invalid rules: {text}")


# ---------------------------------------------------------------- checks


def _limit(value, dtype: T.DataType) -> Column:
    """A limit literal cast to suit the checked column's type.

    A fractional limit on a column of whole numbers keeps its fraction.
    """
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(str(value)).cast(dtype)
    if isinstance(dtype, T.IntegralType) and value is not None:
        number = Decimal(str(value))
        if number != number.to_integral_value():
            return F.lit(number)
    return F.lit(value).cast(dtype)


def _fits(value, dtype: T.DataType) -> bool:
    """Whether a listed value can equal some value of a numeric column at all."""
    if isinstance(dtype, T.NumericType) and not isinstance(value, (int, float)):
        try:
            float(str(value))
        except ValueError:
            return False
    return True


def _as_list(value) -> list:
    if isinstance(value, str):
        return [v for v in value.split(",")]
    return list(value or [])


def _row_condition(rule: Rule, schema: T.StructType, as_of: Column) -> tuple[Column, str]:
    """(bad, message): ``bad`` is true when the row breaks the rule; NULL counts as pass."""
    fn, a = rule.function, rule.arguments
    colname = _resolve(schema, rule.column) if rule.column else None
    c = F.col(f"`{colname}`") if colname else None
    dtype = schema[colname].dataType if colname else None

    if rule.check_func is not None:
        kwargs = {k: v for k, v in a.items() if k != "column"}
        bad = rule.check_func(c, **kwargs) if c is not None else rule.check_func(**kwargs)
        return bad, f"custom check {rule.rule_name} failed"
    if fn == "is_not_null":
        return c.isNull(), f"Column '{colname}' value is null"
    if fn == "is_not_null_and_not_empty":
        text = c.cast("string")
        if str(a.get("trim_strings", False)).lower() == "true":
            text = F.trim(text)
        return c.isNull() | (text == ""), f"Column '{colname}' value is null or empty"
    if fn == "is_in_list":
        allowed = [v for v in _as_list(a.get("allowed")) if _fits(v, dtype)]
        return ~c.isin(*[_limit(v, dtype) for v in allowed]), (
            f"Value of '{colname}' is not in the allowed list"
        )
    if fn == "is_in_range":
        lo, hi = a.get("min_limit", a.get("min")), a.get("max_limit", a.get("max"))
        return (c < _limit(lo, dtype)) | (c > _limit(hi, dtype)), (
            f"Value of '{colname}' is outside [{lo}, {hi}]"
        )
    if fn == "is_not_less_than":
        lim = a.get("limit")
        return c < _limit(lim, dtype), f"Value of '{colname}' is less than {lim}"
    if fn == "greater_than":
        lim = a.get("value", a.get("limit"))
        return c <= _limit(lim, dtype), f"Value of '{colname}' is not greater than {lim}"
    if fn == "regex_match":
        return ~c.cast("string").rlike(a["regex"]), f"Value of '{colname}' does not match"
    if fn == "sql_expression":
        msg = a.get("msg") or f"Expression '{a['expression']}' is false"
        return ~F.coalesce(F.expr(a["expression"]), F.lit(True)), msg
    if fn == "is_not_in_future":
        if isinstance(dtype, T.DateType):
            return c > F.to_date(as_of), f"Value of '{colname}' is in the future"
        return c > as_of, f"Value of '{colname}' is in the future"
    raise RuleError(f"unknown function {fn!r} in rule {rule.rule_name}")


def _meta_map(meta: dict) -> Column:
    if not meta:
        return F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    parts = []
    for k in sorted(meta):
        parts += [F.lit(k), F.lit(meta[k])]
    return F.create_map(*parts)


def _issue(rule: Rule, message: str) -> Column:
    cols = rule.columns if rule.function != "sql_expression" else None
    return F.struct(
        F.lit(rule.rule_name).alias("name"),
        F.lit(rule.function).alias("function"),
        (F.array(*[F.lit(c) for c in cols]) if cols else F.lit(None).cast("array<string>")).alias(
            "columns"
        ),
        F.lit(message).alias("message"),
        F.lit(rule.filter).cast("string").alias("filter"),
        _meta_map(rule.user_metadata).alias("user_metadata"),
    )


def _scope(rule: Rule) -> Column:
    """Where the rule applies: its filter is true (false or NULL means skip)."""
    return F.coalesce(F.expr(rule.filter), F.lit(False)) if rule.filter else F.lit(True)


def _attach_unique_flags(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict]:
    """Add one boolean column per ``is_unique`` rule: the row's key repeats.

    Keys holding a NULL part are skipped; only rows inside the filter count.
    The key counts are a partial aggregate, so a key repeated a billion
    times still costs one row per task before the shuffle. Only repeating
    keys are joined back. Nothing is counted or cached beforehand: the check is
    part of the query, and Spark broadcasts the keys if their size allows it.
    """
    flags = {}
    for i, r in enumerate(rules):
        if r.function != "is_unique":
            continue
        keys = [_resolve(df.schema, c) for c in r.columns]
        flag = f"__dup{i}"
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(f"`{k}`").isNotNull()
        in_scope = complete & _scope(r)
        repeated = (
            df.filter(in_scope)
            .groupBy(*[F.col(f"`{k}`") for k in keys])
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1)
            .select(*[F.col(f"`{k}`").alias(f"__k{j}") for j, k in enumerate(keys)], F.lit(True).alias(flag))
        )
        cond = None
        for j, k in enumerate(keys):
            e = df[k] == repeated[f"__k{j}"]
            cond = e if cond is None else cond & e
        cols = [df[c] for c in df.columns] + [repeated[flag]]
        df = df.join(repeated, cond, "left").select(*cols)
        flags[i] = flag
    return df, flags


def annotate(
    df: DataFrame,
    rules: Sequence[Rule],
    as_of: Column | str | _dt.datetime | None = None,
    validate: bool = True,
) -> DataFrame:
    """Keep every row and add ``_errors`` and ``_warnings`` (NULL when clean)."""
    if validate:
        validate_rules(rules, df.schema)
    now = utc_instant(as_of) if isinstance(as_of, (str, _dt.datetime)) else (
        as_of if as_of is not None else F.current_timestamp()
    )
    original = df.columns
    ordered = sorted(enumerate(rules), key=lambda t: (t[1].rule_name, t[0]))
    work, flags = _attach_unique_flags(df, list(rules))
    by_level: dict[str, list[Column]] = {lvl: [] for lvl in LEVELS}
    for i, r in ordered:
        if r.function == "is_unique":
            bad = F.coalesce(F.col(flags[i]), F.lit(False))
            msg = f"Key {r.columns} is not unique"
        else:
            bad, msg = _row_condition(r, df.schema, now)
            bad = F.coalesce(bad, F.lit(False))
        hit = _scope(r) & bad if r.filter else bad
        by_level[r.criticality].append((hit, _issue(r, msg)))
    out = [_issue_array(by_level["error"]).alias("_errors"), _issue_array(by_level["warn"]).alias("_warnings")]
    return work.select(*[F.col(f"`{c}`") for c in original], *out)


def _issue_array(items: list[tuple[Column, Column]]) -> Column:
    """Issues of the rules a row breaks, in rule order; NULL when it breaks none.

    Built from ``concat`` of one- or zero-element arrays rather than a
    filter over an array, so the projection stays inside whole-stage codegen;
    the shared hit conditions are evaluated once by subexpression elimination.
    """
    if not items:
        return F.lit(None).cast(ISSUES_TYPE)
    empty = F.array().cast(ISSUES_TYPE)
    any_hit = None
    parts = []
    for hit, issue in items:
        any_hit = hit if any_hit is None else any_hit | hit
        parts.append(F.when(hit, F.array(issue)).otherwise(empty))
    return F.when(any_hit, F.concat(*parts)).cast(ISSUES_TYPE)


def error_count() -> Column:
    return F.coalesce(F.size("_errors"), F.lit(0)).cast("int")


def warning_count() -> Column:
    return F.coalesce(F.size("_warnings"), F.lit(0)).cast("int")


def split(
    annotated: DataFrame, quarantine_warnings: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine). Valid rows have no errors and lose the issue columns.

    With ``quarantine_warnings`` a warning-only row is in both outputs, so a
    dashboard reading only the quarantine still sees warnings.
    """
    has_err = F.col("_errors").isNotNull()
    has_warn = F.col("_warnings").isNotNull()
    valid = annotated.filter(~has_err).drop("_errors", "_warnings")
    q = annotated.filter(has_err | has_warn) if quarantine_warnings else annotated.filter(has_err)
    return valid, q


def write_split(
    annotated: DataFrame,
    valid_path: str,
    quarantine_path: str,
    quarantine_warnings: bool = True,
    fmt: str = "parquet",
) -> dict:
    """Write the valid and quarantine tables; return their row counts.

    The annotated rows are persisted so the (possibly shuffling) checks run
    once for both sinks; counts come from ``observe`` on the writes, not from
    extra jobs.
    """
    cached = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, q = split(cached, quarantine_warnings)
        ov, oq = Observation("valid"), Observation("quarantine")
        valid.observe(ov, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(
            "errorifexists"
        ).save(valid_path)
        q.observe(oq, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(
            "errorifexists"
        ).save(quarantine_path)
        return {"valid": ov.get["rows"], "quarantine": oq.get["rows"]}
    finally:
        cached.unpersist()


def sides(valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Both outputs of a split stacked, with ``side`` and per-row issue counts."""
    cols = valid.columns
    return valid.select(
        *cols,
        F.lit("valid").alias("side"),
        F.lit(0).alias("error_count"),
        F.lit(0).alias("warning_count"),
    ).unionByName(
        quarantine.select(
            *cols,
            F.lit("quarantine").alias("side"),
            error_count().alias("error_count"),
            warning_count().alias("warning_count"),
        )
    )


# ---------------------------------------------------------------- reports


def flag_column() -> Column:
    """A row's single worst flag: 'error', 'warning', or NULL when clean."""
    return (
        F.when(F.col("_errors").isNotNull(), F.lit("error"))
        .when(F.col("_warnings").isNotNull(), F.lit("warning"))
    )


def quality_summary(annotated: DataFrame) -> DataFrame:
    return annotated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_errors").isNotNull()).alias("error_rows"),
        F.count_if(F.col("_warnings").isNotNull()).alias("warning_rows"),
    )


def flag_counts(annotated: DataFrame) -> DataFrame:
    flag = flag_column()
    return annotated.agg(
        F.count_if(flag == "error").alias("error_rows"),
        F.count_if(flag == "warning").alias("warning_rows"),
        F.count_if(flag.isNull()).alias("clean_rows"),
    )


def quality_trend(annotated: DataFrame, date_col: Column) -> DataFrame:
    return (
        annotated.select(date_col.alias("load_date"), flag_column().alias("flag"))
        .groupBy("load_date", "flag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _issues_long(annotated: DataFrame) -> DataFrame:
    """One row per issue: level plus the issue struct's fields."""
    errs = annotated.select(F.lit("error").alias("level"), F.explode("_errors").alias("i"))
    warns = annotated.select(F.lit("warn").alias("level"), F.explode("_warnings").alias("i"))
    return errs.unionByName(warns)


def violations_by_rule(annotated: DataFrame) -> DataFrame:
    """Issues per (column, rule, level); an issue counts once per listed column."""
    issues = _issues_long(annotated)
    return (
        issues.select(
            F.explode_outer("i.columns").alias("column_name"),
            F.col("i.name").alias("rule_name"),
            "level",
        )
        .groupBy("column_name", "rule_name", "level")
        .agg(F.count(F.lit(1)).alias("issues"))
    )


def violation_rate(annotated: DataFrame) -> DataFrame:
    """Share of all rows breaking each rule, in percent, as decimal(5,2).

    The total row count is a scalar subquery, evaluated once and inlined.
    """
    per_row = annotated.select(
        F.array_distinct(
            F.concat(
                F.transform(F.coalesce("_errors", F.array().cast(ISSUES_TYPE)),
                            lambda i: F.struct(i["name"].alias("n"), F.lit("error").alias("l"))),
                F.transform(F.coalesce("_warnings", F.array().cast(ISSUES_TYPE)),
                            lambda i: F.struct(i["name"].alias("n"), F.lit("warn").alias("l"))),
            )
        ).alias("hits")
    )
    total = per_row.agg(F.count(F.lit(1))).scalar()
    counts = (
        per_row.select(F.explode("hits").alias("h"))
        .groupBy(F.col("h.n").alias("rule_name"), F.col("h.l").alias("level"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    return counts.select(
        "rule_name",
        "level",
        "violations",
        F.round(
            F.col("violations").cast("decimal(38,6)") * 100 / total.cast("decimal(38,6)"), 2
        ).cast("decimal(5,2)").alias("rate_pct"),
    )


def rule_summary_table(
    df: DataFrame,
    rules: Sequence[Rule],
    as_of=None,
) -> DataFrame:
    """Per rule: rows passing and failing it, in one aggregate over the table."""
    annotated_cols = []
    now = utc_instant(as_of) if isinstance(as_of, (str, _dt.datetime)) else (
        as_of if as_of is not None else F.current_timestamp()
    )
    work, flags = _attach_unique_flags(df, rules)
    for i, r in enumerate(rules):
        if r.function == "is_unique":
            bad = F.coalesce(F.col(flags[i]), F.lit(False))
        else:
            bad = F.coalesce(_row_condition(r, df.schema, now)[0], F.lit(False))
        if r.filter:
            bad = _scope(r) & bad
        annotated_cols.append(F.count_if(bad).alias(f"f{i}"))
    agg = work.agg(F.count(F.lit(1)).alias("total"), *annotated_cols)
    stack = F.array(
        *[
            F.struct(
                F.lit(r.column or r.rule_name).alias("column_name"),
                F.lit(r.function).alias("function"),
                (F.col("total") - F.col(f"f{i}")).alias("passed"),
                F.col(f"f{i}").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return agg.select(F.inline(stack))


def rates_by_group(annotated: DataFrame, **groups: Column) -> DataFrame:
    """Rows, rows with errors and rows with warnings per group, and both shares in percent (half up)."""
    counts = annotated.groupBy(*[c.alias(name) for name, c in groups.items()]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_errors").alias("error_rows"),
        F.count("_warnings").alias("warning_rows"),
    )
    share = lambda n: F.round(F.col(n).cast("decimal(18,0)") * 100 / F.col("rows").cast("decimal(18,0)"), 2).cast("decimal(5,2)")
    return counts.withColumns({"error_pct": share("error_rows"), "warning_pct": share("warning_rows")})


def issue_resolution(annotated: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per broken rule and level: keys that ever broke it, and whether their current version still does.

    The current version of a key has the greatest ``version``. Each row is
    cut down to its key, version and broken rules before the shuffle.
    """
    names = lambda column, level: F.transform(
        F.coalesce(F.col(column), F.array().cast(ISSUES_TYPE)),
        lambda issue: F.struct(issue["name"].alias("rule_name"), F.lit(level).alias("level")),
    )
    broken = F.concat(names("_errors", "error"), names("_warnings", "warn"))
    latest = annotated.groupBy(*keys).agg(F.max(version).alias("__latest"))
    last_broken = (
        annotated.select(*keys, version, F.explode(broken).alias("__rule"))
        .groupBy(*keys, "__rule")
        .agg(F.max(version).alias("__last"))
    )
    same = None
    left, right = last_broken.alias("l"), latest.alias("r")
    for k in keys:
        match = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        same = match if same is None else same & match
    still = F.col("__last") == F.col("__latest")
    return (
        left.join(right, same)
        .groupBy(F.col("__rule.rule_name").alias("rule_name"), F.col("__rule.level").alias("level"))
        .agg(
            F.count(F.lit(1)).alias("broken_lines"),
            F.count_if(~still).alias("repaired_lines"),
            F.count_if(still).alias("open_lines"),
        )
    )
