"""Tables brought up to date: workflow states, published totals, withdrawn loads, erased people. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablewright.operators import privacy, revisions

LOG = "log_id long, workflow string, market string, run_id string, event_type string, table_name string, status string, event_time_text string"


def log_rows(rng):
    """Runs of two workflows, some overlapping the next start, one without an end, with repeats and unreadable times."""
    rows, start = [], dt.datetime(2026, 1, 1)
    for run in range(30):
        flow, market = rng.choice(["a", "b"]), rng.choice(["DE", None])
        begin = start + dt.timedelta(minutes=10 * rng.randrange(40))
        events = [("workflow_start", None, "R", 0)]
        events += [("table_load", rng.choice(["T", "t", "u"]), rng.choice("RSE"), rng.randrange(60)) for _ in range(4)]
        events += [("workflow_end", None, rng.choice("SE"), rng.randrange(1, 90))] if run % 6 else []
        for event, name, status, minutes in events:
            text = (begin + dt.timedelta(minutes=minutes)).strftime("%b %d %Y %I:%M:%S:000%p") if rng.random() > 0.03 else "n/a"
            rows.append((len(rows), flow, market, f"run{run}", event, name, status, text))
    return rows + rng.sample(rows, 10)


def states_by_hand(rows, parse):
    log = {r[0]: (*r, (parse(r[7]), r[0])) for r in rows if r[7] != "n/a"}.values()
    starts, found = [r for r in log if r[4] == "workflow_start"], {}
    for s in starts:
        later = [o[8] for o in starts if o[1:3] == s[1:3] and o[8] > s[8]]
        own = sorted((r for r in log if r[3] == s[3] and (not later or r[8] < min(later))), key=lambda r: r[8])
        ends = [r for r in own if r[4] == "workflow_end"]
        loads = {r[5].lower(): r[6] for r in own if r[4] == "table_load"}
        found[s[0]] = (s[3], min(later)[0] if later else None, ends[-1][6] if ends else "R", ends[-1][8][0] if ends else None,
                       list(loads.values()).count("R"), list(loads.values()).count("E"))
    return found


def test_total_revisions_follow_corrections(spark, tmp_path):
    rng = random.Random(5)
    months = [dt.date(2026, m, 1) for m in (1, 2, 3, 5)]
    rows = [(m, rng.choice([*range(12), None]), n, rng.choice(["x", "y", None]), rng.choice([None, 0, 5, 7]), rng.random() < 0.8)
            for n, m in enumerate(months * 12)]
    rows += [(None, 1, 999, "x", 100, True)]  # never landed
    versions = list(range(len(rows)))
    rng.shuffle(versions)  # a correction may land before what it corrects
    rows = [(m, k, versions[n] if n < 999 else 999, g, a, c) for m, k, n, g, a, c in rows]
    lines = spark.createDataFrame(rows, "month date, k int, version int, g string, amount int, counted boolean").withColumn("amount", F.col("amount").cast("decimal(18,2)"))

    expected, before = set(), {}
    for month in months:
        current = {}
        for m, k, v, g, a, c in rows:
            if m and m <= month and (k not in current or v > current[k][0]):
                current[k] = (v, g, a, c)
        after = {}
        for _, g, a, c in current.values():
            if c:
                n, total = after.get(g, (0, None))
                after[g] = (n + 1, total if a is None else (total or 0) + a)
        for g in {*before, *after}:
            old, new = before.get(g, (0, None)), after.get(g, (0, None))
            if old != new:
                expected.add((month, g, *new, *old))
        before = after

    def run(parts, root):
        for part in parts:
            totals = revisions.add_runs(lines.filter(F.col("month").isin(part)), "month", ["k"], "version", ["g"], "amount", F.col("counted"), root)
        return sorted(map(tuple, revisions.revisions(totals, "month").collect()), key=str)

    at_once, one_by_one = run([months], str(tmp_path / "a")), run([*([m] for m in months), [months[3]], [months[1]]], str(tmp_path / "b"))
    assert set(at_once) == expected and len(at_once) == len(expected)
    assert one_by_one == at_once  # running months again adds no revision


def test_erasing_keeps_every_row_and_finds_nothing_twice(spark, tmp_path):
    rows = [(1, "Ann", "", 5), (1, "Ann", "", 5), (2, "Bo", "x", 6), (None, "No", "y", 7), (3, None, None, 8)]
    people = spark.createDataFrame([(1,), (3,), (9,)], "id int")
    table = spark.createDataFrame(rows, "id int, name string, city string, n int")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert privacy.erase(table, people, "id", ["name", "city"], first) == {"": 3, "name": 2, "city": 2}
    kept = sorted(map(tuple, spark.read.parquet(first).collect()), key=str)
    assert kept == sorted([(1, None, None, 5)] * 2 + [(2, "Bo", "x", 6), (None, "No", "y", 7), (3, None, None, 8)], key=str)
    assert privacy.erase(spark.read.parquet(first), people, "id", ["name", "city"], second) == {"": 3, "name": 0, "city": 0}
    assert privacy.erase(table.limit(0), people, "id", ["name"], str(tmp_path / "empty")) == {"": 0, "name": 0}
