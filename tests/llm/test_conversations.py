"""Conversation repair against a search over all edits. All turns are made up."""

import hashlib
import heapq
import random
import re

from tablewright.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, audit string"
SPACE = "[\x20\x09-\x0d]"


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def cheapest(rows):
    """(cost, edits, repaired) by uniform-cost search over all sequences of edits; rows are (turn, role, text)."""
    seen, turns = set(), []
    for _, role, text in rows:
        bare = re.sub(f"{SPACE}+$", "", text)
        turns.append((role, text, not bare or (role, text) in seen, bare[-1:] not in (".", "!", "?")))
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, at, kept = heapq.heappop(heap)
        initials = "".join(r[:1] or "-" for r, _ in kept)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, kept
        state = (at, initials[-1:] if len(initials) != 1 else initials + "1")
        if state in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, edits + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, bad, cut = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, kept))
            if not bad:
                heapq.heappush(heap, (cost + 5 * cut, edits + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + 5 * cut, edits + "R", at + 1, (*kept, (new, text))))


def random_rows(rng, count):
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "cut", "", " \t", "Why? ", None, "é."]
    turns = [None, *range(8)]
    return [(rng.choice(turns), rng.choice(roles[: rng.choice([3, 6])]), rng.choice(texts) if rng.random() < 0.5 else f"t{rng.random()}.") for _ in range(count)]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    chats = {k: random_rows(rng, k % 11 + 1) for k in range(300)}
    chats[None] = random_rows(rng, 5)
    rows = [(k, *r, "clash") for k, chat in chats.items() for r in chat]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, ROWS)
    found = {r.conv_id: r for r in conversations.repair_reports(frame).collect()}
    assert found.keys() == chats.keys()
    for key, chat in chats.items():
        chat = ordered([(t, " " if r is None else r, " " if x is None else x) for t, r, x in chat])
        cost, edits, kept = cheapest(chat)
        report = found[key]
        assert (report.cost, report.audit) == (cost, edits), chat
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        numbers = {t for t, _, _ in chat if t is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.blank == sum(not re.sub(SPACE, "", x) for _, _, x in chat)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))


def test_edits_rebuild_the_conversation(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi.", ""), (1, 1, "user", "Hi.", ""), (1, 3, "user", "Well?", ""), (1, 4, "tool", "42.", "")]
    found = conversations.repair(spark.createDataFrame(rows, ROWS)).orderBy("step").collect()
    assert [(r.edit, r.fault, r.role, r.text) for r in found] == [
        ("K", None, "system", "Be kind."),
        ("D", None, None, None),
        ("D", "duplicate", None, None),
        ("K", None, "user", "Well?"),
        ("R", None, "assistant", "42."),
    ]


def test_long_and_empty_conversations(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.", "") for k in range(20_001)]
    (found,) = conversations.repair_reports(spark.createDataFrame(rows, ROWS)).collect()
    assert (found.cost, found.audit, found.illegal) == (2, "K" * 20_000 + "D", 0)
    assert conversations.repair_reports(spark.createDataFrame([], ROWS)).count() == 0
    assert conversations.repair(spark.createDataFrame([], ROWS)).count() == 0
