"""Search for words against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tablewright.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(counts, item, top=10):
    total, held = sum(c.total() for c in counts.values()), sum(bool(c) for c in counts.values())
    holders = {term: sum(term in c for c in counts.values()) for term in terms(item)}
    sizes, scores = {k: c.total() for k, c in counts.items()}, []
    for key, own in counts.items():
        score = 0
        for term in terms(item):
            if tf := own[term]:
                weight = math.floor(1000 * math.log((2 * held + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 8 * (25 + 75 * sizes[key] * held // total)))
        if score:
            scores.append((-score, key))
    return [(rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]


@pytest.mark.parametrize("block", [lexical_search.BLOCK_DOCUMENTS, 7])  # with 7, shards have many blocks
def test_search_equals_scoring_every_document(spark, block):
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 900}"
    text = lambda n: " ".join(rng.choice(["{}", "{},", "É{}", "({})"]).format(word()) for _ in range(n))
    documents = {k: text(rng.choice([3, 30, 200])) for k in range(600)}
    documents |= {600 + k: documents[5] for k in range(25)}
    documents |= {700: None, 701: "", 702: "?! --", 703: text(40_000), 704: "W1 w1 W1"}
    items = {k: text(25) for k in range(20)} | {20: documents[5], 21: None, 22: "...", 23: "nowhere", 24: "w1 w1 w2"}
    frame = spark.createDataFrame([(k, t, "clash") for k, t in documents.items()], "doc_id long, text string, term string").repartition(3)
    asked = spark.createDataFrame([(k, t, 0) for k, t in [*items.items(), (3, items[3])]], "item_id long, text string, shard int")
    index = lexical_search.build_index(frame, block_documents=block)
    counts = {k: Counter(terms(t)) for k, t in documents.items()}
    for block_terms in (10**6, 100):
        found = {}
        for r in lexical_search.search(index, asked, block_terms=block_terms).orderBy("item_id", "rank").collect():
            found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
        assert found == {k: best for k, t in items.items() if (best := ranked(counts, t))}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a word"), (None, 2, "word")], "doc_id long, item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(nothing), some).count() == 0
    index = lexical_search.build_index(some)
    assert lexical_search.search(index, nothing).count() == 0
    assert [r.doc_id for r in lexical_search.search(index, some.where("item_id = 2")).orderBy("rank").collect()] == [None, 1]
