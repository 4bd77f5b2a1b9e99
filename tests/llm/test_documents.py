"""Operators on documents, against brute force and on odd rows. All texts are made up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import decontamination, jobs, language, near_duplicates, packing, personal_data, simhash, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, item_id string, score string"


def make_documents(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "s", len(t or ""), "clash", "clash") for k, t in enumerate(texts)], DOCUMENTS)


def sentence(rng, count):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, n) for n in (3, 10, 40, 200, 5000)]
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base[3].split()) for _ in range(12)]
    return [*base, *near, base[2], base[2], None, "", " \t\n", "!!! 123", "é", base[1].upper()]


def shingle_set(text, n):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + n]) for k in range(max(len(found) - n + 1, 1))} if found else set()


@pytest.mark.parametrize("chunk", [near_duplicates.CHUNK, 4])  # with 4, families are cut into several parts
def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    sets = [shingle_set(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(make_documents(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert [r.n_shingles for r in found] == list(map(len, sets))
    assert [r.kept for r in found] == [g == k for k, g in enumerate(group)]


def test_dropping_copies_with_repeated_and_missing_ids(spark):
    rng = random.Random(9)
    one, two, three, four = (sentence(rng, 40) for _ in range(4))
    rows = [(7, one), (3, one), (3, one), (3, two), (None, three), (None, three), (None, four), (5, four), (None, None), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = [(3, one), (3, two), (None, three), (5, four), (None, None), (6, None), (6, None)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))


def test_signature_bins_agree_as_often_as_sets():
    a, b = np.arange(1000), np.arange(100, 1100)  # 900 of 1,100 shared
    hashed = [np.sort(near_duplicates.mix(x.astype(np.uint64)) >> np.uint64(12)) for x in (a, b)]
    left, right = (near_duplicates.signatures(np.zeros(len(x), dtype=np.int64), x, 1)[0] for x in hashed)
    assert abs((left == right).mean() - 900 / 1100) < 0.12


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (16, 30, 60)]
    swapped = [" ".join("other" if k % 6 == 2 else w for k, w in enumerate(x.split())) for x in items]
    noise = [sentence(rng, 300) for _ in range(8)]
    docs = [noise[0], *[f"{n} {s} {n}" for n, s in zip(noise, swapped)], items[0], None, "", noise[5]]
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate([*items, None, "too short"])], "item_id long, text string, doc_id int")
    for block_words in (10**6, 20):  # in one block and in several
        found = decontamination.find_overlaps(make_documents(spark, docs), benchmark, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 0)}
    assert {r.doc_id: r.start_word for r in found}[1] == 300
    kept = decontamination.drop_contaminated(make_documents(spark, docs), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 6, 7] and kept.columns == make_documents(spark, docs).columns


def test_short_benchmark_items_are_found_whole(spark):
    docs = ["so who wrote the first long novel ever", "who wrote the first short novel ever", "yes and yes", "who wrote", None]
    benchmark = spark.createDataFrame([(0, "Who wrote the first long novel ever"), (1, "yes"), (2, ""), (3, "who wrote")], "item_id long, text string")
    found = decontamination.find_overlaps(make_documents(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_words, r.n_equal) for r in found) == [(0, 0, 1, 7, 7), (0, 3, 1, 2, 2), (1, 3, 0, 2, 2), (2, 1, 0, 1, 1), (3, 3, 0, 2, 2)]
    assert decontamination.drop_contaminated(make_documents(spark, docs), benchmark).count() == len(docs)


def test_masks_fit_wherever_words_are_replaced():
    for count in range(decontamination.MIN_WORDS, 21):
        places = [sum(1 << k + at for k, bit in enumerate(mask) if bit == "1") for mask in decontamination.MASKS for at in range(count - len(mask) + 1)]
        for replaced in itertools.combinations(range(count), count // 5):
            gaps = sum(1 << k for k in replaced)
            assert any(not place & gaps for place in places), (count, replaced)


def test_fingerprints_and_edited_texts(spark, texts):
    found = {r.doc_id: r for r in simhash.with_links(simhash.compare_neighbours(make_documents(spark, texts))).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        own, following = text or "", texts[(k + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[2].fingerprint == found[17].fingerprint and found[17].class_id == 2
    bits = {r.fingerprint: int(r.fingerprint, 16) for r in found.values()}
    for row in found.values():
        assert row.n_links == sum(0 < (bits[row.fingerprint] ^ b).bit_count() <= simhash.RADIUS for b in bits.values())


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(6)
    words = {"en": "the and of with from there".split(), "de": "der und von mit aus dort".split(), "fr": "le et de avec depuis là".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=20)), lang, "x") for k in range(300) for lang in [("en", "de", "fr")[k % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "en", "x"), (901, "12 !", None, "x"), (902, "", "de", "x")], "doc_id long, text string, lang string, score string")
    found = language.identify(docs, language.train(docs.where("doc_id % 5 != 0 or doc_id >= 900"))).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found if r.doc_id < 900)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= 900) and len(found) == 303
    assert language.identify(docs, None, keep=True).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    bad = ["mucko", "gritzer", "blarf"]  # stand for insults
    rows = [(k, sentence(rng, 40) + (f" you {rng.choice(bad)}! " if k % 4 == 0 else " ") + sentence(rng, 40), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k >= 200] + [(5000, 1), (6000, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[k] >= 0.5) == (y == 1) for k, _, y in rows[:200]]) > 0.95
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}


def test_scores_of_few_labels_are_calibrated_on_unseen_texts(spark):
    rng = random.Random(10)
    rows = [(k, sentence(rng, 30), int(rng.random() < 0.3)) for k in range(1200)]  # nothing to learn from: labels are drawn by lot
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:600]], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert np.mean([abs(found[k] - 0.3) for k in range(600, 1200)]) < 0.08


def test_personal_data_is_found_and_replaced(spark):
    texts = ["é mail a.b@x.org, or +1 (212) 555-0100.", "ip 10.0.0.1 and 10.0.0.999", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", None, "", "version 2.0 of 2024-01-05"]
    docs = make_documents(spark, texts)
    never = lambda values: F.lit(False)
    found = personal_data.find_personal_data(docs, personal=never).orderBy("doc_id").select(personal_data.written(F.col("exact"))).collect()
    assert [r[0] for r in found] == ["email:7:16,phone:21:38", "ip:3:11", "card:5:24", "", "", ""]
    clean = [r.text for r in personal_data.redact(docs, personal=never).orderBy("doc_id").collect()]
    assert clean == ["é mail [email], or [phone].", "ip [ip] and 10.0.0.999", "card [card] not 4111 1111 1111 1112", *texts[3:]]
    judge = personal_data.train(spark)
    wider = make_documents(spark, ["write to jonas [at] example [dot] com", "phone: (212) 555-0100 today", texts[5]])
    assert [r.n > 0 for r in personal_data.find_personal_data(wider, personal=judge).orderBy("doc_id").select(F.size("added").alias("n")).collect()] == [True, True, False]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # made-up addresses and numbers
    texts = ["a@x.org b@x.org, 10.0.0.1", "+1 (212) 555-0100 or +1 (212) 555-0101 or c@x.org", "card 4111 1111 1111 1111, 10.0.0.1, 10.0.0.2, 10.0.0.3", "", None]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 1, 0, 0), (1, 0, 0, 2), (0, 3, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    base = "email:0:7,email:8:15,ip:17:25"
    assert [rows[0].spans, rows[0].base_sha256] == [base, hashlib.sha256(base.encode()).hexdigest()]


def test_pieces_give_the_texts_again(spark, texts):
    rows = packing.pack(make_documents(spark, texts), max_tokens=64, batch_tokens=256, buckets=4).collect()
    for k, text in enumerate(texts):
        own = sorted((r.piece, r.text) for r in rows if r.doc_id == k)
        assert "".join(t for _, t in own) == (text if text and text.strip() else "")
    for _, batch in itertools.groupby(sorted(rows, key=lambda r: r.batch_id), key=lambda r: r.batch_id):
        batch = list(batch)
        assert sum(r.padded_tokens for r in batch) <= 256 and all(r.n_tokens <= r.padded_tokens for r in batch)


def test_bucket_lengths_need_the_least_padding():
    rng = random.Random(8)
    for _ in range(30):
        histogram = {8 * k: rng.randrange(1, 50) for k in rng.sample(range(1, 20), 7)}
        padding = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in histogram.items())
        best = min(padding((*c, max(histogram))) for c in itertools.combinations(histogram, 2))
        assert padding(packing.bucket_lengths(histogram, 3)) == best


def test_empty_tables(spark):
    none = make_documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert simhash.compare_neighbours(none).count() == 0
    assert packing.pack(none).count() == 0
    assert decontamination.find_overlaps(none, benchmark).count() == 0
    assert language.train(none) is None


def test_redaction_of_a_text_full_of_personal_data(spark):
    rng = random.Random(12)  # made-up addresses and numbers
    pieces = {"[email]": lambda: f"u{rng.randrange(99)}@x.org", "[ip]": lambda: f"10.0.{rng.randrange(256)}.1", "[phone]": lambda: f"+49301{rng.randrange(10**6):06}"}
    chosen = [rng.choice(list(pieces)) for _ in range(1500)]
    text, clean = "é; ".join(pieces[k]() for k in chosen) + " end", "é; ".join(chosen) + " end"
    found = personal_data.redact(make_documents(spark, [text, "", None, "nothing"]), personal=lambda values: F.lit(False)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [clean, "", None, "nothing"]


def test_best_runs_equal_brute_force_in_any_number_of_segments():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 25, 3000)
    begin = np.r_[0, np.cumsum(sizes)]
    equal = rng.random(begin[-1]) < 0.75
    starts, ends, counts = decontamination.best_runs(equal, begin)
    for a, b, start, end, count in zip(begin, begin[1:], starts, ends, counts):
        own = equal[a:b].astype(int)
        assert count == own[start:end].sum()
        # one equal word outweighs a quarter of an unequal one; of equal sums the longest run wins
        worth = max((5 * own[i:k].sum() - 4 * (k - i), k - i) for i in range(len(own)) for k in range(i, len(own) + 1))
        assert (5 * count - 4 * (end - start), end - start) == worth


def test_an_item_of_one_repeated_word_is_found_in_a_long_text_of_that_word():
    seeds = decontamination._seeds([7], ["so " * 20], short=True)
    found = decontamination._overlaps(seeds, pa.array(["so " * 19, None, "and " + "so " * 300_000]))
    assert {k: v.tolist() for k, v in found.items()} == {"row": [0, 2], "item": [0, 0], "start": [0, 1], "words": [20, 20], "equal": [19, 20]}


def test_pipeline_bounds_batches_by_their_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    few = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    corpus_pipeline.without_near_duplicates(spark, few, "")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))  # 30 MB in one partition
    assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) < 2 * corpus_pipeline.BATCH_BYTES
