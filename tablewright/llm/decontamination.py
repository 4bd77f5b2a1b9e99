"""Find benchmark passages in training documents, also where words were replaced.

Spaced seeds: a mask such as ``1110111`` hashes the words at its 1-positions
and ignores the others. Every mask is laid over every word of the benchmark
items and of the documents; equal hashes are hits. Around each hit the item is
laid over the document. If at least ``MIN_SHARE`` of its words are equal, the
whole item is the passage, else the best run with that share of equal words.

The documents are scanned once per block of benchmark items. A block holds
about ``BLOCK_WORDS`` words, whatever the size of the benchmark, and is the
only thing sent to every task; no document text is shuffled.

Items of fewer than ``MIN_WORDS`` words are found where all their words follow
each other in a document. They are reported, but no document is dropped for
them, since so few words also meet by chance.

Odd input: NULL and empty texts hold no passage. Repeated rows are each reported. Other columns of either table are ignored or kept as they are.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablewright.llm.words import mix, text_slices, words

#: At least one fits into any item of ``MIN_WORDS`` or more words of which ``MIN_SHARE`` are equal, wherever the others are.
MASKS = ("111111", "1110111", "1111011", "11011011", "101100111", "11101011", "11010111", "101001111")
MIN_SHARE = 0.8
MIN_WORDS = 8
FULL_WORDS = 13
BLOCK_WORDS = 2_000_000
#: Hits, or words of items laid over a text, that are held at a time.
AT_ONCE = 1_000_000

_U = np.uint64


class Seeds(NamedTuple):
    """One block of the benchmark: its words, and its seeds sorted by hash."""

    items: list
    masks: tuple  # ``MASKS``, then one for each length of short items
    words: np.ndarray  # hashes of all words, item after item
    begin: np.ndarray  # where each item begins in ``words``, and the end
    hash: np.ndarray
    item: np.ndarray
    at: np.ndarray  # first word of the seed within its item
    screen: np.ndarray  # by the leading bits of a hash: may it be there?


def _masked(masks: tuple, row: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: the first words of its places inside one text, and their hashes."""
    for number, mask in enumerate(masks):
        count = max(len(hashes) - len(mask) + 1, 0)
        total = np.full(count, number + 1, dtype=np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                total *= _U(0x2545F4914F6CDD1D)
                total += hashes[k : k + count]
        inside = np.flatnonzero(row[:count] == row[len(mask) - 1 : len(mask) - 1 + count])
        yield inside, mix(total[inside])


def _seeds(items: list, texts: list, short: bool) -> Seeds:
    found = words(pa.array(texts, type=pa.string()))
    sizes = np.bincount(found.row, minlength=len(items))
    begin = np.r_[0, np.cumsum(sizes)]
    lengths = np.unique(sizes[(sizes > 0) & (sizes < MIN_WORDS)]) if short else []
    masks = (*MASKS, *("1" * int(n) for n in lengths))
    seeds = []
    for number, (at, hashes) in enumerate(_masked(masks, found.row, found.hash)):
        size = sizes[found.row[at]]
        fits = size >= MIN_WORDS if number < len(MASKS) else size == len(masks[number])
        seeds.append((at[fits], hashes[fits]))
    at, hashes = (np.concatenate(x) for x in zip(*seeds))
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    bits = max(16, min(27, math.ceil(math.log2(64 * len(hashes) + 1))))
    screen = np.zeros(1 << bits, dtype=bool)
    screen[hashes >> _U(64 - bits)] = True
    item = found.row[at]
    return Seeds(items, masks, found.hash, begin, hashes, item, at - begin[item], screen)


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``AT_ONCE``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(sizes)]):
        if end > start:
            yield slice(start, end)


def _hits(seeds: Seeds, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hits: text, item, and the word where the item would begin.

    Repeated words hit at many places, so hits are reduced to distinct ones
    slice by slice, each as one number: its place, shifted so that items that
    stick out of a text don't run into the next, times the number of items.
    """
    found = [np.zeros(0, dtype=np.int64)]
    shift, items = _U(65 - len(seeds.screen).bit_length()), len(seeds.items)
    longest = int(np.diff(seeds.begin).max())
    for number, (at, own) in enumerate(_masked(seeds.masks, row, hashes)):
        maybe = np.flatnonzero(seeds.screen[own >> shift])
        at, own = at[maybe], own[maybe]
        if number >= len(MASKS):  # a short item may be very common: its first place in a text will do
            order = np.lexsort((at, own, row[at]))
            at, own = at[order], own[order]
            new = np.r_[True, (np.diff(row[at]) != 0) | (own[1:] != own[:-1])][: len(at)]
            at, own = at[new], own[new]
        left = np.searchsorted(seeds.hash, own, side="left")
        many = np.searchsorted(seeds.hash, own, side="right") - left
        for part in _slices(many):
            n = many[part]
            seed = np.repeat(left[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            place = np.repeat(at[part] + (row[at[part]] + 1) * longest, n) - seeds.at[seed]
            found.append(np.unique(place * items + seeds.item[seed]))
    place, item = np.divmod(np.unique(np.concatenate(found)), items)
    rows, first = np.unique(row, return_index=True)
    text = rows[np.searchsorted(first + rows * longest, place, side="right") - 1] if len(place) else place
    return text, item, place - (text + 1) * longest


def best_runs(equal: np.ndarray, begin: np.ndarray, share: float = MIN_SHARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per segment of ``equal``: start and end of the best run whose share of equal words is
    ``share`` at least, and its equal words. An equal word adds 1, another one takes away so much
    that a sum of 0 means exactly that share. Sums are whole multiples of 2**-20, so they are exact
    however many segments there are; one unit for each unequal word prefers the longer of two equal runs."""
    sizes = np.diff(begin)
    segment = np.repeat(np.arange(len(sizes)), sizes + 1)
    heads = begin[:-1] + np.arange(len(sizes))
    one = 1 << 20
    score = np.empty(len(segment), dtype=np.int64)
    body = np.ones(len(segment), dtype=bool)
    body[heads] = False
    score[body] = np.where(equal, one, 1 - round(one * share / (1 - share)))
    score[heads] = -one * (1 + np.r_[0, sizes[:-1]])  # a new segment starts below all before
    total = np.cumsum(score)
    low = np.minimum.accumulate(total)
    low_at = np.maximum.accumulate(np.where(total == low, np.arange(len(total)), 0))
    gain = total - low
    best = np.maximum.reduceat(gain, heads)
    tops = np.flatnonzero(gain == best[segment])
    _, first = np.unique(segment[tops], return_index=True)
    end = tops[first]
    start = low_at[end]
    count = np.r_[0, np.cumsum(equal)]
    shift = heads + 1 - begin[:-1]
    a, b = start + 1 - shift, end + 1 - shift
    return a - begin[:-1], b - begin[:-1], count[b] - count[a]


def _overlaps(seeds: Seeds, texts: pa.Array) -> dict[str, np.ndarray]:
    """The best run of each (text, item) that share a passage."""
    found = words(texts)
    row, item, place = _hits(seeds, found.row, found.hash)
    sizes = seeds.begin[item + 1] - seeds.begin[item]
    first, last = np.searchsorted(found.row, row), np.searchsorted(found.row, row, side="right")
    start, end, matched = (np.zeros(len(item), dtype=np.int64) for _ in range(3))
    for part in _slices(sizes):
        n = sizes[part]
        begin = np.r_[0, np.cumsum(n)]
        within = np.arange(begin[-1]) - np.repeat(begin[:-1], n)
        own = np.repeat(place[part], n) + within
        there = (own >= np.repeat(first[part], n)) & (own < np.repeat(last[part], n))
        equal = there & (found.hash[np.where(there, own, 0)] == seeds.words[np.repeat(seeds.begin[item[part]], n) + within])
        a, b, count = best_runs(equal, begin)
        alike = np.add.reduceat(equal, begin[:-1], dtype=np.int64)
        whole = alike >= MIN_SHARE * n
        start[part], end[part], matched[part] = np.where(whole, 0, a), np.where(whole, n, b), np.where(whole, alike, count)
    keep = np.flatnonzero(matched >= MIN_SHARE * np.minimum(FULL_WORDS, sizes))
    keep = keep[np.lexsort((place[keep], -matched[keep], item[keep], row[keep]))]
    new = np.r_[True, (np.diff(row[keep]) != 0) | (np.diff(item[keep]) != 0)][: len(keep)]
    keep = keep[new]
    return {"row": row[keep], "item": item[keep], "start": np.maximum(place + start - first, 0)[keep], "words": (end - start)[keep], "equal": matched[keep]}


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_words: int, short: bool) -> Iterator[Seeds]:
    """The benchmark's seeds, block after block; a block is what every task gets. ``short``: with short items."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield _seeds([r["item"] for r in rows], [r["text"] for r in rows], short)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: the two ids, the passage's first word in the document, its length
    in words, and how many of them are equal. Documents without one are absent.
    """
    spark = documents.sparkSession
    id_type, item_type = documents.schema[id_column].dataType, benchmark.schema[item_column].dataType
    schema = T.StructType(
        [T.StructField(id_column, id_type), T.StructField(item_column, item_type)]
        + [T.StructField(k, T.LongType()) for k in ("start_word", "n_words", "n_equal")]
    )
    scanned = documents.select(id_column, text_column)
    results = []
    for seeds in _blocks(benchmark, item_column, item_text_column, block_words, short=True):
        shared = spark.sparkContext.broadcast(seeds)

        def scan(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, text_column):
                    got = _overlaps(shared.value, part.column(1))
                    items = pa.array([shared.value.items[i] for i in got["item"]])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(got["row"])), items.cast(to_arrow_type(item_type)), pa.array(got["start"]), pa.array(got["words"]), pa.array(got["equal"])],
                        names=schema.names,
                    )

        results.append(scanned.mapInArrow(scan, schema))
    return functools.reduce(DataFrame.union, results) if results else spark.createDataFrame([], schema)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents without a passage of a benchmark item of ``MIN_WORDS`` or more words, all columns unchanged."""
    kept = documents
    for seeds in _blocks(benchmark, item_column, item_text_column, block_words, short=False):
        shared = documents.sparkSession.sparkContext.broadcast(seeds)

        def clean(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, text_column):
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[_overlaps(shared.value, part.column(text_column))["row"]] = False
                    yield part.filter(pa.array(keep))

        kept = kept.mapInArrow(clean, documents.schema)
    return kept
