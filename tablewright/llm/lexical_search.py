"""Ranked search for words: an index in blocks, and the documents that score highest.

A term is a run of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as a-z. ``build_index`` reads the documents in blocks of at most
``BLOCK_DOCUMENTS``. For each term and block it stores the packed postings,
each with what the term adds to the score of that document before weighting,
and the greatest of these values, the block's peak. Up to ``SHARD_BLOCKS``
blocks written by one task are a shard.

``search`` ranks all documents for each item by Block-Max MaxScore. In a shard,
the terms of an item that together can't reach its tenth best score so far are
not essential: documents are only taken from the postings of the others. Before
postings of a further term are unpacked, the peaks of its block and of the
terms after it reject documents that can't reach that score any more, so most
are never unpacked. The best of all shards are then merged. Nothing but the
items goes to every task: in blocks of about ``BLOCK_TERMS`` terms, however
many there are.

Odd input: texts without a term are found by no item, and items without one
find nothing. Documents that repeat an id are each ranked; a NULL id counts as
the smallest. Items that repeat in id and text are one. Other columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import stored
from tablewright.llm.groups import whole_groups
from tablewright.llm.words import text_slices, words

SEPARATORS = bytes(x for x in range(128) if not chr(x).isalnum())
BLOCK_DOCUMENTS = 4096
BLOCK_POSTINGS = 2_000_000
SHARD_BLOCKS = 8
BLOCK_TERMS = 200_000
#: A posting is the document's place in the block, then what the term adds there, below 2**20.
GAIN_BITS = 20
GAIN = 1_000_000_000
NO_ID = -(1 << 63)

_INDEX = "shard long, block int, term long, documents int, peak int, postings binary"


class Index(NamedTuple):
    """``blocks`` has the rows of all terms; rows with a NULL term hold the ids of a block's documents."""

    blocks: DataFrame
    documents: int  # those with a term


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sizes = np.bincount(words(part.column("text"), SEPARATORS).row, minlength=1)
            yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "terms": [int(sizes.sum())]})


def _gains(batches: Iterable[pa.RecordBatch], documents: int, terms: int, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: their ids, and for each text and term the text's place, the term and its gain."""
    for batch in batches:
        for part in text_slices(batch, "text", rows=most):
            found = words(part.column("text"), SEPARATORS)
            length = np.bincount(found.row, minlength=part.num_rows)
            order = np.lexsort((found.hash, found.row))
            row, term = found.row[order], found.hash[order].view(np.int64)
            first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(term) != 0)][: len(row)])
            often = np.diff(np.r_[first, len(row)])
            row = row[first]
            measure = 25 + 75 * length[row] * documents // max(terms, 1)
            yield part.column("id").cast(pa.int64()).fill_null(NO_ID).to_numpy(), row, term[first], GAIN * often // (1000 * often + 8 * measure)


def _packed(number: int, ids: np.ndarray, row: np.ndarray, term: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
    """The index rows of one block, after one with its ids."""
    order = np.argsort(term, kind="stable")
    term, gain = term[order], gain[order]
    first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]][: len(term)])
    postings = (row[order] << GAIN_BITS | gain).astype(np.uint32)
    data = np.r_[ids.view(np.uint32), postings]
    starts = np.r_[0, 2 * len(ids) + np.r_[first, len(postings)]].astype(np.int32) * 4
    shard = TaskContext.get().partitionId() << 24 | number // SHARD_BLOCKS
    rows = len(first) + 1
    columns = [
        pa.array(np.full(rows, shard)),
        pa.array(np.full(rows, number % SHARD_BLOCKS, dtype=np.int32)),
        pa.array(np.r_[0, term[first]], mask=np.arange(rows) == 0),
        pa.array(np.r_[0, np.diff(np.r_[first, len(term)])].astype(np.int32)),
        pa.array(np.r_[0, np.maximum.reduceat(gain, first) if len(first) else first].astype(np.int32)),
        pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(starts), pa.py_buffer(data)]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "block", "term", "documents", "peak", "postings"])


def _blocks(slices: Iterable[tuple[np.ndarray, ...]], most: int) -> Iterator[pa.RecordBatch]:
    number, held, documents, postings = 0, [], 0, 0
    for ids, row, term, gain in slices:
        if held and (documents + len(ids) > most or postings + len(row) > BLOCK_POSTINGS):
            yield _packed(number, *map(np.concatenate, zip(*held)))
            number, held, documents, postings = number + 1, [], 0, 0
        held.append((ids, row + documents, term, gain))
        documents, postings = documents + len(ids), postings + len(row)
    if held:
        yield _packed(number, *map(np.concatenate, zip(*held)))


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_documents: int = BLOCK_DOCUMENTS) -> Index:
    """Index all terms of all documents, stored in the shared work folder."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    count, terms = texts.mapInArrow(_sizes, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    count, terms = count or 0, terms or 0
    return Index(stored(texts.mapInArrow(lambda b: _blocks(_gains(b, count, terms, block_documents), block_documents), _INDEX), "index"), count)


class Queries(NamedTuple):
    """One block of items: item k has ``terms[begin[k]:begin[k + 1]]``, each with its weight times its number."""

    begin: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _best(queries: Queries, item: int, blocks: list[np.ndarray], term: np.ndarray, block: np.ndarray, peak: np.ndarray, start: np.ndarray, postings: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a shard's best documents for one item. Index rows are sorted by term, then block."""
    own = slice(queries.begin[item], queries.begin[item + 1])
    left = np.searchsorted(term, queries.terms[own])
    many = np.searchsorted(term, queries.terms[own], side="right") - left
    there = np.flatnonzero(many)
    # bounds[t, b]: the most that term t adds to a document of block b; place: its row of the index
    place = np.full((len(there), len(blocks)), -1)
    for t, k in enumerate(there):
        rows = np.arange(left[k], left[k] + many[k])
        place[t, block[rows]] = rows
    weights = queries.weights[own][there]
    bounds = np.where(place >= 0, peak[place], 0) * weights[:, None]
    order = np.argsort(-bounds.max(axis=1, initial=0), kind="stable")
    place, weights, bounds = place[order], weights[order], bounds[order]
    overall = np.cumsum(bounds.max(axis=1, initial=0)[::-1])[::-1]  # of this term and all after it
    best_ids, best_scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
    for b, ids in enumerate(blocks):
        essential = int(np.searchsorted(-overall, -least, side="right"))
        after = np.r_[np.cumsum(bounds[::-1, b])[::-1], 0]
        if not essential or after[0] < least:
            continue
        scores, candidates = np.zeros(len(ids), dtype=np.int64), None
        for t in range(len(weights)):
            if t >= essential:
                candidates = np.flatnonzero(scores) if candidates is None else candidates
                candidates = candidates[scores[candidates] + after[t] >= least]
                if not len(candidates):
                    break
            if (row := place[t, b]) >= 0:
                unpacked = postings[start[row] : start[row + 1]]
                scores[unpacked >> GAIN_BITS] += (unpacked & ((1 << GAIN_BITS) - 1)).astype(np.int64) * weights[t]
        candidates = np.flatnonzero(scores) if candidates is None else candidates
        candidates = candidates[scores[candidates] >= least]
        best_ids, best_scores = np.r_[best_ids, ids[candidates]], np.r_[best_scores, scores[candidates]]
        first = np.lexsort((best_ids, -best_scores))[:top]
        best_ids, best_scores = best_ids[first], best_scores[first]
        if len(first) == top:
            least = max(int(best_scores[-1]), 1)
    return best_ids, best_scores


def _searched(batches: Iterable[pa.RecordBatch], queries: Queries, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each shard for each item; a shard's rows follow each other, ids first, then by term and block."""
    for table in whole_groups(batches, "shard"):
        shards = table.column("shard").to_numpy()
        cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True])
        for low, high in zip(cuts, cuts[1:]):
            rows = table.slice(low, high - low).combine_chunks()
            heads = rows.column("term").null_count
            blocks = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in rows.column("postings").slice(0, heads)]
            rows = rows.slice(heads)
            packed = pa.concat_arrays(rows.column("postings").cast(pa.large_binary()).chunks or [pa.array([], pa.large_binary())])
            offsets = np.frombuffer(packed.buffers()[1], dtype=np.int64)[packed.offset : packed.offset + len(packed) + 1] if len(packed) else np.zeros(1, dtype=np.int64)
            data = np.frombuffer(packed.buffers()[2], dtype=np.uint32, count=offsets[-1] // 4) if len(packed) else np.zeros(0, dtype=np.uint32)
            term, block, peak = (rows.column(k).to_numpy() for k in ("term", "block", "peak"))
            found = [_best(queries, k, blocks, term.astype(np.int64), block, peak.astype(np.int64), offsets // 4, data, top) for k in range(len(queries.begin) - 1)]
            item = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(np.concatenate(x)) for x in zip(*found))], names=["item", "id", "score"])


def _asked(index: Index, texts: list[str]) -> Queries:
    """Weigh the terms of a block of items by how many documents hold them; those that none holds are left out."""
    spark = index.blocks.sparkSession
    found = words(pa.array(texts, type=pa.string()), SEPARATORS)
    order = np.lexsort((found.hash.view(np.int64), found.row))
    row, term = found.row[order], found.hash.view(np.int64)[order]
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(term) != 0)][: len(row)])
    often, row, term = np.diff(np.r_[first, len(row)]), row[first], term[first]
    asked = spark.createDataFrame(pa.table({"term": np.unique(term)}))
    held = index.blocks.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    holders = dict(zip(held.column("term").to_pylist(), held.column("documents").to_pylist()))
    there = np.array([t in holders for t in term.tolist()], dtype=bool)
    row, term, often = row[there], term[there], often[there]
    weight = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * holders[t] + 1))) for t in term.tolist()]
    return Queries(np.searchsorted(row, np.arange(len(texts) + 1)), term, often * np.array(weight, dtype=np.int64))


def search(index: Index, items: DataFrame, id_column: str = "item_id", text_column: str = "text", top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents of each item with a score above 0: item id, ``rank``, ``doc_id`` and ``score``."""
    spark = index.blocks.sparkSession
    wanted = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / 5 / block_terms)
    results = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        queries = _asked(index, [r["text"] for r in rows])
        shared = spark.sparkContext.broadcast(queries)
        asked = spark.createDataFrame(pa.table({"term": np.unique(queries.terms)}))
        hits = index.blocks.join(F.broadcast(asked), "term", "left_semi").unionByName(index.blocks.where("term is null"))
        dealt = hits.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("term"), "block")
        found = dealt.mapInArrow(lambda b, shared=shared: _searched(b, shared.value, top), "item long, id long, score long")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        results.append(ranked.join(F.broadcast(names), "item").select(F.col("item_id").alias(id_column), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score"))
    if not results:
        return wanted.where("false").select(F.col("item_id").alias(id_column), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return functools.reduce(DataFrame.union, results)
