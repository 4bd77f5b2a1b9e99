"""Groups of near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

1. Each document gets its set of word shingles, and from it a one-permutation
   MinHash signature with optimal densification, cut into bands.
2. Documents with equal sets are one class; only its first document goes on.
3. In the bucket of each band value every member is linked to the smallest id
   only, a star, so a bucket gives no more candidate links than members.
   Documents that stars connect form a family. Any two that share a bucket are
   in one family.
4. In a family every member's full set is compared with that of the smallest
   id. Members that are near it form the core. Only the others are compared
   with each further member, in chunks, so that no link between different
   texts is lost and a large group of copies costs one comparison each.
5. Components of the confirmed links are the groups.

Odd input: NULL texts and texts without words have no shingles and stay alone.
Documents with a NULL id stay alone too. Rows that repeat an id are one
document. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components, stored
from tablewright.llm.groups import whole_groups
from tablewright.llm.screen import may_be_in
from tablewright.llm.words import mix, shingles, text_slices, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Members of a family compared in one place, and their shingles in all.
CHUNK = 1024
CHUNK_SHINGLES = 2_000_000
BANDS = 32
ROWS = 4
BINS = BANDS * ROWS

_U = np.uint64
_EMPTY = _U(0xFFFFFFFFFFFFFFFF)
#: For each bin, the order in which an empty one asks the others for their value.
_PROBES = np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles, sorted by text, then hash. At most 4,096 texts."""
    found = words(texts)
    row, term = shingles(found.row, found.hash, n, short=True)
    keys = np.unique((row.astype(np.uint64) << _U(52)) | (term >> _U(12)))
    return (keys >> _U(52)).astype(np.int64), keys & _U((1 << 52) - 1)


def signatures(row: np.ndarray, term: np.ndarray, count: int) -> np.ndarray:
    """One-permutation MinHash: the hash space is cut into bins and each keeps its smallest hash.
    An empty bin takes the value of the first filled one in its own random order of bins."""
    result = np.full((count, BINS), _EMPTY, dtype=np.uint64)
    place = row * BINS + (term >> _U(45)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    result.ravel()[place[first]] = term[first]
    filled = result.copy()
    texts, bins = np.nonzero((result == _EMPTY) & (np.bincount(row, minlength=count) > 0)[:, None])
    for k in range(BINS):
        if not len(texts):
            break
        taken = filled[texts, _PROBES[bins, k]]
        result[texts, bins] = taken
        texts, bins = texts[taken == _EMPTY], bins[taken == _EMPTY]
    return result


def _signed(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            row, term = shingle_sets(part.column("text"), n)
            bins = signatures(row, term, part.num_rows)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands + bins[:, k::ROWS])
            sizes = np.bincount(row, minlength=part.num_rows)
            begins = np.flatnonzero(np.r_[True, np.diff(row) != 0][: len(row)])
            digest = np.zeros((part.num_rows, 2), dtype=np.uint64)
            if len(begins):
                for k in range(2):  # sums of two independent hashes name a set
                    digest[row[begins], k] = np.add.reduceat(mix(term + _U(k + 1)), begins)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes),
                    pa.array([d.tobytes() if s else None for d, s in zip(digest, sizes)], type=pa.binary()),
                    pa.array(list(bands.view(np.int64)), type=pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "bands"],
            )


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """``text`` replaced by its shingle set ``terms``, as the bytes of sorted 64-bit numbers."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            row, term = shingle_sets(part.column("text"), n)
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
            terms = pa.array([term[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], type=pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(k) for k in ("id", "family", "chunks")), terms], names=["id", "family", "chunks", "terms"])


def common_terms(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of their 0/1 rows over shared terms."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, term, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[term] > 1
    owner, number = owner[shared], (np.cumsum(count > 1) - 1)[term[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 8192
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [low, low + width])
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[owner[a:b], number[a:b] - low] = 1
        common += table @ table.T
    common[np.diag_indices(len(sets))] = [len(x) for x in sets]
    return common


def _near(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    common = common_terms(sets).astype(np.float64)
    sizes = np.diag(common)
    return 1000 * common >= round(1000 * similarity) * (sizes[:, None] + sizes[None] - common)


def _core(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Mark the members that are near the family's smallest id, which leads each of the family's chunks."""
    hub, hub_family = None, None
    for batch in batches:
        flags = []
        for family, leads, terms in zip(*(batch.column(k) for k in ("family", "leads", "terms"))):
            own, leads = np.frombuffer(terms.as_buffer(), dtype=np.uint64), leads.as_py()
            if leads:
                hub, hub_family = own.copy(), family
            assert family == hub_family
            common = len(own) if leads else len(np.intersect1d(hub, own, assume_unique=True))
            flags.append(1000 * common >= round(1000 * similarity) * (len(own) + len(hub) - common))
        kept = ["id", "family", "chunks", "chunk", "terms"]
        marked = pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(flags, type=pa.bool_())], names=[*kept, "core"])
        yield marked.filter(batch.column("own"))


def _links(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """In each meeting, link every member to the smallest id that links between them lead to."""
    for table in whole_groups(batches, "meeting"):
        meeting, ids = table.column("meeting").to_numpy(), table.column("id").to_numpy()
        cuts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1], True])
        terms = table.column("terms")
        a, b = [], []
        for low, high in zip(cuts, cuts[1:]):
            if high - low < 2:
                continue
            near = _near([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in terms.slice(low, high - low)], similarity)
            own, label = ids[low:high], ids[low:high].copy()
            while True:
                lower = np.where(near, label[None], label.max()).min(axis=1)
                if (lower == label).all():
                    break
                label = lower
            a.append(own[own != label])
            b.append(label[own != label])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _with_chunks(families: DataFrame) -> DataFrame:
    """Add ``chunks``, into how many parts a family is cut.

    A family of several parts has more than ``CHUNK`` members, so its size can
    be copied to ``CHUNK`` places and the members look it up there, spread out.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    large = sizes.where("chunks > 1").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(CHUNK - 1))))
    placed = families.withColumn("place", F.pmod(F.xxhash64("id"), F.lit(CHUNK)).cast("int"))
    return placed.join(large, ["family", "place"], "left").select("id", "family", F.coalesce("chunks", F.lit(1)).alias("chunks"))


def _meetings(members: DataFrame) -> DataFrame:
    """Deal out members so that each one outside the core meets every other member of its family once."""
    size = lambda flag: F.ceil(F.greatest(F.sum(F.when(flag, 1).otherwise(0)) / CHUNK, F.sum(F.when(flag, F.length("terms")).otherwise(0)) / (8 * CHUNK_SHINGLES))).cast("int")
    counts = members.groupBy("family").agg(size(F.col("core")).alias("inner"), size(~F.col("core")).alias("outer"), F.max("chunks").alias("chunks"))
    counts = counts.where("outer > 0").select("family", "inner", "outer", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    outer = lambda: F.sequence(F.lit(0), F.col("outer") - 1)
    inner = F.sequence(F.lit(0), F.col("inner") - 1)
    place = F.pmod(F.xxhash64("id"), F.when(F.col("core"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    pair = lambda a, b, kind: F.struct(a.alias("a"), b.alias("b"), F.lit(kind).alias("kind"))
    met = F.when(F.col("core"), F.transform(outer(), lambda k: pair(k, F.col("place"), "core"))).otherwise(
        F.concat(
            F.transform(inner, lambda k: pair(F.col("place"), k, "core")),
            F.transform(outer(), lambda k: pair(F.least(k, F.col("place")), F.greatest(k, F.col("place")), "outer")),
        )
    )
    return (
        members.join(counts, ["family", "chunk"])
        .withColumn("place", place)
        .select("id", "terms", F.explode(met).alias("met"), "family")
        .select(F.xxhash64("family", "met").alias("meeting"), "id", "terms")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "id")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(lambda b: _signed(b, shingle_words), "id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    classes = signed.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")

    buckets = classes.select("id", F.explode("bands").alias("value"))
    stars = buckets.groupBy("value").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    candidates = buckets.join(stars.drop("last"), "value").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    families = stored(_with_chunks(stored(connected_components(candidates).toDF("id", "family"), "families")), "sized_families")

    sets = stored(may_be_in(texts, families.select("id"), "id").join(families, "id").mapInArrow(lambda b: _sets(b, shingle_words), "id long, family long, chunks int, terms binary"), "sets")
    leads = F.col("id") == F.col("family")
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    places = F.when(leads, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(chunk))
    dealt = (
        sets.withColumn("own_chunk", chunk)
        .withColumn("chunk", F.explode(places))
        .select("id", "family", "chunks", "terms", "chunk", leads.alias("leads"), (~leads | (F.col("chunk") == F.col("own_chunk"))).alias("own"))
        .repartition("family", "chunk")
        .sortWithinPartitions("family", "chunk", F.desc("leads"))
    )
    members = stored(dealt.mapInArrow(lambda b: _core(b, similarity), "id long, family long, chunks int, chunk int, terms binary, core boolean"), "members")
    inner = members.where("core and id != family").select(F.col("id").alias("a"), F.col("family").alias("b"))
    outer = _meetings(members).mapInArrow(lambda b: _links(b, similarity), "a long, b long")
    groups = connected_components(inner.union(outer))

    component = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.join(component, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group, the one with the smallest id; all columns unchanged.

    Rows are told apart by a number of their own, so an id may be NULL, repeated
    or shared by different texts. A row with a NULL id stays only if its group has no other.
    """
    number = "number_of_row"
    numbered = stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, number, text_column).select(number, "component_id")
    linked = stored(groups.where(F.col(number) != F.col("component_id")), "linked")
    members = linked.union(linked.select("component_id", "component_id").distinct())
    ids = numbered.select(number, F.col(id_column).alias("id"))
    first = members.join(ids, number).groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", number))[number].alias(number))
    gone = members.select(number).join(first.select(number), number, "left_anti")
    return numbered.join(stored(gone, "gone"), number, "left_anti").select(documents.columns)
