"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. A signature keeps the low 16 bits of 40 MinHash
values. Signatures are cut into chunks so that two of them that differ in at
most ``DISTANCE`` values differ in at most one value of some chunk; a key for
each chunk and each place that may differ therefore brings every such pair
together. Pairs exactly at a similarity of 0.85 differ in more values about three
times in 100,000, those at 0.8 once in 1,000.

Pairs are not enumerated. First, every signature joins one within the distance, and
the groups so formed join each other, until no two groups hold signatures within
the distance: each group is a family. Then the members of a family are compared on
their whole shingle sets, and the links that hold a component together remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.components import component_roots
from linger.llm.tables import written
from linger.llm.text_hashes import constants, mixed, per_text, shingle_sets
from linger.sources.tables import read_table

SHINGLE_WORDS = 5
VALUES = 40
DISTANCE = 16
CHUNK_ERRORS = 1

# Members of one key or family that a task compares at once; larger ones are compared block by block.
BLOCK = 1024

# Members of a larger key or family that every one of its blocks gets, on average.
GUIDES = 32

# Shingles counted at once when the members of a family are compared.
COLUMNS = 4096

_FACTORS = constants(VALUES, 3) | np.uint64(1)
_OFFSETS = constants(VALUES, 4)


def chunk_keys(values: int = VALUES, distance: int = DISTANCE, errors: int = CHUNK_ERRORS) -> list[tuple[int, ...]]:
    """The signature positions behind each key.

    The chunks' allowances, each plus one, add up to ``distance`` + 1. If every
    chunk of a pair exceeded its own, the pair would differ in more values than that.
    """
    full, rest = divmod(distance + 1, errors + 1)
    allowed = [errors] * full + [rest - 1] * bool(rest)
    chunks = np.array_split(np.arange(values), len(allowed))
    return [tuple(map(int, kept)) for chunk, e in zip(chunks, allowed) for kept in combinations(chunk, len(chunk) - e)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, hashes, bounds in shingle_sets(batch.column(1), SHINGLE_WORDS):
            least = np.empty((end - row, VALUES), np.uint16)
            for k in range(VALUES):
                low = per_text(np.minimum, (hashes ^ _OFFSETS[k]) * _FACTORS[k], bounds, 0)
                least[:, k] = mixed(low) & np.uint64(0xFFFF)
            yield pa.record_batch(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(np.diff(bounds)),
                    pa.array(per_text(np.add, hashes, bounds, 0).view(np.int64)),
                    pa.array(per_text(np.add, mixed(hashes), bounds, 0).view(np.int64)),
                    pa.array([x.tobytes() for x in least], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = chunk_keys()
    for batch in batches:
        signatures = _signatures(batch.column(1)).astype(np.uint64)
        for k, places in enumerate(keys):
            total = np.full(len(signatures), k + 1, np.uint64)
            for p in places:
                total = mixed(total + signatures[:, p] * _FACTORS[p])
            yield pa.record_batch(
                [pa.array(total.view(np.int64)), batch.column(0)],
                names=["key", "doc_id"],
            )


def _joined_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every component in a group of rows, a pair with the first foreign one it is near to; ``more`` if pairs were left.

    Groups that share members mostly name the same pairs, as all of them prefer the smallest component.
    """

    def pairs(group, ids, components, signatures):
        n = len(group)
        order = np.lexsort((ids, components))
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        first, total = np.full(n, n), 0
        here = np.arange(n)
        for step in range(1, n):
            here = here[: np.searchsorted(here, n - step)]
            here = here[group[here + step] == group[here]]
            if not len(here):
                break
            a = here[components[here] != components[here + step]]
            a = a[(signatures[a] != signatures[a + step]).sum(1) <= DISTANCE]
            total += len(a)
            first[a] = np.minimum(first[a], rank[a + step])
            first[a + step] = np.minimum(first[a + step], rank[a])
        rows = np.flatnonzero(first < n)
        if not len(rows):
            return None
        rows = rows[np.lexsort((first[rows], components[rows], group[rows]))]
        g, c = group[rows], components[rows]
        rows = rows[np.r_[True, (g[1:] != g[:-1]) | (c[1:] != c[:-1])]]
        a, b = ids[rows], ids[order[first[rows]]]
        a, b = np.minimum(a, b), np.maximum(a, b)
        more = total > np.unique(np.stack([group[rows], a, b]), axis=1).shape[1]
        return pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(len(a), more))], names=["a", "b", "more"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)] + [_signatures(batch.column(3))]
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
        last = int(np.searchsorted(held[0], held[0][-1]))
        if last:
            if (out := pairs(*(x[:last] for x in held))) is not None:
                yield out
            held = [x[last:] for x in held]
    if held is not None and (out := pairs(*held)) is not None:
        yield out


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets of hashes, the first one that links lead to."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    new = np.r_[True, np.diff(values[order]) != 0]
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1
    owner, column = owner[order][several], (np.cumsum(new[several]) - 1)
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    sizes = np.array([len(s) for s in sets], float)
    links = 100 * shared.astype(float) >= percent * (sizes[:, None] + sizes - shared)
    root = np.full(n, -1)
    for i in range(n):
        reached = np.array([i] if root[i] < 0 else [], int)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(links[reached].any(0) & (root < 0))
    return root


def _links(percent: int):
    """Links within each group of rows, enough to hold its components together."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        root = linked_members(sets, percent)
        ids, apart = np.array(ids), root != np.arange(len(ids))
        return pa.record_batch([pa.array(ids[root[apart]]), pa.array(ids[apart])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            groups, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for row, _, hashes, bounds in shingle_sets(batch.column(2), SHINGLE_WORDS):
                for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:]), row):
                    if groups[i] != group:
                        if ids:
                            yield links(ids, sets)
                        group, ids, sets = groups[i], [], []
                    ids.append(names[i])
                    sets.append(hashes[x:y])
        if ids:
            yield links(ids, sets)

    return run


def _blocks(rows: Column) -> Column:
    return F.ceil(rows / BLOCK).cast("int")


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(blocks, F.lit(1))).cast("int")


def _with_guides(rows: DataFrame, key: str) -> DataFrame:
    """``rows(doc_id, members, ...)`` with ``group``: a block of its key's rows, which some rows share with all blocks.

    A key of at most ``BLOCK`` rows is one group.
    """
    blocks = _blocks(F.col("members"))
    guide = F.pmod(F.xxhash64(F.lit("guide"), "doc_id"), F.col("members")) < GUIDES
    to = F.when((blocks > 1) & guide, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_block(blocks)))
    return rows.withColumn("block", F.explode(to)).withColumn("group", F.xxhash64(key, "block"))


def _across_parts(spark: SparkSession, rows: DataFrame, key: str, part: str) -> DataFrame:
    """``rows(doc_id, ...)`` of keys with several parts, with ``group``: any two rows of a key share one, unless both are of its largest part.

    A key of at most ``BLOCK`` rows is one group.
    """
    parts = rows.groupBy(key, part).agg(F.count("*").alias("rows"))
    divided = parts.groupBy(key).agg(
        F.max_by(part, F.struct("rows", part)).alias("main"), F.max("rows").alias("main_rows"), F.sum("rows").alias("all_rows")
    )
    divided = written(spark, divided.where("main_rows < all_rows"), "divided-groups")
    inside = F.col(part) == F.col("main")
    main, rest = _blocks(F.col("main_rows")), _blocks(F.col("all_rows") - F.col("main_rows"))
    own = F.when(inside, _block(main)).otherwise(main + _block(rest))
    others = F.sequence(F.when(inside, main).otherwise(0), main + rest - 1)
    small = F.col("all_rows") <= BLOCK
    return (
        rows.join(divided.hint("merge"), key)
        .withColumn("own", F.when(small, 0).otherwise(own))
        .withColumn("other", F.explode(F.when(small, F.array(F.lit(0))).otherwise(others)))
        .withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text, ...)``.

    Documents are linked when 100 * |A and B| >= ``percent`` * |A or B|;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A text that
    is null, empty or only white space has no shingles and forms its own group.
    Repeated rows come back as often as they came. A row without ``doc_id``
    joins the group of an equal text, and is kept if there is none. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(
        spark,
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"),
        "shingle-sketches",
    )
    # Equal sets are one class, represented by its smallest document.
    classes = written(
        spark,
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    labels = _families(spark, classes)
    sizes = labels.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    families = written(spark, labels.select("doc_id", "component").join(sizes.hint("merge"), "component"), "families")
    links = written(spark, _compared(_with_guides(families, "component"), texts, percent), "links")
    large = families.where(F.col("members") > BLOCK)
    if large.limit(1).count():
        parts = large.join(component_roots(spark, links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        parts = parts.select("doc_id", "component", F.coalesce("root", "doc_id").alias("part"))
        links = links.union(_compared(_across_parts(spark, parts, "component", "part"), texts, percent))
    labels = component_roots(spark, links).toDF("doc_id", "component")
    roots = labels.select("doc_id", "component").join(
        classes.select("doc_id", "set_a", "set_b", "n_shingles"), "doc_id", "right"
    )
    roots = roots.select("set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        sketches.drop("signature")
        .join(roots, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _families(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """(doc_id, signature, component) for the ``classes`` that share a key: components as far as signatures within the distance lead."""
    keys = classes.select("doc_id", "signature").mapInArrow(_keys, "key long, doc_id long")
    counts = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(spark, keys.join(counts.hint("merge"), "key"), "shared-keys")
    labels = classes.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", "signature", F.col("doc_id").alias("component")
    )
    labels = written(spark, labels, "labels")
    pairs = written(spark, _candidates(_with_guides(shared.join(labels, "doc_id"), "key")), "candidate-pairs")
    labels = _merge(spark, labels, pairs)
    more = pairs.where("more").limit(1).count() or shared.where(F.col("members") > BLOCK).limit(1).count()
    while more:
        pairs = _candidates(_across_parts(spark, shared.join(labels, "doc_id"), "key", "component"))
        pairs = written(spark, pairs, "candidate-pairs")
        labels = _merge(spark, labels, pairs)
        more = pairs.where("more").limit(1).count()
    return labels


def _candidates(grouped: DataFrame) -> DataFrame:
    return (
        grouped.select("group", "doc_id", "component", "signature")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_joined_groups, "a long, b long, more boolean")
        .groupBy("a", "b")
        .agg(F.max("more").alias("more"))
    )


def _compared(grouped: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each group, from their whole texts."""
    # The list of members grows with the corpus, so it is never broadcast, however small it looks.
    return (
        grouped.select("group", "doc_id")
        .hint("merge")
        .join(texts, "doc_id")
        .select("group", "doc_id", "text")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_links(percent), "a long, b long")
    )


def _merge(spark: SparkSession, labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after the components at both ends of each link have become one."""
    names = labels.select("doc_id", "component")
    ends = links.join(names.toDF("a", "from"), "a").join(names.toDF("b", "to"), "b")
    roots = component_roots(spark, ends.select(F.col("from").alias("a"), F.col("to").alias("b")))
    joined = labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
    return written(spark, joined.select("doc_id", "signature", F.coalesce("root", "component").alias("component")), "labels")


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that their groups keep, as they are.

    Of rows that repeat both id and text, one stays. Rows without ``doc_id``
    count as repeated if any other row has the same text, and give way to rows
    that have an id.
    """
    others = near_duplicate_groups(spark, docs).where("doc_id is not null and not kept").select(F.col("doc_id").alias("__id"))
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    repeated = written(spark, counts.select(F.col("doc_id").alias("__id")), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    if not repeated.limit(1).count():
        return docs.join(others, same, "left_anti")
    docs = docs.join(written(spark, others.distinct(), "other-copies"), same, "left_anti")
    again = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    named = docs.where("doc_id is not null").select(F.sha2("text", 256).alias("__text"))
    nameless = again.where("doc_id is null").join(named, F.sha2("text", 256) == F.col("__text"), "left_anti")
    return docs.join(repeated, same, "left_anti").unionByName(again.where("doc_id is not null")).unionByName(nameless)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document, and whether the document is the one to keep."""
    return near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"), percent=85)
