"""Near-duplicate documents by bottom-k sketches of one hash function, verified exactly.

A document's set is its distinct runs of five words in lower case (A to Z only); a
document with fewer words has its whole word sequence as one element, one without
words has none and is linked with nothing.  Two documents are linked if their sets'
similarity (intersection over union) reaches the threshold.

1. Documents with equal sets form a class; only its smallest id goes on.
2. A sketch retains the k smallest hashes of a set.  Inverted lists hold the documents of
   each retained value.  Two linked documents share most retained values, so each only
   needs to be listed under its rarest ones: text that very many documents share makes
   long lists, which come last and are rarely read.
3. Documents of one list are compared by the sketch of their union; likely pairs join them
   into clusters.
4. In each cluster, full sets decide which documents are linked.

Lists and clusters of any size are dealt into blocks, and every two blocks meet in one
group of work, so no task holds an unbounded group.  A group reports one edge for each
document that it joins to others, never all pairs.  The chance that a pair at the
threshold is missed by its sketches is below ``MISS``; pairs above it are safer still.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import plain_text, shuffle_partitions, written
from shoplens.llm.wordhash import hash_texts, mix, windows
from shoplens.sources.tables import read_table

SHINGLE = 5
PERCENT = 85
RETAINED = 48
MISS = 1e-6
BLOCK = 512


def shingle_sets(texts: pd.Series, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """(position, sorted distinct hashes of its shingles) of every text."""
    for at, words, offsets in hash_texts(texts, lower=True):
        runs, ends = windows(words, offsets, size)
        for i in range(len(offsets) - 1):
            a, b = offsets[i], offsets[i + 1]
            if b - a >= size:
                yield at + i, np.unique(runs[ends[i]:ends[i + 1]])
            elif b > a:
                yield at + i, windows(words[a:b], np.array([0, b - a]), int(b - a), seed=int(b - a))[0]
            else:
                yield at + i, np.empty(0, dtype=np.uint64)


def shared_at_least(percent: int, retained: int) -> np.ndarray:
    """For each size of a union's sketch: how many values two linked documents share in it, but for the chance MISS."""
    p, out = percent / 100, [0]
    for n in range(1, retained + 1):
        chance = np.array([1.0])
        for _ in range(n):
            chance = np.convolve(chance, [1 - p, p])
        out.append(max(1, int(np.searchsorted(np.cumsum(chance), MISS))))
    return np.array(out)


def _sketches(size: int, retained: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, found in shingle_sets(batch["text"], size):
                rows.append((len(found), int(found.sum().view(np.int64)) if len(found) else 0,
                             int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)) if len(found) else 0,
                             found[:retained].view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "d1", "d2", "sketch"]).assign(doc_id=batch["doc_id"].to_numpy())

    return sketch


def join_in_group(n: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """Component label of each of n rows; ``linked(i)`` tells which rows row i is linked to.

    Rows are asked one by one until all rows not yet asked are in one component.
    """
    label, waiting = np.arange(n), np.ones(n, dtype=bool)
    while True:
        rows = np.flatnonzero(waiting)
        if not len(rows):
            return label
        groups, sizes = np.unique(label[rows], return_counts=True)
        if len(groups) == 1:
            return label
        row = rows[np.argmax(label[rows] == groups[np.argmin(sizes)])]
        waiting[row] = False
        touched = np.unique(np.append(label[linked(row)], label[row]))
        if len(touched) > 1:
            label[np.isin(label, touched)] = touched[0]


def _edges(ids: np.ndarray, label: np.ndarray) -> pd.DataFrame | None:
    """A star for each component: its smallest id with every other one."""
    order = np.lexsort((ids, label))
    ids, label = ids[order], label[order]
    first = np.r_[True, label[1:] != label[:-1]]
    root = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    return pd.DataFrame({"a": ids[~first], "b": root[~first]}) if not first.all() else None


def _by_group(work: Callable[[pd.DataFrame], pd.DataFrame | None], keys: list[str]):
    """Apply ``work`` to the groups of partitions sorted by ``keys``, holding one group at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def results(frame: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
            found = [x for a, b in zip(bounds, bounds[1:]) if b - a > 1 and (x := work(frame.iloc[a:b])) is not None]
            if found:
                yield pd.concat(found, ignore_index=True)

        for batch in batches:
            if batch.empty:
                continue
            if held and (held[-1][keys].iloc[-1].to_numpy() == batch[keys].iloc[-1].to_numpy()).all():
                held.append(batch)
                continue
            frame = pd.concat([*held, batch], ignore_index=True) if held else batch.reset_index(drop=True)
            key = frame[keys].to_numpy()
            bounds = np.r_[0, np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1]
            yield from results(frame, bounds)
            held = [frame.iloc[bounds[-1]:]]
        if held:
            frame = pd.concat(held, ignore_index=True)
            yield from results(frame, np.array([0, len(frame)]))

    return run


def _in_blocks(rows: DataFrame, key: str, size: str) -> DataFrame:
    """Deal each group of ``key`` (of about ``size`` rows) into blocks; every two blocks meet in one (key, i, j)."""
    count = F.ceil(F.col(size) / BLOCK)
    return (rows.withColumn("_own", F.pmod(F.xxhash64("doc_id"), count))
                .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
                .withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other"))
                .drop("_own", "_other", size))


def _likely(retained: int, needed: np.ndarray):
    """Join documents of an inverted list whose union's sketch has enough shared values."""
    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        sketches = [np.frombuffer(x, dtype=np.uint32) for x in group["sketch"]]
        sizes = np.array([len(x) for x in sketches])
        table = np.full((len(sketches), retained), np.iinfo(np.uint32).max, dtype=np.uint32)
        for row, values in enumerate(sketches):
            table[row, :len(values)] = values
        column = np.arange(retained)
        held = column < sizes[:, None]
        values, value = np.unique(table, return_inverse=True)
        value = value.reshape(table.shape)
        place = np.full(len(values), -1)

        def linked(row: int) -> np.ndarray:
            own = value[row, :sizes[row]]
            place[own] = column[:len(own)]
            at = place[value]
            place[own] = -1
            shared = held & (at >= 0)
            both, found = shared.sum(axis=1), np.zeros(len(sizes), dtype=bool)
            near = np.flatnonzero(both >= needed[np.minimum(retained, np.maximum(sizes, len(own)))])
            # A shared value's rank in the union; only the smallest ``retained`` make up its sketch.
            shared, at = shared[near], at[near]
            rank = at + column - (np.cumsum(shared, axis=1) - shared)
            union = np.minimum(retained, len(own) + sizes[near] - both[near])
            found[near] = (shared & (rank < retained)).sum(axis=1) >= needed[union]
            return found

        return _edges(group["doc_id"].to_numpy(), join_in_group(len(sketches), linked))

    return compare


def _verified(size: int, percent: int):
    """Join documents of a cluster whose full sets are similar enough."""
    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        sets = [found for _, found in shingle_sets(group["text"], size)]
        lengths = np.array([len(x) for x in sets])
        _, element = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(lengths) - lengths
        mark = np.zeros(element.max() + 1, dtype=np.int64)

        def linked(row: int) -> np.ndarray:
            own = element[starts[row]:starts[row] + lengths[row]]
            mark[own] = 1
            both = np.add.reduceat(mark[element], starts)
            mark[own] = 0
            return 100 * both >= percent * (lengths + lengths[row] - both)

        return _edges(group["doc_id"].to_numpy(), join_in_group(len(sets), linked))

    return compare


def _short_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The upper half of each retained hash: it keeps the order and is enough to compare by."""
    for batch in batches:
        yield batch.assign(sketch=[(x.view(np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes() for x in batch["sketch"]])


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE, retained: int = RETAINED) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id it is linked with, over any steps), kept.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are left out.  Null texts count
    as empty.  ``kept`` marks one document of every component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), plain_text().alias("text"))
    tasks, needed = shuffle_partitions(docs.sparkSession), shared_at_least(percent, retained)
    features = written(docs.mapInPandas(_sketches(size, retained),
                                        "n_shingles long, d1 long, d2 long, sketch array<long>, doc_id long"), "sketches")
    digest = ["n_shingles", "d1", "d2"]
    classes = features.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first"))
    members = written(features.select("doc_id", *digest).join(classes, digest, "left")
                              .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")
    distinct = features.join(members.where("doc_id = first and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")
    distinct = written(distinct.select("doc_id", "sketch"), "distinct")

    values = distinct.select("doc_id", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    lists = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    own = Window.partitionBy("doc_id")
    # Values of one document alone are the rarest; they lead to nobody, but count among those that may differ.
    may_differ = F.col("held") - F.element_at(F.array(*[F.lit(int(n)) for n in needed]), F.col("held") + 1) + 1
    rare = (values.join(lists, "value")
                  .withColumn("place", F.row_number().over(own.orderBy("docs", "value")) + F.col("held") - F.count("*").over(own))
                  .where(F.col("place") <= may_differ).select("doc_id", "value", "docs"))
    short = distinct.mapInPandas(_short_sketches, "doc_id long, sketch binary")
    listed = _in_blocks(rare, "value", "docs").join(short, "doc_id")
    keys = ["value", "i", "j"]
    likely = (listed.repartition(tasks, *keys).sortWithinPartitions(*keys)
                    .mapInPandas(_by_group(_likely(retained, needed), keys), "a long, b long"))

    clusters = connected_components(likely).withColumnRenamed("node", "doc_id")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("docs"))
    clustered = _in_blocks(clusters.join(sizes, "component"), "component", "docs").join(docs.hint("merge"), "doc_id")
    keys = ["component", "i", "j"]
    links = (clustered.repartition(tasks, *keys).sortWithinPartitions(*keys)
                      .mapInPandas(_by_group(_verified(size, percent), keys), "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "first")
    found = F.coalesce("component", "first")
    return members.join(groups, "first", "left").select("doc_id", "n_shingles", found.alias("component_id"),
                                                        (F.col("doc_id") == found).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
