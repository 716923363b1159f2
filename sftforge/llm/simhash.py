"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

Documents link when their 64-bit fingerprints differ in at most ``d`` bits.
Cut the fingerprint into ``d + 1`` segments laid out in a ring. Of two linked
fingerprints, some segment starts a chain whose first ``l`` segments differ in
at most ``l * d / (d + 1)`` bits, that is in fewer than ``l`` bits, for every
``l``. The first segment is then equal, and of the next two segments at least
two halves are equal. These equal parts make the join keys, so that only
pairs with a viable chain meet.

All tables here grow with the documents, and Spark can't tell how far the keys
of a fingerprint multiply its rows. Joins therefore ask for a merge join:
a broadcast would hold one side whole in the driver's memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of a text; a text without words gives zero."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, stops)]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at : at + 65536], "<u8").view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = 4) -> DataFrame:
    """Columns ``key`` and ``fingerprint`` (the 64 bits as a signed long), a row for each input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in b.column(1).to_pylist()), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values.view(np.int64))], names=["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
        .mapInArrow(run, f"key {kind}, fingerprint long")
        .withColumnRenamed("key", key)
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def chains(max_distance: int) -> list[tuple[list[int], list[int]]]:
    """For each segment that a chain can start at: its join masks and the masks of its growing chains.

    Two fingerprints within ``max_distance`` bits agree on at least one join
    mask, and differ in fewer than ``l`` bits on the ``l``-th chain mask.
    """
    n = max_distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    span = lambda a, b: ((1 << (b - a)) - 1) << a
    segments = [span(a, b) for a, b in itertools.pairwise(cuts)]
    halves = [(span(a, (a + b) // 2), span((a + b) // 2, b)) for a, b in itertools.pairwise(cuts)]
    found = []
    for i in range(n):
        ring = [(i + k) % n for k in range(n)]
        if n == 1:
            masks = [segments[i]]
        elif n == 2:
            masks = [segments[i] | h for h in halves[ring[1]]]
        else:
            second, third = halves[ring[1]], halves[ring[2]]
            masks = [segments[i] | a | b for a, b in [second, *itertools.product(second, third)]]
        found.append((masks, list(itertools.accumulate((segments[k] for k in ring), int.__or__))))
    return found


def spanning_links(values: np.ndarray, chain: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket as all its valid links would.

    Each value is compared with those that no link has reached yet, so the
    result has fewer links than values and memory stays in proportion.
    """
    links, left = [], values.astype(np.uint64)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            apart = left ^ one
            near = np.ones(len(left), bool)
            for length, mask in enumerate(chain[1:-1], 2):
                near &= np.bitwise_count(apart & np.uint64(mask)) < length
            near[near] = np.bitwise_count(apart[near]) <= max_distance
            reached.extend(left[near])
            links.extend((int(one), int(x)) for x in left[near])
            left = left[~near]
    return links


def _bucket_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    rings = chains(max_distance)
    per = len(rings[0][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values, ends = np.asarray(b.column(1).flatten()).view(np.uint64), b.column(1).value_lengths().to_numpy().cumsum()
            links = []
            for k, lo, hi in zip(b.column(0).to_pylist(), [0, *ends[:-1]], ends):
                links += spanning_links(values[lo:hi], rings[k // per][1], max_distance)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return buckets.select("mask", "members").mapInArrow(run, "a long, b long")


def _star_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links for crowded buckets, in time proportional to their size.

    Two values within ``2 r`` bits share a midpoint at most ``r`` bits from
    each, and all values around one midpoint link to each other. For an odd
    distance the midpoint is an edge: a value with one bit left open.
    """
    radius = max_distance // 2
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in itertools.combinations(range(BITS), r)]
    around = values.select("value", F.explode(F.transform(F.lit([_signed(x) for x in flips]), lambda m: F.col("value").bitwiseXOR(m))).alias("middle"))
    keys = ["middle"]
    if max_distance % 2:
        keys.append("open")
        around = around.select("value", "middle", F.explode(F.lit([_signed(1 << b) for b in range(BITS)])).alias("open"))
        around = around.withColumn("middle", F.col("middle").bitwiseAND(F.bitwise_not("open")))
    least = around.groupBy(*keys).agg(F.min("value").alias("a"), F.max("value").alias("top")).filter("a < top").drop("top")
    return around.join(least.hint("merge"), keys).filter("a < value").select("a", F.col("value").alias("b")).distinct()


def near_links(values: DataFrame, max_distance: int = 4, crowded: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``value``) as all links within the distance would.

    Buckets of up to ``crowded`` values are searched pair by pair inside a
    task; the values of larger ones link through shared midpoints.
    """
    masks = [m for ring in chains(max_distance) for m in ring[0]]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(_signed(m))).alias("part")) for i, m in enumerate(masks)])
    rows = values.select("value", F.explode(keys).alias("k")).select("k.mask", "k.part", "value")
    sizes = rows.groupBy("mask", "part").agg(F.count("*").alias("n"))
    shared = stored(rows.join(sizes.filter("n > 1").hint("merge"), ["mask", "part"]), "simhash-buckets")
    small = shared.filter(F.col("n") <= crowded).groupBy("mask", "part").agg(F.collect_list("value").alias("members"))
    large = shared.filter(F.col("n") > crowded).select("value").distinct()
    return _bucket_links(small, max_distance).union(_star_links(large, max_distance)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links that are not the least of their component, each with that least node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        x, y = root[left], root[right]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contracted(links: DataFrame, block: int) -> DataFrame:
    """Links ``node``, ``root`` that connect what ``links`` do, with one per node for each block of rows in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in local_roots(*(table.column(i).to_numpy() for i in range(2)))], names=["node", "root"])

        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= block:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    return links.mapInArrow(run, "node long, root long")


def components(links: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each ``node`` but the least of its component, with that as ``root``.

    Tasks first reduce every block of links to one link per node. Where blocks
    share nodes, rounds follow: all roots of a node link to the least of them,
    and every root gives way to its own. Roots only ever get smaller, and each round is stored.
    """
    links = stored(_contracted(stored(links.select("a", "b"), "component-links"), block), "component-links")
    while True:
        least = stored(links.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("top")), "component-roots")
        later = least.select(F.col("node").alias("root"), F.col("root").alias("next")).hint("merge")
        open_nodes = least.filter("root < top").select("node").union(least.join(later, "root", "left_semi").select("node"))
        if open_nodes.isEmpty():
            return least.select("node", "root")
        others = links.join(least.select("node", F.col("root").alias("least")).hint("merge"), "node").filter("least < root").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hooked = least.select("node", "root").union(others.distinct())
        moved = hooked.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        links = stored(_contracted(stored(moved, "component-links"), block), "component-links")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that links lead to, the row's own
    included. Equal fingerprints collapse first, so copies cost one row each.
    Null, empty and blank texts have fingerprint zero and link like any other;
    repeated rows stay; an empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(near_links(classes.select(F.col("fingerprint").alias("value")), max_distance))
    joined = classes.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    members = joined.select("fingerprint", "root").join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(members.hint("merge"), "fingerprint").select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its near-duplicate group, with all their columns.

    Keys identify documents: where rows repeat a kept key, all of them stay.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_distance)
    kept = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi")
