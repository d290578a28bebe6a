"""Near-duplicate documents: an exact similarity join on word shingles.

A document's set holds its distinct shingles (runs of five words, letters A-Z in lower case). Two
documents link when the Jaccard similarity of their sets reaches a threshold. The join works on one
global order of all shingles:

1. Documents with equal sets become one node.
2. Shingles are put in order of how common they are (from a fixed-size table of counts over all
   documents), then by hash. Two similar sets share one of the first shingles of each, so only those are
   matched.
3. In the list of nodes that share such a shingle, each node is first compared with one leader. What
   links is merged; then only nodes of different components are compared. A large group of near copies
   thus costs a few comparisons per copy instead of one for each pair.
4. A pair is counted by vertical partitioning: the range of shingle hashes is cut into fragments, the
   overlap is counted in each fragment on its own, and the counts are summed per pair.

Bounds on the difference of two sets drop most pairs that can't link before step 4: a 512-bit parity of each
set, the number of early shingles that no other node has, and for long sets a parity of as many bits as they
have shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txstream.llm.components import connected_components
from txstream.llm.frequency import frequency_ranks, ranks_of
from txstream.llm.storage import stored
from txstream.llm.words import Words, mix, ngrams, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
FRAGMENT_BITS = 2
PARITY_WORDS = 8
LEADERS = 4
# Lists of more nodes than 2**HOT_RANK choose their leader by an aggregation and a join that Spark can split.
HOT_RANK = 14
# Node ids up to this many (8 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

# Shingles below this place of the global order (17 % of the usual ones) are early.
EARLY = int(0.17 * 2**56)

# Sets of at least this many shingles also have a long parity.
LONG_SET = 512

_PARITIES = [f"parity{i}" for i in range(PARITY_WORDS)]


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    words = Words(batch["text"], fold_case=True)
    for row in range(batch.num_rows):
        yield row, np.unique(ngrams(words.hashes[words.rows[row] : words.rows[row + 1]], size))


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _shingles(size: int) -> Callable:
    return lambda batch: (shingles for _, shingles in _sets(batch, size))


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, packed. ``bits`` is a power of two."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(ranks: np.ndarray, size: int, percent: int) -> Callable:
    """Per document: its node, the size of its set, its first shingles in the global order, its parities."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("firsts", pa.list_(pa.int64()))]
        + [("early", pa.int64()), ("has_all_early", pa.bool_()), ("long_parity", pa.list_(pa.int64()))]
        + [(name, pa.int64()) for name in _PARITIES]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts, nodes, firsts, early, complete, parities, long_parities = [], [], [], [], [], [], []
                for _, shingles in _sets(part, size):
                    n = len(shingles)
                    rank = ranks_of(shingles, ranks).astype(np.uint64)
                    ordered = (rank << np.uint64(56)) | (mix(shingles) >> np.uint64(8))
                    keep = n + (-percent * n // 100) + 1 if n else 0
                    counts.append(n)
                    nodes.append(_node(shingles) if n else None)
                    first = np.partition(ordered, keep - 1)[:keep].view(np.int64) if n else np.empty(0, np.int64)
                    firsts.append(first)
                    early.append(int((first <= EARLY).sum()))
                    complete.append(bool(n and (first > EARLY).any()))
                    parities.append(_parity(shingles, 64 * PARITY_WORDS))
                    long_parities.append(_parity(shingles, 1 << n.bit_length()) if n >= LONG_SET else [])
                columns = np.array(parities).reshape(-1, PARITY_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))]
                    + [pa.array(early, pa.int64()), pa.array(complete), pa.array(long_parities, pa.list_(pa.int64()))]
                    + [pa.array(columns[:, i]) for i in range(PARITY_WORDS)],
                    schema=schema,
                )

    return run


def _fragments(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                nodes, numbers, parts = [], [], []
                for _, shingles in _sets(part, size):
                    node = _node(shingles)
                    cuts = np.searchsorted(shingles >> np.uint64(64 - FRAGMENT_BITS), np.arange(1, 1 << FRAGMENT_BITS))
                    for number, shared in enumerate(np.split(shingles, cuts)):
                        if len(shared):
                            nodes.append(node)
                            numbers.append(number)
                            parts.append(shared.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                    names=["node", "fragment", "shingles"],
                )

    return run


def _can_link(a: str, b: str, percent: int) -> Column:
    """False only where the two sets are shown to differ too much."""
    least_difference = reduce(
        lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in _PARITIES)
    )
    # Where one set has all its early shingles listed, early shingles that only the other has are missing in it.
    unshared = F.when(F.col(f"{b}.has_all_early"), F.col(f"{a}.unshared")).otherwise(0) + F.when(
        F.col(f"{a}.has_all_early"), F.col(f"{b}.unshared")
    ).otherwise(0)
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    most = (sizes[0] + sizes[1]) * (100 - percent)
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (unshared * (100 + percent) <= most) & (least_difference * (100 + percent) <= most)


def _long_difference(a: str, b: str) -> Column:
    """A lower bound on the difference of two long sets; the longer parity is folded to the shorter one's length."""
    shorter = F.least(F.size(a), F.size(b))

    def folded(parity: str) -> Column:
        halves = F.zip_with(F.slice(parity, 1, shorter), F.slice(parity, shorter + 1, shorter), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(parity) > shorter, halves).otherwise(F.col(parity))

    bits = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose similarity reaches ``percent``, from overlaps counted fragment by fragment."""
    parity = nodes.where(F.size("long_parity") > 0)
    seen = pairs.join(parity.select(F.col("node").alias("a"), F.col("long_parity").alias("long_a")), "a", "left").join(
        parity.select(F.col("node").alias("b"), F.col("long_parity").alias("long_b")), "b", "left"
    )
    difference = F.when(F.col("long_a").isNotNull() & F.col("long_b").isNotNull(), _long_difference("long_a", "long_b")).otherwise(0)
    close = difference * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    pairs = stored(seen.where(close).select("a", "b", "n_a", "n_b"), "close-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(wanted.join(nodes, "node").select("doc_id").distinct(), "near-duplicate-ids")
    ids = _small_if_checked(ids)
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    fragments = stored(
        texts.mapInArrow(_fragments(size), "node long, fragment int, shingles array<long>").dropDuplicates(["node", "fragment"]),
        "shingle-fragments",
    )
    first = fragments.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("in_a"))
    second = fragments.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("in_b"))
    overlap = (
        pairs.join(first, "a")
        .join(second, ["b", "fragment"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("shared"))
    )
    return overlap.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _small_if_checked(ids: DataFrame) -> DataFrame:
    """``ids``, a written table, marked to be sent to all tasks if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _lists(nodes: DataFrame) -> DataFrame:
    """``token, node, leader`` for every node that shares one of its first shingles with another node."""
    postings = nodes.select("node", F.explode("firsts").alias("token"))
    # A few orders of nodes, not one per shingle: a group of near copies then agrees on a few leaders.
    choice = F.struct(F.xxhash64("node", F.pmod("token", F.lit(LEADERS))).alias("order"), "node")
    hot = F.shiftright("token", 56) > HOT_RANK
    usual = Window.partitionBy("token")
    small = postings.where(~hot).select(
        "token", "node", F.min(choice).over(usual)["node"].alias("leader"), F.count("*").over(usual).alias("size")
    )
    common = postings.where(hot)
    leaders = common.groupBy("token").agg(F.min(choice)["node"].alias("leader"), F.count("*").alias("size"))
    return small.unionByName(common.join(leaders, "token")).where("size > 1").drop("size")


def near_duplicate_components(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, itself included. Null and
    blank texts have no shingles and link with nothing. Rows with equal texts belong together even where
    their ``doc_id`` is null or repeated; a component without any id has a null ``component_id``. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parities = ", ".join(f"{p} long" for p in _PARITIES)
    sketches = stored(
        docs.mapInArrow(
            _sketch(frequency_ranks(docs, _shingles(size)), size, percent),
            f"doc_id long, n_shingles long, node long, firsts array<long>, early long, has_all_early boolean, long_parity array<long>, {parities}",
        ),
        "shingle-sketches",
    )
    nodes = sketches.where("node is not null").dropDuplicates(["node"])
    lists = stored(_lists(nodes), "shingle-lists")
    shared = lists.where(F.col("token") <= EARLY).groupBy("node").agg(F.count("*").alias("shared"))
    facts = stored(
        nodes.join(shared, "node", "left").select(
            "node", "doc_id", "n_shingles", "has_all_early", (F.col("early") - F.coalesce("shared", F.lit(0))).alias("unshared"), "long_parity", *_PARITIES
        ),
        "shingle-facts",
    )

    with_leader = lists.where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    a, b = facts.alias("a"), facts.alias("b")
    pairs = (
        with_leader.alias("p")
        .join(a, F.col("p.a") == F.col("a.node"))
        .join(b, F.col("p.b") == F.col("b.node"))
        .where(_can_link("a", "b", percent))
        .select("p.a", "p.b", F.col("a.n_shingles").alias("n_a"), F.col("b.n_shingles").alias("n_b"))
    )
    links = stored(_links(stored(pairs, "near-duplicate-pairs"), facts, docs, size, percent), "near-duplicate-links")
    groups = connected_components(links)

    placed = lists.select("token", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_tokens = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(placed.join(open_tokens.select("token"), "token").join(facts.drop("doc_id", "long_parity"), "node"), "open-shingle-lists")
    across = (
        rest.alias("a")
        .join(rest.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.component") < F.col("b.component")) & _can_link("a", "b", percent))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.n_shingles").alias("n_a"), F.col("b.n_shingles").alias("n_b"))
        .distinct()
    )
    across = stored(across, "near-duplicate-pairs")
    if not across.isEmpty():
        more = stored(_links(across, facts, docs, size, percent), "near-duplicate-links")
        groups = connected_components(more.union(groups.select("node", "component")))

    members = sketches.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    least = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``; all columns stay.

    Of rows that repeat an id, one stays. Rows without an id can't be named, so they all stay but for those
    with equal texts, of which one does.
    """
    found = stored(near_duplicate_components(docs, size, percent).select("doc_id", "component_id"), "near-duplicates")
    copies = _small_if_checked(
        stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct(), "near-duplicate-ids")
    )
    repeated = stored(found.groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1").select("repeated_id"), "repeated-ids")
    number = docs["doc_id"].cast("long")
    # Columns are named by their table: the documents may have any others.
    originals = docs.join(copies, number == copies["copy_id"], "left_anti")
    if repeated.isEmpty():
        return originals
    repeated = _small_if_checked(repeated)
    single = originals.join(repeated, number.eqNullSafe(repeated["repeated_id"]), "left_anti")
    several = originals.join(repeated, number.eqNullSafe(repeated["repeated_id"]), "left_semi")
    return (
        single.unionByName(several.where("doc_id is not null").dropDuplicates(["doc_id"]))
        .unionByName(several.where("doc_id is null").dropDuplicates(["text"]))
    )
