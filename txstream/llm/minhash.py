"""Near-duplicate documents by MinHash bands, with sequential Bayesian verification of the candidates.

A document's set holds its distinct shingles (runs of three words, letters A-Z in lower case). Documents link
when the Jaccard similarity of their sets reaches a threshold.

1. Documents with equal sets become one node. A node's signature holds the minima of ``HASHES`` hash functions
   over its set; runs of ``BAND_ROWS`` minima are its bands.
2. Nodes that share a band are candidates. A band's nodes are first compared with one leader only: the node that
   shares bands with most others, which is the middle of a group of near copies. What links is merged, and then
   only nodes of different components are compared.
3. Signatures are compared in batches of 64 minima. After each batch a pair is dropped if, given the matches so
   far, the posterior probability of a sufficient similarity is below ``MISS``.
4. Pairs that survive all batches are verified exactly: first by a bound on the difference of the two sets, from
   whether an odd number of shingles falls on each of 512 bits; then on the full sets.

A pair at the threshold shares no band with probability 3e-7; every other link is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txstream.llm.components import connected_components
from txstream.llm.storage import stored
from txstream.llm.words import Words, mix, ngrams, text_slices

SHINGLE_WORDS = 3
MIN_SIMILARITY_PERCENT = 85
HASHES = 192
BAND_ROWS = 6
MISS = 1e-6

# Signatures keep the last four bits of each minimum: four numbers of 64 bits for a batch of 64 minima.
BATCH = 64
KEPT_BITS = 4
BATCHES = HASHES // BATCH

PARITY_BITS = 512

# Shingles hashed at once, to bound working memory for long texts.
BLOCK = 512

_random = np.random.default_rng(19970723)
_FACTORS = _random.integers(0, 2**31, size=(HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, size=(HASHES, 1), dtype=np.uint32)
_IN_BAND = _random.integers(1, 2**63, size=BAND_ROWS, dtype=np.uint64) | np.uint64(1)

_SIGNS = [f"signs{i}" for i in range(BATCHES * KEPT_BITS)]
_PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as 64-bit hashes."""
    words = Words(texts, fold_case=True)
    for first, last in zip(words.rows[:-1], words.rows[1:], strict=True):
        yield np.unique(ngrams(words.hashes[first:last], size))


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), BLOCK):
        np.minimum(least, (short[start : start + BLOCK] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    bands = (least.reshape(-1, BAND_ROWS).astype(np.uint64) * _IN_BAND).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _signs(least: np.ndarray) -> np.ndarray:
    bits = (least.reshape(BATCHES, 1, BATCH) >> np.arange(KEPT_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=-1).view(np.int64).ravel()


def _parity(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts, nodes, bands, signs = [], [], [], []
                for shingles in _sets(part["text"], size):
                    counts.append(len(shingles))
                    nodes.append(_node(shingles) if len(shingles) else None)
                    least = minima(shingles)
                    bands.append(_bands(least))
                    signs.append(np.concatenate([_signs(least), _parity(shingles)]))
                columns = np.array(signs).reshape(-1, len(_SIGNS + _PARITY))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
                    + [pa.array(columns[:, i]) for i in range(columns.shape[1])],
                    names=["doc_id", "n_shingles", "node", "bands", *_SIGNS, *_PARITY],
                )

    return run


def _full_sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [s for s in _sets(part["text"], size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    names=["node", "shingles"],
                )

    return run


def matches_needed(percent: int, miss: float = MISS) -> list[int]:
    """After each batch, the fewest matching minima with which a pair stays in.

    With fewer, the posterior probability that the similarity reaches ``percent`` is below ``miss``; every
    similarity is equally likely beforehand. Minima that differ still match in their kept bits by chance.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    chance = similarity + (1 - similarity) / 2**KEPT_BITS
    needed = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(seen + 1)[:, None]
        log = matches * np.log(chance) + (seen - matches) * np.log1p(-chance)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = density[:, similarity >= percent / 100].sum(axis=1) / density.sum(axis=1)
        needed.append(int(np.argmax(posterior >= miss)))
    return needed


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether a pair stays in after every batch and can't differ too much. Spark stops at the first condition that fails."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    stays = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    matches = F.lit(0)
    for batch, needed in enumerate(matches_needed(percent)):
        differs = F.lit(0).cast("long")
        for name in _SIGNS[batch * KEPT_BITS : (batch + 1) * KEPT_BITS]:
            differs = differs.bitwiseOR(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")))
        matches = matches + BATCH - F.bit_count(differs)
        stays = stays & (matches >= needed)
    difference = F.lit(0)
    for name in _PARITY:
        difference = difference + F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")))
    return stays & (difference * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets reach ``percent``, written as a table."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(wanted.join(nodes, "node").select(F.col("doc_id").alias("id")).distinct(), "minhash-survivors")
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    sets = stored(texts.mapInArrow(_full_sets(size), "node long, shingles array<long>"), "minhash-sets")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    links = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
        .where(shared * 100 >= (F.size("in_a") + F.size("in_b") - shared) * percent)
    )
    return stored(links.select("a", "b").distinct(), "minhash-links")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose nodes are in different components."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def similar_nodes(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, component`` for every node that links with another."""
    postings = nodes.select("node", F.explode("bands").alias("band"))
    several = postings.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(postings.join(stored(several, "minhash-bands"), "band"), "minhash-postings")
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    leaders = shared.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    led = shared.join(stored(leaders, "minhash-leaders"), "band").where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()

    def plausible(pairs: DataFrame) -> DataFrame:
        facts = nodes.drop("doc_id", "bands")
        both = pairs.alias("p").join(facts.alias("a"), F.col("p.a") == F.col("a.node")).join(facts.alias("b"), F.col("p.b") == F.col("b.node"))
        return both.where(_plausible("a", "b", percent)).select("p.a", "p.b")

    pairs = stored(plausible(led), "minhash-pairs")
    # One leader for each node merges most groups; only what is still apart needs the others.
    first = stored(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "minhash-first-pairs")
    links = _verified(first, nodes, docs, size, percent)
    groups = connected_components(links)
    rest = stored(_apart(pairs.join(first, ["a", "b"], "left_anti"), groups), "minhash-pairs")
    if not rest.isEmpty():
        links = links.union(_verified(rest, nodes, docs, size, percent))
        groups = connected_components(links)

    placed = shared.select("band", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsure = stored(placed.join(stored(apart.select("band"), "minhash-open-bands"), "band").join(nodes.drop("doc_id", "bands"), "node"), "minhash-open-postings")
    across = (
        unsure.alias("a")
        .join(unsure.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component")) & _plausible("a", "b", percent))
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        .distinct()
    )
    tested = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = stored(across.join(tested, ["a", "b"], "left_anti"), "minhash-pairs")
    if across.isEmpty():
        return groups
    return connected_components(links.union(_verified(across, nodes, docs, size, percent)))


def minhash_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, itself included, and ``kept``
    marks the document that has it. Null and blank texts have no shingles and link with nothing. A text of fewer
    than ``size`` words is one shingle. Rows with equal texts belong together even where their ``doc_id`` is null
    or repeated; where a component has no id at all, ``component_id`` is null and all its rows are kept. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signs = ", ".join(f"{name} long" for name in _SIGNS + _PARITY)
    sketches = stored(docs.mapInArrow(_sketch(size), f"doc_id long, n_shingles long, node long, bands array<long>, {signs}"), "minhash-sketches")
    nodes = stored(sketches.where("node is not null").dropDuplicates(["node"]), "minhash-nodes")
    groups = similar_nodes(nodes, docs, size, percent)

    # Written tables in between leave the joins free to split a component or a text that very many rows share.
    copies = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    named = stored(copies.join(groups, "node", "left").where("component is not null or n > 1").withColumn("component", F.coalesce("component", "node")), "minhash-named")
    least = stored(named.groupBy("component").agg(F.min("least").alias("component_id")), "minhash-least")
    names = stored(named.join(least, "component").select("node", "component_id"), "minhash-names")
    found = sketches.select("doc_id", "n_shingles", "node").join(names, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def without_minhash_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the rows whose id isn't the least of their component; all columns stay, rows without an id too."""
    copies = minhash_components(docs, size, percent).where("not kept and doc_id is not null").select(F.col("doc_id").alias("copied id")).distinct()
    return docs.join(copies, F.col("doc_id").cast("long") == F.col("copied id"), "left_anti")
