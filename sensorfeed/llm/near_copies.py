"""Near copies: every pair of documents whose word shingles overlap enough, joined into classes.

A document's set holds its distinct runs of ``size`` words.  Two documents link
when the Jaccard similarity of their sets reaches ``threshold``.

The join is exact.  Shingles have one global order: rare ones first, then those
in a table of frequent ones, each by hash.  Two linked documents share a
shingle in their prefixes, the first ``n - ceil(threshold * n) + 1`` shingles.

* If the first shared shingle is rare, it alone is the key under which both are found.
* Otherwise all that they share is frequent, and a single shingle would bring
  together thousands of strangers that quote the same passage.  Their prefixes
  are extended by ``g`` shingles, which guarantees ``g + 1`` shared ones.  Dealt
  into ``g`` colours by hash, two of them have the same colour, so the keys are
  the combinations of two frequent shingles of one colour.

Equal sets become one row before anything is compared.  A group of documents
under one key is first compared with its most central member; pairs within the group
are only compared where that left them in different classes.  So a group of
thousands of near copies costs about one comparison for each member, and a group of
strangers around one passage about none (see ``pairs_across``).  Bounds on
what two sets can share leave out most pairs before any set is fetched: their sizes,
the number of common keys, and a sketch of each set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.components import connected_components
from sensorfeed.llm.frequent import most_frequent
from sensorfeed.llm.textbytes import Words, byte_blocks, mix, shingles
from sensorfeed.workspace import written

#: Shingles found this often in one Arrow batch are counted over the corpus; the most frequent form the table
#: of frequent ones.  The order of shingles follows from it, never the result.
FREQUENT_IN_BATCH = 4
FREQUENT_TABLE = 200_000
SKETCH_WORDS = 8


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    for first, last, data, offsets in byte_blocks(texts, lower=True):
        hashes, bounds = shingles(Words(data, offsets), size)
        for i in range(last - first):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def _set_id(hashes: np.ndarray) -> int:
    """One number for a set of hashes, different for different sets."""
    places = mix(hashes + np.uint64(0x5851F42D4C957F2D))
    return int((places.sum(dtype=np.uint64) ^ np.uint64(len(hashes) * 0x2545F4914F6CDD1D & (2**64 - 1))).view(np.int64))


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether the set has an odd number of hashes there.

    Two sketches differ in no more bits than the sets differ in members.
    """
    odd = np.bincount((hashes % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def set_table(documents: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of every document; equal sets have equal ids."""

    def run(batches):
        for batch in batches:
            sets = [(len(s), _set_id(s), _sketch(s)) for s in _sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64()),
                 pa.array([s[2] for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, sketch array<long>")


def frequent_shingles(documents: DataFrame, size: int = 5) -> np.ndarray:
    """At most ``FREQUENT_TABLE`` of the most frequent shingles of the corpus, as sorted hashes."""

    def run(batches):
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, np.uint64), *_sets(batch.column(0), size)])
            hashes.sort()
            # of equal neighbours, those with enough more behind them
            often = np.unique(hashes[:1 - FREQUENT_IN_BATCH][hashes[FREQUENT_IN_BATCH - 1:] == hashes[:1 - FREQUENT_IN_BATCH]])
            counts = np.searchsorted(hashes, often, side="right") - np.searchsorted(hashes, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)], ["h", "n"])

    counts = documents.select("text").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    top = most_frequent(written(counts, "frequent-shingles"), FREQUENT_TABLE).select("h").toArrow()
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def _pair_keys(hashes: np.ndarray, colours: int) -> np.ndarray:
    """A key for every two hashes of the same colour."""
    colour = mix(hashes ^ np.uint64(colours)) % np.uint64(colours)
    order = np.lexsort((hashes, colour))
    hashes, colour = hashes[order], colour[order]
    found = []
    for step in range(1, len(hashes)):
        same = colour[step:] == colour[:-step]
        if not same.any():
            break
        found.append(mix(hashes[:-step][same] * np.uint64(3) + mix(hashes[step:][same] ^ np.uint64(colours))))
    return np.concatenate(found or [hashes[:0]])


def index_keys(hashes: np.ndarray, frequent: np.ndarray, threshold: float) -> tuple[np.ndarray, int, int]:
    """The keys of a set: two sets at or above ``threshold`` have at least one in common.

    Also returns how many of the keys, the first ones, are single shingles, and
    how many shingles of the set have no such key.
    """
    n = len(hashes)
    if not n:
        return hashes, 0, 0
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
    else:
        common = np.zeros(n, dtype=bool)
    rare = hashes[~common]
    prefix = n - math.ceil(threshold * n - 1e-9) + 1
    keys = [rare[:prefix]]
    if len(rare) < prefix:
        # sizes differ by the threshold at most: a set near the top of its band also takes the keys of the next one
        band = n.bit_length() - 1
        for b in {band, (math.floor(n / threshold + 1e-9)).bit_length() - 1}:
            colours = max(1, 2**b // 8)
            keys.append(_pair_keys(hashes[common][:prefix + colours - len(rare)], colours))
    return np.concatenate(keys), len(keys[0]), n - len(keys[0])


_KEY_FIELDS = ["key", "n", "hidden", "single", "set_id"]
_KEY_ROW = "key long, n int, hidden int, single int, set_id long"


def key_table(documents: DataFrame, frequent: np.ndarray, threshold: float, size: int) -> DataFrame:
    """(key, n, hidden, single, set_id) for every index key of every distinct set of a batch.

    ``single`` is 1 for the key of one shingle, else 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        for batch in batches:
            seen, keys, ns, rests, singles, ids = set(), [], [], [], [], []
            for s in _sets(batch.column(0), size):
                if (i := _set_id(s)) not in seen:
                    seen.add(i)
                    found, alone, hidden = index_keys(s, shared.value, threshold)
                    keys.append(found)
                    singles.append(np.arange(len(found)) < alone)
                    rests.append(hidden)
                    ns.append(len(s))
                    ids.append(i)
            if keys:
                counts = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ns, np.int32), counts)),
                     pa.array(np.repeat(np.array(rests, np.int32), counts)),
                     pa.array(np.concatenate(singles).astype(np.int32)),
                     pa.array(np.repeat(np.array(ids, np.int64), counts))], _KEY_FIELDS)

    return documents.select("text").mapInArrow(run, _KEY_ROW)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of (key, set_id), one for each set under a key that several sets have."""
    last, sent = None, False  # the last row, and whether it has been put out
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        if last is not None:
            columns = [np.concatenate([[x], c]).astype(c.dtype) for x, c in zip(last, columns, strict=True)]
        key, ids = columns[0], columns[-1]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        columns = [c[new] for c in columns]
        group = np.cumsum(np.append(False, columns[0][1:] != columns[0][:-1]))
        several = np.bincount(group)[group] > 1
        out = several.copy()
        out[0] &= not sent
        sent = bool(several[-1]) or (sent and len(several) == 1)
        last = [c[-1] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in columns], _KEY_FIELDS)


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sets reach the threshold."""

    def run(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            good = np.zeros(len(left), dtype=bool)
            for i in range(len(left)):
                x = np.frombuffer(left[i].as_buffer(), np.uint64)
                y = np.frombuffer(right[i].as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good[i] = common >= threshold * (len(both) - common) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good))

    joined = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("x")), "a")
              .join(sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def near_copy_classes(documents: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Each document's class of near copies.

    Returns (doc_id, n_shingles, component_id): the size of the document's set
    and the smallest doc_id it reaches by links, its own if it has none.  A
    text of fewer than ``size`` words has its whole sequence as its one
    shingle; a null or blank text has no shingle and links with nothing, not
    even another blank one.  Further columns are ignored; a null doc_id gives
    a row of its own that links with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    ids = written(set_table(documents, size), "shingle-sets")
    named = ids.where("n_shingles > 0 and doc_id is not null")
    heads = named.groupBy("set_id").agg(F.min("doc_id").alias("head"), F.any_value("sketch").alias("sketch"))

    keys = key_table(documents.where("doc_id is not null"), frequent_shingles(documents, size), threshold, size)
    shared = written(
        keys.repartition("key").sortWithinPartitions("key", "set_id")
        .mapInArrow(_shared_keys, _KEY_ROW), "shared-keys")

    # the set with the most shared keys is nearest to what the others of its group were copied from
    shares = shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("shares"))
    shared = shared.join(shares.join(heads.select("set_id", "sketch"), "set_id"), "set_id")
    centres = shared.groupBy("key").agg(F.max(F.struct("shares", "set_id", "n", "hidden", "sketch")).alias("centre"))
    near = written(_promising(shared.join(centres, "key").where("set_id <> centre.set_id").select(
        F.col("centre.set_id").alias("a"), "single", *[F.col(f"centre.{c}").alias(c) for c in ("n", "hidden", "sketch")],
        F.col("set_id").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("n", "hidden", "sketch")]), threshold), "pairs")
    links = _verified(near, documents, heads, threshold, size)
    classes = connected_components(links)

    members = shared.join(classes.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    across = pairs_across(members, threshold)
    tried = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = written(_promising(across, threshold).join(tried, ["a", "b"], "left_anti"), "pairs")
    more = _verified(rest, documents, heads, threshold, size)

    edges = links.unionByName(more)
    edges = (edges.join(heads.select(F.col("set_id").alias("a"), F.col("head").alias("x")), "a")
             .join(heads.select(F.col("set_id").alias("b"), F.col("head").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    final = connected_components(edges)
    placed = (heads.join(final.withColumnRenamed("id", "head"), "head", "left")
              .select("set_id", F.coalesce("component", "head").alias("component_id")))
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return ids.join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(linked, "doc_id")).alias("component_id"))


def pairs_across(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets under one key that are in different components, for each key they share.

    Two sets that meet under a key of frequent shingles only have no rare one in common, else they meet under that.
    So all their rare shingles differ, which is too many if both have more than their share of what may differ.
    Strangers that quote the same passage are such sets: each meets only those with fewer rare shingles than their share.
    """
    share = (1 - threshold) / (1 + threshold)
    members = members.withColumn("surplus", F.when(F.col("single") == 1, 0.0).otherwise(
        F.col("n") - F.col("hidden") - share * F.col("n")))
    few = F.col("surplus") <= 1e-6
    split = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("surplus").alias("least"))
             .where("low < high and least <= 1e-6"))
    members = members.join(split.select("key"), "key")
    others = members.select("key", F.col("set_id").alias("b"), *[
        F.col(c).alias(f"other_{c}") for c in ("component", "surplus", "n", "hidden", "sketch")])
    members = members.where(few).select("key", "single", F.col("set_id").alias("a"), "component", "surplus", "n", "hidden", "sketch")
    return members.join(others, "key").where(
        (F.col("component") != F.col("other_component")) & (F.col("surplus") + F.col("other_surplus") <= 1e-6)
        & ((F.col("component") < F.col("other_component")) | (F.col("other_surplus") > 1e-6)))


def _needed(n: Column, m: Column, threshold: float) -> Column:
    """How many shingles two sets of these sizes must share to reach the threshold."""
    return threshold / (1 + threshold) * (n + m) - 1e-6


def _promising(common: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that can reach the threshold, from one row for each key that they share."""
    n, m = F.col("n"), F.col("other_n")
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    near = common.where((apart <= n + m - 2 * _needed(n, m, threshold))
                        & (F.least(n, m) >= threshold * F.greatest(n, m) - 1e-6))
    counted = near.groupBy("a", "b", "n", "other_n", "hidden", "other_hidden").agg(F.sum("single").alias("common"))
    return counted.where(F.col("common") + F.greatest("hidden", "other_hidden") >= _needed(n, m, threshold)).select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, heads: DataFrame, threshold: float, size: int) -> DataFrame:
    """The pairs of set ids that reach the threshold, written; sets are built for the documents in question only."""
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()

    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in _sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_id", "hashes"])

    texts = documents.join(heads.join(wanted, "set_id").withColumnRenamed("head", "doc_id"), "doc_id")
    sets = texts.select("set_id", "text").mapInArrow(run, "set_id long, hashes binary")
    return written(_similar(pairs, sets, threshold), "links")
