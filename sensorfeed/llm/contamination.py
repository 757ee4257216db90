"""Benchmark decontamination: find the documents that contain a benchmark item, whole or nearly so.

A document is looked at through windows of the size of an item, in words.  Each
window has a SimHash fingerprint of its word shingles.  Fingerprints are cut into
blocks; two that differ in at most ``RADIUS`` bits differ in at most
``BLOCK_RADIUS`` bits in one block at least, so a table of all block values that
near to an item's finds every item within the radius.  Those candidates are
compared exactly, by the weighted Jaccard similarity of their shingles.

A window that has no shingle of any item has no similarity to lose, so windows are
only laid where a document and an item share a shingle, in line with it.

A shingle that many items have, such as a common instruction, says little about each of
them and weighs less.  Shingles that no item has take the average weight of the item
they are compared with, so an item is found as well when the benchmark has others like it.
Items of fewer words than a shingle are found as exact sequences of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.textbytes import Words, byte_blocks, shingles

RADIUS = 20
BLOCK_BITS = [10, 9, 9, 9, 9, 9, 9]
BLOCK_RADIUS = RADIUS // len(BLOCK_BITS)
#: Items are searched for in groups of this many, which bounds what each task holds.
ITEM_GROUP = 5000
#: Stands for a null item_id while items are looked for.
NO_ID = -(1 << 63)


def _fingerprint(hashes: np.ndarray, weights: np.ndarray) -> int:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(weights @ (2.0 * bits - 1) > 0).view(np.uint64)[0])


def _blocks(fingerprint: int) -> Iterator[tuple[int, int]]:
    for i, bits in enumerate(BLOCK_BITS):
        yield i, fingerprint & ((1 << bits) - 1)
        fingerprint >>= bits


class ItemIndex:
    """Up to ``ITEM_GROUP`` different benchmark items, ready to be looked for.

    ``common`` has the shingles that more than one item of the whole benchmark has, in order, and ``counts`` how many have them.
    """

    def __init__(self, ids: list[list[int]], texts: pa.Array, size: int, common: np.ndarray, counts: np.ndarray):
        self.size = size
        self.ids, self.sets, self.lengths = [], [], []
        self.short: dict[int, dict[int, list[int]]] = {}  # ids by number of words and hash
        every, place = [], []
        for first, last, data, offsets in byte_blocks(texts, lower=True):
            words = Words(data, offsets)
            hashes, bounds = shingles(words, size)
            sequences: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for i in range(last - first):
                if words.counts[i] >= size:
                    own = hashes[bounds[i]:bounds[i + 1]]
                    every.append(own)
                    place.append(np.stack([np.full(len(own), len(self.ids)), np.arange(len(own))], axis=1))
                    self.ids.append(ids[first + i])
                    self.lengths.append(len(own))
                elif words.counts[i]:
                    n = int(words.counts[i])
                    whole, at = sequences[n] if n in sequences else sequences.setdefault(n, shingles(words, n))
                    self.short.setdefault(n, {}).setdefault(int(whole[at[i]]), []).extend(ids[first + i])
        if not self.ids:
            return
        flat, at = np.concatenate(every), np.concatenate(place)
        order = np.argsort(flat, kind="stable")
        self.postings = at[order]
        self.known, begin = np.unique(flat[order], return_index=True)
        self.begin = np.append(begin, len(flat))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.known >> np.uint64(42)] = True
        self.weights = np.ones(len(self.known))
        self.weights[np.isin(self.known, common)] = 1 / counts[np.isin(common, self.known)]
        self.sets = [np.unique(x) for x in every]
        weights = [self.weight(s, 0.0) for s in self.sets]
        self.totals = [w.sum() for w in weights]
        self.means = [w.mean() for w in weights]
        self.fingerprints = [_fingerprint(s, w) for s, w in zip(self.sets, weights, strict=True)]
        self.table: dict[tuple[int, int], set[int]] = {}
        for item, fingerprint in enumerate(self.fingerprints):
            for block, value in _blocks(fingerprint):
                for flips in range(BLOCK_RADIUS + 1):
                    for bits in combinations(range(BLOCK_BITS[block]), flips):
                        self.table.setdefault((block, value ^ sum(1 << b for b in bits)), set()).add(item)

    def weight(self, hashes: np.ndarray, others: float) -> np.ndarray:
        """Each shingle's weight: 1 shared among the items that have it, and ``others`` if none has."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weights[at], others)

    def similar(self, window: np.ndarray, threshold: float, others: float) -> Iterator[tuple[int, float]]:
        """The items whose fingerprint is within the radius and whose similarity reaches the threshold."""
        weights = self.weight(window, others)
        fingerprint, total = _fingerprint(window, weights), weights.sum()
        near = set().union(*(self.table.get(b, ()) for b in _blocks(fingerprint)))
        for item in near:
            if (self.fingerprints[item] ^ fingerprint).bit_count() <= RADIUS:
                common = weights[np.isin(window, self.sets[item], assume_unique=True)].sum()
                if (score := common / (total + self.totals[item] - common)) >= threshold - 1e-9:
                    yield item, float(score)

    def search(self, hashes: np.ndarray, threshold: float) -> dict[int, tuple[float, int]]:
        """For each item found in a document's shingles: its best similarity and the word where that begins."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        true = self.known[place] == hashes[at]
        windows = set()
        for position, known in zip(at[true].tolist(), place[true].tolist(), strict=True):
            for item, offset in self.postings[self.begin[known]:self.begin[known + 1]].tolist():
                length = self.lengths[item]
                windows.add((max(0, min(position - offset, len(hashes) - length)), length, self.means[item]))
        best: dict[int, tuple[float, int]] = {}
        for start, length, others in sorted(windows):
            for item, score in self.similar(np.unique(hashes[start:start + length]), threshold, others):
                if item not in best or score > best[item][0]:
                    best[item] = score, start
        return best


def _item_shingles(items: DataFrame, size: int) -> DataFrame:
    """(shingle): the distinct shingles of each item, one row for each item that has it."""
    def run(batches):
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for first, last, data, offsets in byte_blocks(batch.column(0), lower=True):
                hashes, bounds = shingles(Words(data, offsets), size)
                found += [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(last - first)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["shingle"])

    return items.select("text").mapInArrow(run, "shingle long")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): each benchmark item that a document contains.

    ``first_word`` and ``n_words`` say where the best match is, in words from 0.  Items with fewer than ``size`` words must be
    there word by word; leave out those too short to mean anything.  Null and blank documents contain nothing, and items
    without a word are in none.  A repeated document or item is reported as often as it is there.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    items = benchmark.where("text is not null").groupBy("text").agg(
        F.collect_list(F.coalesce(F.col("item_id").cast("long"), F.lit(NO_ID))).alias("ids"))
    groups = max(1, -(-items.count() // ITEM_GROUP))
    common = _item_shingles(items, size).groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = spark.createDataFrame([], schema)
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        # of the items of this group only, so no more than they have shingles
        known = common if groups == 1 else common.join(_item_shingles(part, size).distinct(), "shingle")
        hashes, counts = (c.to_numpy() for c in known.select("shingle", "n").toArrow().columns)
        order = np.argsort(hashes.view(np.uint64))
        rows = part.select("ids", "text").toArrow()
        index = ItemIndex(rows.column(0).to_pylist(), rows.column(1).combine_chunks(), size, hashes.view(np.uint64)[order], counts[order])
        if index.ids or index.short:
            found = found.unionByName(_matches(documents, index, threshold, schema))
    return found.withColumn("item_id", F.nullif("item_id", F.lit(NO_ID)))


def _matches(documents: DataFrame, index: ItemIndex, threshold: float, schema: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def long_items(items, words):
        """(document, ids, similarity, first word, number of words) within a block."""
        hashes, bounds = shingles(words, items.size)
        hits = np.concatenate([[0], np.cumsum(items.maybe[hashes >> np.uint64(42)])])
        for i in np.flatnonzero(hits[bounds[1:]] > hits[bounds[:-1]]).tolist():
            for item, (score, start) in items.search(hashes[bounds[i]:bounds[i + 1]], threshold).items():
                yield i, items.ids[item], score, start, items.lengths[item] + items.size - 1

    def short_items(items, words):
        for size, known in items.short.items():
            hashes, bounds = shingles(words, size)
            at = np.flatnonzero(np.isin(hashes, np.array(list(known), dtype=np.uint64)))
            doc = np.searchsorted(bounds, at, side="right") - 1
            enough = words.counts[doc] >= size
            seen = set()
            for i, place in zip(doc[enough].tolist(), at[enough].tolist(), strict=True):
                if (i, int(hashes[place])) not in seen:
                    seen.add((i, int(hashes[place])))
                    yield i, known[int(hashes[place])], 1.0, place - int(bounds[i]), size

    def run(batches):
        items = shared.value
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for first, _, data, offsets in byte_blocks(batch.column(1), lower=True):
                words = Words(data, offsets)
                for search in [long_items] * bool(items.ids) + [short_items] * bool(items.short):
                    for i, same, score, start, length in search(items, words):
                        rows += [(ids[first + i], item, score, start, length) for item in same]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
