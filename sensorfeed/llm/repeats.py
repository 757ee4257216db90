"""Long repeats: every byte that a passage of ``length`` bytes seen earlier in the corpus already covers.

A window is a run of ``length`` bytes of one document.  It is a repeat if the
same bytes also start earlier: in a document with a smaller id, or earlier in
the same one.  All bytes of all repeats can be removed; the first occurrence of
everything stays.

The windows are found by prefix-free parsing, so that highly repetitive text
costs little more than its distinct part:

1. Parse.  Rolling hashes of short runs of bytes act as triggers: the smallest
   hash within a window is its trigger.  Successive windows with the same
   trigger form a phrase.  Where phrases begin depends on the text around them
   only, so repeated text is cut into the same phrases everywhere.
2. Dictionary.  Equal phrases meet in one place, in corpus order.  All windows of
   every later occurrence are repeats.  What remains is each distinct phrase, once.
3. Suffixes.  A window can only recur in another phrase with the same trigger.
   The suffixes of those dictionary phrases are put in order by their first
   ``length`` bytes (by hash: equal ones become neighbours, which is all that is
   needed), and all but the first of equal ones are repeats.

Phrases and suffixes are sorted within partitions by Spark and read as a stream,
so no group is held in memory; equal ones within one Arrow batch are settled
before the shuffle, so a passage in a third of all documents is sent once a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.textbytes import RangeHashes, byte_blocks
from sensorfeed.workspace import written

#: Bytes of a trigger.  Longer ones occur by chance less often, but make more phrases.
TRIGGER_BYTES = 32
_POSITION = np.uint64(2**31 - 1)

_ROW = "trigger long, phrase long, doc_id long, start int, n int"
_FIELDS = ["trigger", "phrase", "doc_id", "start", "n"]


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a block: trigger, phrase hash, document, first window's start and number of windows."""
    size = min(TRIGGER_BYTES, length)
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    ranges = RangeHashes(data)
    grams = ranges.of(slice(0, len(data) - size + 1), slice(size, len(data) + 1))
    low = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width, target = 1, length - size + 1
    while width < target:
        step = min(width, target - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    at = (low & _POSITION).astype(np.int64)
    # windows that lie within one document
    begin, end = offsets[:-1], offsets[1:] - length + 1
    docs = np.flatnonzero(end > begin)
    edges = np.zeros(windows + 1, dtype=np.int8)
    np.add.at(edges, begin[docs], 1)
    np.add.at(edges, end[docs], -1)
    within = np.cumsum(edges[:-1], dtype=np.int8) > 0
    new = within.copy()
    new[1:] &= at[1:] != at[:-1]
    new[begin[docs]] = True
    starts = np.flatnonzero(new)
    doc = np.searchsorted(begin[docs], starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], windows), end[docs][doc])
    n = ends - starts
    return grams[at[starts]], ranges.of(starts, ends + length - 1) ^ n.astype(np.uint64), docs[doc], starts, n


def _joined_runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same windows as fewer rows: one for each unbroken run."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(n, first) if len(first) else n[first]


def _settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One Arrow batch of occurrences, without those that repeat an earlier one of the batch.

    The windows of the latter are known to be repeats; they travel as rows with a negative n.
    """
    trigger, phrase, doc, start, n = (np.concatenate([p[i] for p in parts]) for i in range(5))
    order = np.lexsort((start, doc, phrase))
    trigger, phrase, doc, start, n = (x[order] for x in (trigger, phrase, doc, start, n))
    again = np.zeros(len(phrase), dtype=bool)
    again[1:] = phrase[1:] == phrase[:-1]
    known = _joined_runs(doc[again], start[again], n[again])
    spread = known[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    columns = (np.concatenate([trigger[~again], spread]), np.concatenate([phrase[~again], spread]),
               np.concatenate([doc[~again], known[0]]), np.concatenate([start[~again], known[1]]),
               np.concatenate([n[~again], -known[2]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(columns[2].astype(np.int64)),
         pa.array(columns[3].astype(np.int32)), pa.array(columns[4].astype(np.int32))], _FIELDS)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From occurrences in order of (trigger, phrase, doc_id, start): the repeats, and the phrases to look into.

    ``again`` marks windows that are repeats.  The others are first occurrences of
    a phrase whose trigger also has other phrases.
    """
    carried = None  # the last phrase's first occurrence, and whether it has been put out
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        known = columns[4] < 0
        direct = [c[known] for c in columns]
        columns = [c[~known] for c in columns]
        out = [(direct[2], direct[3], -direct[4], np.ones(len(direct[2]), dtype=bool))]
        if len(columns[0]):
            done = np.zeros(len(columns[0]) + (carried is not None), dtype=bool)
            if carried is not None:
                columns = [np.concatenate([[x], c]).astype(c.dtype) for x, c in zip(carried[0], columns, strict=True)]
                done[0] = carried[1]
            trigger, phrase, doc, start, n = columns
            new_trigger, new = np.ones(len(trigger), dtype=bool), np.ones(len(trigger), dtype=bool)
            new_trigger[1:] = trigger[1:] != trigger[:-1]
            new[1:] = new_trigger[1:] | (phrase[1:] != phrase[:-1])
            heads = np.flatnonzero(new)
            head = np.repeat(heads, np.diff(np.append(heads, len(new))))
            again = (doc != doc[head]) | (start != start[head])
            group = np.cumsum(new_trigger)[heads] - 1
            shared = heads[np.bincount(group)[group] > 1]
            shared_new = shared[~done[shared]]
            out += [(doc[again], start[again], n[again], np.ones(int(again.sum()), dtype=bool)),
                    (doc[shared_new], start[shared_new], n[shared_new], np.zeros(len(shared_new), dtype=bool))]
            last = heads[-1]
            carried = [c[last] for c in columns], bool(done[last] or (len(shared) and shared[-1] == last))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([x[i] for x in out]).astype(kind))
             for i, kind in enumerate((np.int64, np.int32, np.int32, bool))], ["doc_id", "start", "n", "again"])


_FOUND = "doc_id long, start int, n int, again boolean"


def _later_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_later`` for suffixes, each of which is its own trigger."""
    return _later(pa.RecordBatch.from_arrays([b.column(0), *b.columns], _FIELDS) for b in batches)


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, n): ``n`` successive windows from byte ``start`` on are repeats."""

    def parse(batches):
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for first, _, data, offsets in byte_blocks(batch.column(1), lower=False):
                trigger, phrase, doc, start, n = _phrases(data, offsets, length)
                parts.append((trigger, phrase, ids[doc + first], start - offsets[doc], n))
            if parts:
                yield _settled(parts)

    def suffixes(batches):
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, parts = batch.column(0).to_numpy(), []
            spans = batch.column(2)
            for first, last, data, offsets in byte_blocks(batch.column(1), lower=False):
                ranges = RangeHashes(data)
                rows = spans.slice(first, last - first)
                flat = rows.flatten()
                doc = np.repeat(np.arange(last - first), rows.value_lengths().to_numpy())
                start, n = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
                doc, start = np.repeat(doc, n), np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = start + offsets[doc]
                hashes = ranges.of(at, at + length)
                parts.append((hashes, hashes, ids[doc + first], start, np.ones(len(start), dtype=np.int64)))
            if parts:
                yield _settled(parts).select(["trigger", *_FIELDS[2:]])

    parsed = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(parse, _ROW)
    phrases = written(parsed.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc_id", "start")
                      .mapInArrow(_later, _FOUND), "phrases")
    open_ones = phrases.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_open_spans"))
    open_ones = open_ones.withColumnRenamed("doc_id", "_open")
    # a left join with all columns, as in remove_repeats, so that Spark shuffles the texts once for both
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    inner = documents.join(open_ones, F.col("doc_id") == F.col("_open"), "left").select(
        "doc_id", "text", "_open_spans", *others).mapInArrow(suffixes, "trigger long, doc_id long, start int, n int")
    inner = inner.repartition("trigger").sortWithinPartitions("trigger", "doc_id", "start").mapInArrow(_later_suffixes, _FOUND)
    return phrases.where("again").unionByName(inner.where("again")).select("doc_id", "start", "n")


def _without(length: int, as_text: bool):
    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            data = (text or "").encode()
            if found is None or not len(found):
                rows.append((data, len(data), 0, 0))
                continue
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            pairs = np.array([(x["start"], x["n"]) for x in found], dtype=np.int64)
            np.add.at(edges, pairs[:, 0], 1)
            np.add.at(edges, pairs[:, 0] + pairs[:, 1] + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs))
        if as_text:
            rows = [(kept.decode(errors="ignore"), *counts) for kept, *counts in rows]
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeats(documents: DataFrame, length: int = 100, result: str = "repeats", as_text: bool = False) -> DataFrame:
    """``documents`` with a column ``result`` that says what is left of each text.

    It holds ``kept`` (the remaining bytes, or with ``as_text`` their whole characters), ``n_bytes`` (before), ``n_removed`` and
    ``n_spans`` (unbroken removed runs).  A null text counts as empty; a text
    shorter than ``length`` bytes is never touched.  A row without doc_id keeps
    its whole text and is no source of repeats.  Whole-row copies of a document
    count as that one document.  All other columns stay as they are.
    """
    found = repeated_windows(documents, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    found = found.select(F.col("doc_id").alias("_repeats_of"), F.col("spans").alias("_repeat_spans"))
    joined = documents.join(found, F.col("doc_id") == F.col("_repeats_of"), "left")
    cut: Column = _without(length, as_text)(F.col("text"), F.col("_repeat_spans"))
    return joined.withColumn(result, cut).drop("_repeats_of", "_repeat_spans")
