"""Text likelihood under a class-based bigram model.

Words belong to classes.  A text's probability is that of its sequence of classes
times that of each word within its class.  The classes come from exchange
clustering: each unit moves to the class that raises the likelihood of the
training text most, until none wants to move.

The units are the most frequent words, the end of a text, and the rarer words
grouped by their ending.  Then every rarer word moves from its group to the class that fits the
words beside it best, and the model counts all words in their own classes.  A word never
seen has the class of its ending.

The classes of all words are a table as large as the vocabulary.  The most frequent words
travel with the tasks; the others are looked up by a join.  They are rare by
definition, so that join has no hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfeed.llm.frequent import most_frequent
from sensorfeed.llm.textbytes import RangeHashes, Words, byte_blocks
from sensorfeed.workspace import written

CARRIED_WORDS = 400_000
UNIT_WORDS = 1000
ENDINGS = 256
ENDING_WEIGHT = 1.0
END = np.uint64(0x7654321)


def _tokens(texts: pa.Array):
    """Blocks of texts: token hashes with an end mark after each text, the group of each one's ending, and token counts."""
    for _, _, data, offsets in byte_blocks(texts, lower=True):
        words = Words(data, offsets)
        endings = RangeHashes(data).of(np.maximum(words.starts, words.ends - 3), words.ends) % np.uint64(ENDINGS)
        places = np.arange(len(words.hashes)) + np.repeat(np.arange(len(offsets) - 1), words.counts)
        hashes = np.full(len(words.hashes) + len(offsets) - 1, END, dtype=np.uint64)
        groups = np.zeros(len(hashes), dtype=np.int64)
        hashes[places], groups[places] = words.hashes, endings
        yield hashes, groups, words.counts + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; end marks count as a word."""

    def run(batches):
        for batch in batches:
            parts = [(h, g) for h, g, _ in _tokens(batch.column(0))]
            if parts:
                hashes, first, n = np.unique(np.concatenate([h for h, _ in parts]), return_index=True, return_counts=True)
                endings = np.concatenate([g for _, g in parts])[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    counts = texts.select("text").mapInArrow(run, "word long, ending int, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class _Labels:
    """The words that travel with the tasks, each with its count and a label; every other word has the label of its ending."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    labels: np.ndarray
    of_ending: np.ndarray
    size: int  # number of labels
    whole: bool = True  # False if further words have labels of their own in a table

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's count (0 if not carried), its label, and whether it is carried."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        carried = self.words[at] == hashes
        return np.where(carried, self.counts[at], 0), np.where(carried, self.labels[at], self.of_ending[endings]), carried


def _labels(words: np.ndarray, counts: np.ndarray, labels: np.ndarray, of_ending: np.ndarray, size: int, whole: bool = True) -> _Labels:
    order = np.argsort(words)
    return _Labels(words[order], counts[order], labels[order], of_ending, size, whole)


def _before(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The value of the token before each one; before a text comes the end of another."""
    return np.concatenate([values[n[0] - 1:n[0]], values[:-1]])


def _pair_counts(texts: DataFrame, labels: _Labels) -> np.ndarray:
    """How often one label follows another; pairs with a word whose label is in a table only are left to ``_looked_up``."""
    shared = texts.sparkSession.sparkContext.broadcast(labels)

    def run(batches):
        labels = shared.value
        total = np.zeros(labels.size**2, dtype=np.int64)
        for batch in batches:
            for hashes, endings, n in _tokens(batch.column(0)):
                _, label, carried = labels.look_up(hashes, endings)
                code = _before(label, n) * labels.size + label
                total += np.bincount(code if labels.whole else code[carried & _before(carried, n)], minlength=len(total))
        pairs = np.flatnonzero(total)
        for i in range(0, len(pairs), 100_000):
            part = pairs[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["pair", "n"])

    return _matrix(texts.select("text").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")), labels.size)


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    rows = pairs.toArrow()
    matrix = np.zeros(size**2)
    matrix[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return matrix.reshape(size, size)


def _classify_words(texts: DataFrame, units: _Labels, lift: np.ndarray) -> DataFrame:
    """(word, n, class) of every word that is no unit: the class that makes its neighbours in ``texts`` most likely.

    ``units`` has the classes of the units, and ``lift`` says how much likelier a class is after another
    than anywhere.  The ending of a word counts as ``ENDING_WEIGHT`` in favour of the class of that ending,
    which decides for words with few neighbours.
    """
    shared = texts.sparkSession.sparkContext.broadcast(units)
    size = units.size

    def neighbours(batches):
        for batch in batches:
            for hashes, endings, n in _tokens(batch.column(0)):
                _, label, carried = shared.value.look_up(hashes, endings)
                at = np.flatnonzero(~carried)  # never an end mark, so a token follows in the same text
                around = (_before(label, n)[at] * size + label[at + 1]) * size + label[at]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(around.astype(np.int32))], ["word", "around"])

    def choose(batches):
        last = None  # the word at the end of a batch can go on in the next one
        for batch in batches:
            words, around = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(words):
                continue
            first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            n = np.diff(np.append(first, len(words)))
            row = np.repeat(np.arange(len(first)), n) * size
            before, after = (np.bincount(row + c, minlength=len(first) * size).reshape(-1, size)
                             for c in (around // size**2, around // size % size))
            gain, ending, words = before @ lift + after @ lift.T, around[first] % size, words[first]
            if last is not None and last[0][0] == words[0]:
                n[0] += last[1][0]
                gain[0] += last[2][0]
            elif last is not None:
                yield chosen(*last)
            last = words[-1:], n[-1:], gain[-1:], ending[-1:]
            yield chosen(words[:-1], n[:-1], gain[:-1], ending[:-1])
        if last is not None:
            yield chosen(*last)

    def chosen(words, n, gain, ending):
        gain = gain.copy()
        gain[np.arange(len(words)), ending] += ENDING_WEIGHT
        best = gain.argmax(1).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(best)], ["word", "n", "class"])

    around = texts.select("text").mapInArrow(neighbours, "word long, around int")
    return around.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, class int")


def _looked_up(texts: DataFrame, labels: _Labels, classes: DataFrame) -> DataFrame:
    """(doc_id, n, before, class, after) of each token that is not carried, from the table of classes.

    ``n`` is null for a word never seen, which has the class of its ending.  ``before`` and ``after`` are the classes beside
    it; ``after`` is null where the next token is such a one too, which has this pair as its own ``before``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(labels)
    names = ["text_id", "doc_id", "place", "word", "ending", "before", "after"]

    def loose(batches):
        for batch in batches:
            row = 0
            for hashes, endings, n in _tokens(batch.column(2)):
                _, label, carried = shared.value.look_up(hashes, endings)
                at = np.flatnonzero(~carried)
                text = pa.array(row + np.repeat(np.arange(len(n)), n)[at])
                row += len(n)
                before, after = _before(label, n)[at], label[at + 1]
                numbers = [pa.array(at.astype(np.int32)), pa.array(hashes[at].view(np.int64)), pa.array(label[at].astype(np.int32)),
                           pa.array(before.astype(np.int32), mask=~_before(carried, n)[at]),
                           pa.array(after.astype(np.int32), mask=~carried[at + 1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), batch.column(1).take(text), *numbers], names)

    numbered = texts.select(F.monotonically_increasing_id().alias("text_id"), "doc_id", "text")
    tokens = numbered.mapInArrow(loose, "text_id long, doc_id long, place int, word long, ending int, before int, after int")
    found = tokens.join(classes, "word", "left").withColumn("class", F.coalesce("class", "ending"))
    previous = F.lag("class").over(Window.partitionBy("text_id").orderBy("place"))
    return found.select("doc_id", "n", F.coalesce("before", previous).alias("before"), "class", "after")


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, passes: int = 30) -> np.ndarray:
    """The class of each unit, from how often one follows another.

    The likelihood depends on the counts n(c, d) between classes and n(c) of classes
    as sum n(c, d) log n(c, d) - 2 sum n(c) log n(c).  A move changes two rows and two columns.
    """
    size = len(pairs)
    classes = min(classes, size)
    totals = pairs.sum(0)
    order = np.argsort(-totals, kind="stable")
    of = np.empty(size, dtype=np.int64)
    of[order] = np.arange(size) % classes
    member = np.eye(classes)[of]
    between, after, before = member.T @ pairs @ member, pairs @ member, pairs.T @ member
    mass = member.T @ totals
    for _ in range(passes):
        moved = 0
        for unit in order:
            if not totals[unit]:
                continue
            old, row, column, own, n = of[unit], after[unit], before[unit], pairs[unit, unit], totals[unit]
            row, column = row.copy(), column.copy()
            row[old] -= own
            column[old] -= own
            # take the unit out of its class
            between[old] -= row
            between[:, old] -= column
            between[old, old] -= own
            mass[old] -= n
            # what each class would gain with it
            gain = (_xlogx(between + row) - _xlogx(between)).sum(1) + (_xlogx(between + column[:, None]) - _xlogx(between)).sum(0)
            inner = np.diag(between)
            gain += (_xlogx(inner + row + column + own) - _xlogx(inner + row) - _xlogx(inner + column) + _xlogx(inner))
            gain -= 2 * (_xlogx(mass + n) - _xlogx(mass))
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += row
            between[:, new] += column
            between[new, new] += own
            mass[new] += n
            if new != old:
                moved += 1
                of[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if not moved:
            break
    return of


def _lift(between: np.ndarray, mass: np.ndarray, smooth: float = 50.0) -> np.ndarray:
    """How much likelier each class is after another than anywhere, as log10, from the counts of pairs and the mass of classes."""
    mass = mass / mass.sum()
    follow = (between + smooth * mass) / (between.sum(1, keepdims=True) + smooth)
    return np.log10(np.maximum(follow, 1e-300) / np.maximum(mass, 1e-300))


def class_model_scores(documents: DataFrame, training: DataFrame, classes: int = 50) -> DataFrame:
    """Score each document's text with the model learned from ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).  A text has one
    token for each word and one for its end; a null or blank text has the end only.
    ``base_score`` is the log10 probability by word counts alone, each raised by one;
    ``score`` is that of the class model.  Whole-row copies of a document give one
    row, and rows without doc_id none.
    """
    counts = written(word_counts(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = F.col("word") == int(END)
    head = counts.where(~end).orderBy(F.desc("n"), "word").limit(UNIT_WORDS).toArrow()
    ends = counts.where(end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = np.append(head.column(0).to_numpy().view(np.uint64), END)
    number = np.append(head.column(2).to_numpy(), ends)
    size = len(words) + ENDINGS
    pairs = _pair_counts(training, _labels(words, number, np.arange(len(words)), np.arange(len(words), size), size))
    of = exchange_classes(pairs, classes)
    count = int(of.max()) + 1
    member = np.eye(count)[of]
    head_classes, of_ending = of[:len(words)], of[len(words):]

    # every further word by its neighbours
    units = _labels(words, number, head_classes, of_ending, count)
    first_lift = _lift(member.T @ pairs @ member, np.bincount(of, pairs.sum(0) + 1 / size, minlength=count))
    further = written(_classify_words(training, units, first_lift), "word-classes")
    carried = most_frequent(further, CARRIED_WORDS).toArrow()
    labels = _labels(np.append(words, carried.column(0).to_numpy().view(np.uint64)), np.append(number, carried.column(1).to_numpy()),
                     np.append(head_classes, carried.column(2).to_numpy()), of_ending, count, whole=v <= len(words) + carried.num_rows)

    # the model counts all words in their final classes; a word never seen belongs to its ending
    between = _pair_counts(training, labels)
    if not labels.whole:
        rest = _looked_up(training.select(F.lit(0).cast("long").alias("doc_id"), "text"), labels, further)
        codes = F.array(F.col("before") * count + F.col("class"), F.col("class") * count + F.col("after"))
        between += _matrix(rest.select(F.explode(codes).alias("pair")).where("pair is not null").groupBy("pair").agg(
            F.count(F.lit(1)).alias("n")), count)
    mass = np.bincount(head_classes, number + 1.0, minlength=count) + np.bincount(of_ending, minlength=count) / ENDINGS
    for c, raised in further.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        mass[c] += raised
    lift = _lift(between, mass)

    shared = documents.sparkSession.sparkContext.broadcast((labels, lift))
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def totals(batches):
        labels, lift = shared.value
        for batch in batches:
            parts = []
            for hashes, endings, n in _tokens(batch.column(1)):
                counts, label, carried = labels.look_up(hashes, endings)
                gain = lift[_before(label, n), label]
                if not labels.whole:
                    gain[~(carried & _before(carried, n))] = 0
                first = np.cumsum(n) - n
                parts.append((n, np.add.reduceat((counts > 0).astype(np.int64), first),
                              np.add.reduceat(np.log10(counts + 1.0), first), np.add.reduceat(gain, first)))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.ones(batch.num_rows, np.int64))]
                    + [pa.array(np.concatenate([p[i] for p in parts])) for i in range(4)],
                    ["doc_id", "copies", "n_tokens", "n_known", "logs", "gain"])

    whole = documents.mapInArrow(totals, "doc_id long, copies long, n_tokens long, n_known long, logs double, gain double")
    if not labels.whole:
        zero = F.lit(0).cast("long")
        lifts = F.lit(lift.ravel())
        gain = F.get(lifts, F.col("before") * count + F.col("class")) + F.coalesce(
            F.get(lifts, F.col("class") * count + F.col("after")), F.lit(0.0))
        whole = whole.unionByName(_looked_up(documents, labels, further).select(
            "doc_id", zero.alias("copies"), zero.alias("n_tokens"), F.col("n").isNotNull().cast("long").alias("n_known"),
            F.log10(F.coalesce("n", zero) + 1.0).alias("logs"), gain.alias("gain")))
    sums = whole.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "logs", "gain")])
    each = {c: F.col(c) / F.col("copies") for c in ("n_tokens", "n_known", "logs", "gain")}
    base = each["logs"] - each["n_tokens"] * float(np.log10(n + v + 1))
    return sums.select("doc_id", each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
                       F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), (base + each["gain"]).alias("score"))
