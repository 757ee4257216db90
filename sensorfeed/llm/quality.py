"""Quality filter: how surprising is a text to a language model of trusted text?

The model is an interpolated n-gram model of words with modified Kneser-Ney
smoothing, made of all trusted documents.  The logarithm of a text's probability is
a sum with one weight for each of its n-grams that the model knows.  So the model is a
table of weights, and texts are scored by joining their n-grams with it; only the
weights of the most frequent words and pairs are sent to all tasks.

Texts fall into two halves by their hash, and there is a model of each.  A text is
judged by the model of the other half, which has not seen it or a copy of it.  So every
trusted document teaches a model, and every one helps to set the limit of its language.

There are almost as many n-grams as words.  Spark deals them out by hash, and a row holds
many: all that one block of texts has for one part, as bytes of an array.  To need little
disk, one model is made and used after the other, lessons are read again rather than their
n-grams kept, and large steps run over one share of the n-grams or texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.textbytes import Words, byte_blocks, mix
from sensorfeed.workspace import Scratch, written

ORDER = 3
#: With fewer perplexities than this, their quantile says little, and a language has no limit.
LEAST_FOR_LIMIT = 8
#: So many words and pairs of words, the most frequent ones, are looked up without a join.
FREQUENT = 1_000_000
#: So many shares of the pairs of words are counted one after the other.
SHARES = 4
#: So many shares of the n-grams of full length are weighted one after the other.
LONGEST_SHARES = 6
#: So many shares of the texts to be judged are looked up one after the other.
SEARCHES = 4
#: A task holds about so many n-grams before it deals them out.
GATHERED = 1 << 20
_START, _END = np.uint64(0x1234567), np.uint64(0x7654321)
_ONE = np.uint64(1)


def _token_runs(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, slice]]:
    """Blocks of texts: at each token the hashes of the n-grams that end there, shortest first.

    Start marks stand before every text and an end mark after it.  Also yields where the tokens to be
    predicted are, words and end marks, how many each text has, and which texts these are.
    """
    pad = ORDER - 1
    for first, last, data, offsets in byte_blocks(texts, lower=True):
        words = Words(data, offsets)
        n = len(offsets) - 1
        tokens = np.full(len(words.hashes) + (pad + 1) * n, _START, dtype=np.uint64)
        real = np.zeros(len(tokens), dtype=bool)
        at = np.arange(len(words.hashes)) + np.repeat(np.arange(n), words.counts) * (pad + 1) + pad
        ends = words.bounds[1:] + np.arange(n) * (pad + 1) + pad
        tokens[at], tokens[ends] = words.hashes, _END
        real[at] = real[ends] = True
        runs = [tokens]
        for k in range(1, ORDER):
            longer = runs[-1].copy()
            longer[k:] ^= runs[-1][k - 1:-1] >> _ONE
            runs.append(mix(longer) if k < ORDER - 1 else longer)  # see _weigh
        yield runs, np.flatnonzero(real), words.counts + 1, slice(first, last)


def _bytes(column: np.ndarray) -> bytes:
    """First the lowest bytes of all entries, last the highest, which are much alike and so compress well."""
    return column.view(np.uint8).reshape(len(column), column.itemsize).T.tobytes()


def _array(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _packed(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """The entries of all columns dealt out: one row for each part that has any, with its entries as bytes."""
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    here = np.flatnonzero(np.diff(ends, prepend=0))
    cuts = [(ends[p - 1] if p else 0, ends[p]) for p in here]
    rows: dict[str, list] = {"part": here.tolist()}
    for name, column in columns.items():
        column = column[order]
        rows[name] = [_bytes(column[a:b]) for a, b in cuts]
    return rows


def _unpacked(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, kind), *[_array(row, kind) for row in table[name].to_pylist()]]) for name, kind in kinds.items()]


def _schema(*names: str) -> str:
    return "part long, " + ", ".join(f"{name} binary" for name in names)


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word or pair; n-grams of full length go with the pair they begin with."""
    return keys.view(np.int64) % parts


def _in_share(keys: np.ndarray, share: int, shares: int) -> np.ndarray:
    return (keys >> np.uint64(32)) % np.uint64(shares) == share


def _dealt(pieces: Iterator[tuple[np.ndarray, ...]], parts: int, names: list[str], in_order: bool = False) -> Iterator[pa.RecordBatch]:
    """Pieces of (part, columns...) gathered and dealt out, if asked for in order of the first column."""
    held: list[tuple[np.ndarray, ...]] = []

    def deal() -> pa.RecordBatch:
        part, *columns = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        if in_order:
            order = np.argsort(columns[0])
            part, columns = part[order], [c[order] for c in columns]
        return pa.RecordBatch.from_pydict(_packed(part, parts, dict(zip(names, columns, strict=True))))

    for piece in pieces:
        if len(piece[0]):
            held.append(piece)
        if sum(len(p[0]) for p in held) >= GATHERED:
            yield deal()
    if held:
        yield deal()


@dataclass(frozen=True)
class KneserNey:
    """What each n-gram adds to the log10 probability of a text, and what any token starts from; None without texts.

    ``weights`` has the n-grams that are not in ``frequent``, dealt out to ``parts`` parts.
    """

    weights: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]
    unknown: float | None
    parts: int


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What to take off the count of an n-gram that was seen once, twice or more often, from how many were seen 1 to 4 times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    return [min(max(k - (k + 1) * y * more / here, 0.1), k - 0.1) if here and more else k * 0.5
            for k, here, more in [(1, n1, n2), (2, n2, n3), (3, n3, n4)]]


def _cut(discounts: list[float]) -> Column:
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def _lessons(texts: DataFrame, parts: int, share: int) -> DataFrame:
    """The words of one share of all pairs, dealt out by pair, and the n-gram of full length that ends there."""
    def find(batches):
        def pieces():
            for batch in batches:
                for runs, real, _, _ in _token_runs(batch.column(0)):
                    real = real[_in_share(runs[1][real], share, SHARES)]
                    yield _part(runs[1][real], parts), runs[0][real - 1], runs[0][real], runs[2][real]

        yield from _dealt(pieces(), parts, ["context", "word", "longest"])

    return texts.mapInArrow(find, _schema("context", "word", "longest"))


def _pairs(lessons: pa.Table) -> tuple[np.ndarray, ...]:
    """Of each different pair: hash, first word, second word, number of different words before it, and how often it occurs.

    Last comes how often each n-gram of full length occurs.
    """
    context, word, longest = _unpacked(lessons, context=np.uint64, word=np.uint64, longest=np.uint64)
    _, first, times = np.unique(longest, return_index=True, return_counts=True)
    context, word = context[first], word[first]
    keys, at, which, n = np.unique(mix(word ^ (context >> _ONE)), return_index=True, return_inverse=True, return_counts=True)
    return keys, context[at], word[at], n, np.bincount(which, times, len(keys)).astype(np.int64), times


def _step(seen: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(seen) * 16).astype(np.int64)


def _count_words(lessons: pa.Table) -> pa.Table:
    """What one part of the pairs adds to the counts of words, and (``of`` > 0) to how many n-grams have which count."""
    _, context, word, n, seen, times = _pairs(lessons)
    words, at = np.unique(np.concatenate([word, context]), return_inverse=True)
    second, first = at[:len(word)], at[len(word):]
    size = len(words)
    counts = [np.bincount(second, minlength=size), np.bincount(second, seen, size), np.bincount(first, n, size),
              *[np.bincount(first[chosen], minlength=size) for chosen in (n == 1, n == 2, n > 2)]]
    tallies = [np.unique(c, return_counts=True) for c in (n[n < 5], times[times < 5], _step(seen))]
    of = np.repeat(np.arange(4), [size, *[len(k) for k, _ in tallies]])
    more = np.zeros(len(of) - size, dtype=np.int64)
    columns = [np.concatenate([c.astype(np.int64), more]) for c in counts]
    columns[0][size:] = np.concatenate([c for _, c in tallies])
    keys = np.concatenate([words.view(np.int64), *[k for k, _ in tallies]])
    return pa.table([of, keys, *columns], ["of", "key", "n", "seen", "total", "once", "twice", "more"])


def _count_pairs(lessons: pa.Table) -> pa.Table:
    keys, context, word, n, seen, _ = _pairs(lessons)
    return pa.table([*[c.view(np.int64) for c in (keys, context, word)], n, seen], ["key", "context", "word", "n", "seen"])


def _union(tables: list[DataFrame]) -> DataFrame:
    both = tables[0]
    for more in tables[1:]:
        both = both.unionByName(more)
    return both


def _least_frequent(steps: dict[int, int]) -> int:
    """The lowest step of frequency that still fits into ``FREQUENT``, taken from the top."""
    total, least = 0, 1 << 30
    for step in sorted(steps, reverse=True):
        total += steps[step]
        if total > FREQUENT:
            break
        least = step
    return least


def _weigh(texts: DataFrame, pairs: DataFrame, parts: int, share: int, discounts: list[float], least: int) -> DataFrame:
    """Weights of the pairs of one share and of the n-grams of full length that begin with them.

    These take the probability of their last two words from where that pair is, then meet at the pair they begin with.
    """
    cuts = np.array(discounts)

    def find(batches):
        def pieces():
            for batch in batches:
                for runs, real, _, _ in _token_runs(batch.column(0)):
                    real = real[_in_share(runs[1][real - 1], share, LONGEST_SHARES)]
                    yield _part(runs[1][real], parts), runs[1][real - 1], runs[1][real]

        yield from _dealt(pieces(), parts, ["context", "shorter"])

    def back_off(known: pa.Table, found: pa.Table) -> pa.Table:
        keys, log_p = _unpacked(known, keys=np.uint64, log_p=np.float32)
        context, shorter = _unpacked(found, context=np.uint64, shorter=np.uint64)
        longest, first, n = np.unique(shorter ^ (context >> _ONE), return_index=True, return_counts=True)
        order = np.argsort(keys)
        at = order[np.searchsorted(keys[order], shorter[first])] if len(first) else first
        context = context[first]
        return pa.table(_packed(_part(context, parts), parts, {
            "context": context, "longest": longest, "n": n.astype(np.int32), "log_p": log_p[at]}), schema=dealt)

    def finish(known: pa.Table, found: pa.Table) -> pa.Table:
        keys, own, often = _unpacked(known, keys=np.uint64, weights=np.float32, often=np.bool_)
        here = _in_share(keys, share, LONGEST_SHARES)
        context, longest, n, log_p = _unpacked(found, context=np.uint64, longest=np.uint64, n=np.int32, log_p=np.float32)
        contexts, at = np.unique(context, return_inverse=True)
        total, cut = np.bincount(at, n, len(contexts)), cuts[np.minimum(n, 3) - 1]
        rest = np.bincount(at, cut, len(contexts)) / total
        backed = rest[at] * 10.0 ** log_p
        longer = np.log10((n - cut) / total[at] + backed) - np.log10(backed)
        # a pair counts by itself and as the context of the next word
        both, at = np.unique(np.concatenate([keys[here], contexts]), return_inverse=True)
        weights = np.bincount(at, np.concatenate([own[here], np.log10(rest)]), len(both))
        often = np.bincount(at, np.concatenate([often[here], _step(total) >= least]), len(both)) > 0
        others, values = np.concatenate([both[~often], longest]), np.concatenate([weights[~often], longer])
        order = np.argsort(others)
        rows = [(True, both[often], weights[often]), (False, others[order], values[order])]
        part = (known if known.num_rows else found)["part"][0].as_py()
        return pa.table({"part": [part] * 2, "often": [r[0] for r in rows], "keys": [_bytes(r[1]) for r in rows],
                         "weights": [_bytes(r[2].astype(np.float32)) for r in rows]})

    names = ["context", "longest", "n", "log_p"]
    dealt = pa.schema([("part", pa.int64()), *[(name, pa.binary()) for name in names]])
    found = texts.mapInArrow(find, _schema("context", "shorter"))
    longest = pairs.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(back_off, _schema(*names))
    return pairs.groupBy("part").cogroup(longest.groupBy("part")).applyInArrow(finish, "part long, often boolean, keys binary, weights binary")


def _pack_rows(rows: DataFrame, parts: int, **kinds: type) -> DataFrame:
    """Rows of (keys, ...) dealt out by key."""
    def pack(batches):
        def pieces():
            for batch in batches:
                columns = [batch.column(name).to_numpy(zero_copy_only=False).astype(kind) for name, kind in kinds.items()]
                yield columns[0] % parts, *columns

        yield from _dealt(pieces(), parts, list(kinds), in_order=True)

    return rows.select(*kinds).mapInArrow(pack, _schema(*kinds))


def _weights_of_words(words: DataFrame, unknown: float, least: int, parts: int) -> Iterator[DataFrame]:
    often = F.floor(F.log2(F.greatest("seen", "total")) * 16) >= least
    weight = F.coalesce(F.col("log_p") - unknown, F.lit(0.0)) + F.coalesce("rest", F.lit(0.0))
    for chosen in (True, False):
        rows = words.where(often == chosen).select(F.col("key").alias("keys"), weight.alias("weights"))
        yield _pack_rows(rows, parts, keys=np.int64, weights=np.float32).select("part", F.lit(chosen).alias("often"), "keys", "weights")


def _weights_of_pairs(texts: DataFrame, words: DataFrame, parts: int, discounts: list[float], least: int) -> Iterator[DataFrame]:
    """The log10 probability of each pair's second word after the first, and its weight; one table for each share."""
    backed = F.col("rest") + F.col("log_p")
    log_p = F.log10((F.col("n") - _cut(discounts)) / F.col("total") + F.pow(F.lit(10.0), backed))
    for share in range(SHARES):
        found = _lessons(texts, parts, share).groupBy("part").applyInArrow(_count_pairs, "key long, context long, word long, n long, seen long")
        joined = found.join(words.select(F.col("key").alias("word"), "log_p"), "word").join(
            words.select(F.col("key").alias("context"), "total", "rest"), "context")
        rows = joined.select(F.col("key").alias("keys"), log_p.alias("log_p"), (log_p - backed).alias("weights"),
                             (F.floor(F.log2("seen") * 16) >= least).alias("often"))
        yield _pack_rows(rows, parts, keys=np.int64, log_p=np.float32, weights=np.float32, often=np.bool_)


def train(texts: DataFrame, keep: Scratch | None = None) -> KneserNey:
    """A model of the column ``text``; its table is there as long as those of ``keep``, or else stays."""
    texts, parts = texts.select("text"), _parts(texts)
    keep = keep or Scratch(texts.sparkSession)
    with ExitStack() as stack:
        counted, counts, pairs = (stack.enter_context(Scratch(texts.sparkSession)) for _ in range(3))
        sums = [F.sum(c).alias(c) for c in ("n", "seen", "total", "once", "twice", "more")]
        schema = "of long, key long, n long, seen long, total long, once long, twice long, more long"
        shares = [counted.written(_lessons(texts, parts, share).groupBy("part").applyInArrow(_count_words, schema).groupBy("of", "key").agg(*sums), "ngrams")
                  for share in range(SHARES)]
        words = counts.written(_union(shares).groupBy("of", "key").agg(*sums), "ngrams")
        counted.remove()
        tallies: list[dict[int, int]] = [{} for _ in range(4)]
        for row in words.where("of > 0").select("of", "key", "n").collect():
            tallies[row["of"]][row["key"]] = row["n"]
        for_pairs, for_longest = (_discounts(*[tallies[of].get(k, 0) for k in range(1, 5)]) for of in (1, 2))
        least = _least_frequent(tallies[3])

        words = words.where("of = 0")
        size, total, *few = words.where("n > 0").agg(F.count(F.lit(1)), F.sum("n"), *[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
        if not size:
            return KneserNey(texts.limit(0), (np.zeros(0, np.int64), np.zeros(0, np.float32)), None, parts)
        cut = _cut(_discounts(*few))
        unknown = words.where("n > 0").agg(F.log10(F.sum(cut) / total)).first()[0] - float(np.log10(size + 1))
        rest = F.log10((F.col("once") * for_pairs[0] + F.col("twice") * for_pairs[1] + F.col("more") * for_pairs[2]) / F.col("total"))
        words = words.select("key", "total", "seen", F.when(F.col("n") > 0, F.log10((F.col("n") - cut) / total + 10 ** unknown)).alias("log_p"),
                             F.when(F.col("total") > 0, rest).alias("rest"))

        shorter = pairs.bucketed(_weights_of_pairs(texts, words, parts, for_pairs, least), "ngrams", "part", parts)

        def weights() -> Iterator[DataFrame]:
            yield from _weights_of_words(words, unknown, least, parts)
            counts.remove()
            for share in range(LONGEST_SHARES):
                yield _weigh(texts, shorter, parts, share, for_longest, least)

        table = keep.bucketed(weights(), "weights", "part", parts)
    keys, values = _unpacked(table.where("often").select("keys", "weights").toArrow(), keys=np.int64, weights=np.float32)
    order = np.argsort(keys)
    return KneserNey(table.where("not often").select("part", "keys", "weights"), (keys[order], values[order]), unknown, parts)


def _sums(texts: DataFrame, model: KneserNey, shared: Broadcast) -> DataFrame:
    """The log10 probability ``log_p`` of each text and its number of ``tokens``; ``texts`` has a hash ``_text`` and the text.

    Each task looks the frequent n-grams up itself, in ``shared``, and deals the others out.  There they meet the model's n-grams,
    and what they add goes back to the block of texts that they came from.
    """
    unknown, parts = model.unknown, model.parts

    def look_up(batches):
        keys, weights = shared.value
        block = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def deal():
            part, grams, docs, ids, base, tokens = (np.concatenate(c) for c in zip(*held, strict=True))
            rows = _packed(part, parts, {"grams": grams, "docs": docs})
            n = len(rows["part"])
            own = {"part": block % parts, "grams": b"", "docs": _bytes(np.arange(len(ids), dtype=np.int32)),
                   "sums": _bytes(base), "texts": _bytes(ids), "tokens": _bytes(tokens)}
            rows |= {name: [b""] * n for name in ("sums", "texts", "tokens")}
            return pa.RecordBatch.from_pydict({"block": [block] * (n + 1)} | {name: [*rows[name], own[name]] for name in own})

        texts_held = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for runs, real, n, these in _token_runs(batch.column(1)):
                docs = np.repeat(np.arange(len(n), dtype=np.int32), n)
                before = real[np.cumsum(n) - n] - 1  # the last start mark is a context
                grams = np.concatenate([g for run in runs[:-1] for g in (run[real], run[before])]).view(np.int64)
                owners = np.concatenate([docs, np.arange(len(n), dtype=np.int32)] * (ORDER - 1))
                at = np.searchsorted(keys, grams)
                at[at == len(keys)] = 0
                known = keys[at] == grams if len(keys) else np.zeros(len(grams), dtype=bool)
                base = np.bincount(owners[known], weights[at[known]], len(n)) + n * unknown
                part = np.concatenate([grams[~known] % parts, _part(runs[-2][real - 1], parts)])
                held.append((part, np.concatenate([grams[~known], runs[-1][real].view(np.int64)]),
                             np.concatenate([owners[~known], docs]) + np.int32(texts_held), ids[these], base, n.astype(np.int64)))
                size, texts_held = size + len(part), texts_held + len(n)
                if size >= GATHERED:
                    yield deal()
                    held, size, texts_held, block = [], 0, 0, block + 1
        if held:
            yield deal()

    def add_up(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys, weights = _unpacked(known, keys=np.int64, weights=np.float32)
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
        rows = asked.select(columns).to_pylist()
        for row in rows:
            grams = _array(row.pop("grams"), np.int64)
            if len(grams):
                docs = _array(row["docs"], np.int32)
                at = np.searchsorted(keys, grams)
                at[at == len(keys)] = 0
                found = np.flatnonzero(keys[at] == grams) if len(keys) else np.zeros(0, dtype=np.int64)
                docs, which = np.unique(docs[found], return_inverse=True)
                row["docs"], row["sums"] = _bytes(docs), _bytes(np.bincount(which, weights[at[found]], len(docs)).astype(np.float64))
        return pa.Table.from_pylist(rows, schema=summed)

    def gather(sums: pa.Table) -> pa.Table:
        docs, values, ids, tokens = _unpacked(sums, docs=np.int32, sums=np.float64, texts=np.int64, tokens=np.int64)
        return pa.table({"_text": ids, "log_p": np.bincount(docs, values, len(ids)), "tokens": tokens})

    columns = ["block", "grams", "docs", "sums", "texts", "tokens"]
    summed = pa.schema([("block", pa.int64()), *[(name, pa.binary()) for name in columns[2:]]])
    asked = texts.mapInArrow(look_up, "block long, part long, grams binary, docs binary, sums binary, texts binary, tokens binary")
    sums = model.weights.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        add_up, "block long, docs binary, sums binary, texts binary, tokens binary")
    return sums.groupBy("block").applyInArrow(gather, "_text long, log_p double, tokens long")


def _scores(texts: DataFrame, model: KneserNey, result: str) -> DataFrame:
    """The perplexity of each different text, by its hash ``_text``; the model is not needed any more."""
    texts = texts.toDF("_text", "text")
    shared = texts.sparkSession.sparkContext.broadcast(model.frequent)
    sums = _union([written(_sums(texts.where(F.pmod("_text", F.lit(SEARCHES)) == share), model, shared), "sums") for share in range(SEARCHES)])
    shared.destroy()
    # Copies of a text add up to as many times its sum and its tokens, which is the same perplexity.
    return sums.groupBy("_text").agg(F.pow(F.lit(10.0), -F.sum("log_p") / F.sum("tokens")).alias(result))


def _with_scores(documents: DataFrame, scores: DataFrame, result: str) -> DataFrame:
    return documents.drop(result).withColumn("_text", F.xxhash64("text")).join(scores, "_text", "left").drop("_text")


def perplexities(documents: DataFrame, model: KneserNey, result: str = "perplexity") -> DataFrame:
    """``documents`` with each text's perplexity per token; null where the model has learned nothing.

    A null or blank text is an end mark alone.
    """
    if model.unknown is None:
        return documents.withColumn(result, F.lit(None).cast("double"))
    return _with_scores(documents, _scores(documents.select(F.xxhash64("text"), "text"), model, result), result)


def _by_language(values: dict[str | None, float]) -> Column:
    """The value of each row's ``lang``, or null; a null language is one like others."""
    found = F.when(F.lit(False), F.lit(None).cast("double"))
    for lang, value in values.items():
        found = found.when(F.col("lang").isNull() if lang is None else F.col("lang") == lang, F.lit(float(value)))
    return found


def judge_quality(documents: DataFrame, labels: DataFrame, quantile: float = 0.99, tolerance: float = 1.25) -> DataFrame:
    """``documents`` with ``perplexity``, the ``perplexity_limit`` of their language, and ``keep``.

    ``labels`` has (doc_id, quality, toxic); documents of quality 1 that are not toxic are trusted.
    All of them train the models and all set the limits: the ``quantile`` of their perplexities by
    language, times ``tolerance``.  Documents of a language without a limit, for want of trusted
    documents, are kept.
    """
    trusted = written(labels.where("doc_id is not null and quality = 1 and coalesce(toxic, 0) <> 1").select("doc_id").distinct(), "trusted")
    half = F.xxhash64("text", F.lit(1)).bitwiseAND(1)
    scores = []
    for learned in (0, 1):
        with Scratch(documents.sparkSession) as scratch, Scratch(documents.sparkSession) as taught:
            lessons = documents.where(half == learned).select("doc_id", "text").join(trusted, "doc_id", "left_semi")
            model = train(taught.written(lessons.select("text"), "lessons"), scratch)
            taught.remove()
            if model.unknown is not None:
                others = documents.where(half != learned).select(F.xxhash64("text"), "text")
                scores.append(_scores(others, model, "perplexity"))
    nothing = documents.sparkSession.createDataFrame([], "_text long, perplexity double")
    judged = _with_scores(documents, _union([nothing, *scores]), "perplexity")
    limits = judged.select("doc_id", "lang", "perplexity").join(trusted, "doc_id", "left_semi").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile).alias("limit"), F.count("perplexity").alias("n")).collect()
    limit = _by_language({r["lang"]: r["limit"] * tolerance for r in limits if r["n"] >= LEAST_FOR_LIMIT})
    judged = judged.withColumn("perplexity_limit", limit)
    return judged.withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True)))
