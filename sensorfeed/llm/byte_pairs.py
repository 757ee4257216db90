"""Byte-level BPE: texts to token ids and back, by a table of merge ranks.

A text is first split into pre-tokens, and each of them is merged on its own: the
two neighbouring tokens whose joined bytes have the lowest rank become one, the
leftmost first among equal ranks, until no joined neighbours are in the table.

The pairs wait in one bucket per rank.  A bitmap in two levels says which buckets hold
anything, so finding the lowest rank costs two find-first-set steps however long the
pre-token is.  Tokens are a linked list over byte positions; a merge changes the pairs
on both sides, and their older entries stay in the buckets until they come up and are
skipped.  The work for a pre-token of n bytes thus grows with n log n at most, also for
a run of a million spaces.

One queue serves all pre-tokens of a block of text that the worker has not met before.  They do
not touch each other, so it makes no difference whose turn it is when their ranks are equal.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split that the rank files of this kind are made for: contractions, words, numbers, signs, white space.
#: Characters that only the newest version of Unicode assigns may be split otherwise by other libraries.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of encoded words that a worker remembers before it starts afresh.
REMEMBERED = 6 << 20
#: Characters of text, in whole texts, that are encoded together; what their merging works on then fits into the cache of a core.
BLOCK = 1 << 15

_BIT = [1 << i for i in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: on each line a token's bytes in Base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Merger:
    """Merges pre-tokens by ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self._none = max(ranks.values()) + 1  # stands between pre-tokens and joins with nothing
        self._step = self._none + 1
        self._joined = {ranks[token[:k]] * self._step + ranks[token[k:]]: rank for token, rank in ranks.items()
                        for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._byte_of = np.full(self._step, 256)
        self._byte_of[self._bytes] = np.arange(256)
        self._byte_pairs = np.full((257, 257), -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._byte_pairs[token[0], token[1]] = rank

    def __call__(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The token ids of each of ``pieces``, as 32-bit integers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths + 1) - lengths  # one place is left free before each piece and after the last
        tokens = np.full(int(lengths.sum()) + len(pieces) + 1, self._none)
        inside = np.ones(len(tokens), dtype=bool)
        inside[starts - 1] = inside[-1] = False
        tokens[inside] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        merged = np.array(self._merge(tokens), dtype=np.int32)
        left = (merged >= 0) & (merged != self._none)
        ids, ends = merged[left].tobytes(), (4 * np.cumsum(left)[starts + lengths - 1]).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge(self, tokens: np.ndarray) -> list[int]:
        """``tokens`` with each merged pair as one token at its first place and -1 at the others."""
        step, rank_of = self._step, self._joined.get
        # the rank of each token joined with its next one; an entry of the queue with another rank is stale
        first = np.append(self._byte_pairs[self._byte_of[tokens[:-1]], self._byte_of[tokens[1:]]], -1)
        by_rank = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
        sorted_ranks = first[by_rank]
        heads, places, wanted = np.flatnonzero(np.diff(sorted_ranks, prepend=-1)), by_rank.tolist(), first.tolist()
        bounds = [*heads.tolist(), len(places)]
        buckets = {rank: places[a:b] for rank, a, b in zip(sorted_ranks[heads].tolist(), bounds, bounds[1:])}
        filled: dict[int, int] = {}  # the bits of the ranks whose buckets hold anything, 256 to a word
        for rank in buckets:
            filled[rank >> 8] = filled.get(rank >> 8, 0) | _BIT[rank & 255]
        words = sum(1 << word for word in filled)  # the bits of the words that are not zero
        after, before, token = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1)), tokens.tolist()
        bucket_of = buckets.get
        while words:
            word = (words & -words).bit_length() - 1
            bits = filled[word]
            lowest = (word << 8) + (bits & -bits).bit_length() - 1
            filled[word] = bits & (bits - 1)
            if not filled[word]:
                words ^= 1 << word
            # nothing is added to this bucket meanwhile: what a merged token joins to is longer and has another rank
            bucket = buckets.pop(lowest)
            bucket.sort()
            joined_right = lowest * step
            waiting = iter(bucket)
            for start in waiting:
                if wanted[start] != lowest:
                    continue
                gone = after[start]
                end = after[start] = after[gone]
                before[end] = start
                token[start] = lowest
                token[gone] = wanted[gone] = -1
                previous = before[start]
                wanted[start] = right = rank_of(joined_right + token[end], -1)
                wanted[previous] = left = rank_of(token[previous] * step + lowest, -1)
                if right >= 0:
                    bucket = bucket_of(right)
                    if bucket:
                        bucket.append(start)
                    else:
                        buckets[right] = [start]
                        filled[right >> 8] = filled.get(right >> 8, 0) | _BIT[right & 255]
                        words |= 1 << (right >> 8)
                if left >= 0:
                    bucket = bucket_of(left)
                    if bucket:
                        bucket.append(previous)
                    else:
                        buckets[left] = [previous]
                        filled[left >> 8] = filled.get(left >> 8, 0) | _BIT[left & 255]
                        words |= 1 << (left >> 8)
                if 0 <= right < lowest or 0 <= left < lowest:  # goes first; the others wait on
                    buckets[lowest] = list(waiting)
                    filled[word] |= _BIT[lowest & 255]
                    words |= 1 << word
        return token


class Encoder:
    """Encodes texts by ``ranks``; made once in each worker."""

    #: A space before something else always starts a pre-token, so what lies between two such places is encoded on its own.
    _cut = re.compile(r" (?=\S)").split
    _more_than_a_space = re.compile(r" (?!\S)").search

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._ranks = ranks
        self._split = regex.compile(split).findall
        self._merge = Merger(ranks)
        self._known: dict[str, bytes] = {}  # ids of pre-tokens
        self._after_space: dict[str, bytes] = {}  # ids of a space and what follows up to the next such place
        self._size = 0

    def _learn(self, pieces: set[str]) -> None:
        """Remember the packed ids of pre-tokens."""
        new = list(pieces.difference(self._known))
        data = list(map(str.encode, new))
        whole = list(map(self._ranks.get, data))
        self._known.update((piece, rank.to_bytes(4, sys.byteorder)) for piece, rank in zip(new, whole, strict=True) if rank is not None)
        rest = [n for n, rank in enumerate(whole) if rank is None]
        if rest:
            self._known.update(zip([new[n] for n in rest], self._merge([data[n] for n in rest]), strict=True))
        self._size += sum(map(len, new))

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self._size > REMEMBERED:
            self._known, self._after_space, self._size = {}, {}, 0
        known, after_space = self._known, self._after_space
        cut = [self._cut(text) if self._more_than_a_space(text) else text.split(" ") for text in texts]
        first = [self._split(words[0]) for words in cut]
        different = set(chain.from_iterable(cut))
        new = different.difference(after_space)
        letters = [word for word in new if word.isalpha()]  # with the space before it, such a word is one pre-token
        others = list(new.difference(letters))
        spaced = [" " + word for word in letters]
        parts = [self._split(" " + word) for word in others]
        self._learn(set(chain(spaced, chain.from_iterable(parts), chain.from_iterable(first))))
        after_space.update(zip(letters, map(known.__getitem__, spaced), strict=True))
        after_space.update(zip(others, [b"".join(map(known.__getitem__, pieces)) for pieces in parts], strict=True))
        self._size += sum(map(len, new))
        ids_of = {word: after_space[word] for word in different}.__getitem__
        out = []
        for words, start in zip(cut, first, strict=True):
            ids = list(map(ids_of, words))
            ids[0] = b"".join(map(known.__getitem__, start))
            out.append(np.frombuffer(b"".join(ids), np.int32))
        return out


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts, together as long as ``BLOCK``; a longer one stands alone."""
    block: list[str] = []
    size = 0
    for value in texts:
        block.append(value.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def encode_text(text: Column, ranks: dict[bytes, int], split: str = SPLIT) -> Column:
    """The token ids of ``text``, an array of integers; a null or empty text has none.

    Strings that look like special tokens are ordinary text.  ``ranks`` has an entry for every single byte.
    """
    made: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(ranks, split))
        rows = [ids for block in _blocks(texts) for ids in made[0](block)]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))

    # so that Spark keeps the ids where they are used more than once, and does not encode again for each use
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null or no ids give no bytes.  An id that is not in the table is an error."""
    made: list[list[bytes]] = []

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        if not made:
            tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                tokens[rank] = token
            made.append(tokens)
        token, ids = made[0].__getitem__, rows.flatten().to_numpy()
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        return pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)
