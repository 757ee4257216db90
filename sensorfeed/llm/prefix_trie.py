"""The trie of conversation prefixes: which beginnings are shared, by how many conversations, and what sharing them saves.

Conversations are sorted by their turns.  Those that begin alike then lie side by side, and
the length of the common beginning of each two neighbours is all that is needed to find them.
The members of a node (a beginning of d turns) reach as far to either side as these
lengths stay at d or more.  A sparse table gives the minimum of any range at once, so every
candidate finds both ends of its members by binary search, on its own, with no stack and no walk along the
trie.  What a node reports about the part of the trie below it are differences of running sums.

A task looks at 4096 successive conversations, and at one more on each side.  Nodes that go on
beyond them are few, at most those on the way to the first and to the last conversation of a block;
their parts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.ordering import in_order
from sensorfeed.workspace import written

BLOCK_BITS = 12
DIGEST_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string")
_PARTS = f"{_NODES}, block long, key string, parent_key string, ends string"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation's turns as digests of 16 bytes in a row, and the number of words in each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    short = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"),
                            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    sequences = short.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        sequences = conversations.where("conv_id is not null").select("conv_id").distinct().join(sequences, "conv_id", "left")
    none = F.array().cast("array<string>")
    return sequences.select("conv_id", F.unhex(F.array_join(F.coalesce("turns.digest", none), "")).alias("path"),
                            F.coalesce("turns.words", F.array().cast("array<long>")).alias("words"))


class RangeMinimum:
    """The minimum of any range of an array, from those of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while 2 << (len(self.tables) - 1) <= len(values):
            last, half = self.tables[-1], 1 << (len(self.tables) - 1)
            self.tables.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), dtype=self.tables[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.tables[k][first[at]], self.tables[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far from ``start`` all common lengths are ``least`` or more; entry i lies between places i and i + 1."""
        at = start.copy()
        for k in range(len(self.tables) - 1, -1, -1):
            table, length = self.tables[k], 1 << k
            begin = at if step > 0 else at - length
            fits = (begin >= 0) & (begin < len(table))
            fits[fits] = table[begin[fits]] >= least[fits]
            at[fits] += step * length
        return at


def _common(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many turns each two neighbouring conversations have in common at their beginning."""
    size = np.diff(offsets)
    shorter = np.minimum(size[:-1], size[1:])
    pair = np.repeat(np.arange(len(shorter)), shorter)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differs = digests[offsets[pair] + turn] != digests[offsets[pair + 1] + turn]
    common = shorter.copy()
    np.minimum.at(common, pair[differs], turn[differs])
    return common


def _prefix_keys(path: bytes) -> np.ndarray:
    """A name for each beginning of a sequence, from none of its turns to all of them."""
    state = md5()
    keys = [state.hexdigest()]
    for i in range(0, len(path), DIGEST_BYTES):
        state.update(path[i:i + DIGEST_BYTES])
        keys.append(state.hexdigest())
    return np.array(keys, dtype=object)


def _block_nodes(key: tuple, rows: pa.Table) -> pa.Table:
    """The nodes whose first member within a block each of its conversations is."""
    block = key[0].as_py()
    rows = rows.sort_by("place")
    inside = np.flatnonzero(rows.column("place").to_numpy() >> BLOCK_BITS == block)
    if not len(inside):
        return pa.table({f.name: pa.array([], f.type) for f in _SCHEMA}, _SCHEMA)
    paths = rows.column("path").to_pylist()
    digests = np.frombuffer(b"".join(paths), dtype=np.dtype((np.void, DIGEST_BYTES)))
    offsets = np.cumsum([0, *[len(p) // DIGEST_BYTES for p in paths]])
    words = np.concatenate([[0], np.cumsum(rows.column("words").combine_chunks().flatten().to_numpy())]).astype(np.int64)

    # common[i] is what conversation i shares with the one before, common[n] what the last one shares with the next block
    common = np.concatenate([[-1], _common(digests, offsets), [-1]])[inside[0]:inside[-1] + 2]
    n, offsets, paths = len(inside), offsets[inside[0]:inside[-1] + 2], paths[inside[0]:inside[-1] + 1]
    size = np.diff(offsets)
    conv = rows.column("conv_id").to_numpy()[inside]
    lengths, smallest = RangeMinimum(common[1:n]), RangeMinimum(conv)
    keys = _prefix_keys(paths[0]), _prefix_keys(paths[-1])

    # each conversation is the first member of the nodes beyond what it shares with the one before
    shared = common[:n].copy()
    shared[0] = -1
    count = size - shared
    first = np.repeat(np.arange(n), count)
    depth = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + shared[first] + 1
    last = lengths.reach(first, depth, 1)

    def name(low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The keys of nodes that go on in another block; None for others."""
        before, after = (low == 0) & (common[0] >= depth), (high == n - 1) & (common[n] >= depth)
        out = np.full(len(low), None, dtype=object)
        for places, table in ((after, keys[1]), (before, keys[0])):
            out[places] = table[depth[places]]
        return out

    def words_before(row: np.ndarray, turn: np.ndarray) -> np.ndarray:
        return words[offsets[row] + turn] - words[offsets[row]]

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    node_key = name(first, last, depth)
    up = np.maximum(depth - 1, 0)
    low, high = lengths.reach(first, up, -1), lengths.reach(first, up, 1)
    parent_key = name(low, high, up)
    parent = smallest.of(low, high)
    no_parent = (depth == 0) | np.array([k is not None for k in parent_key])
    parent_key[depth == 0] = None

    # words from a node on: of all members, without those that an earlier member has in the same place of the trie
    every = np.arange(n)
    total = words_before(every, size)
    own = total - words_before(every, np.maximum(common[:n], 0))
    begins = common[first] < depth  # false only where the node goes on from the block before
    skipped = words_before(first, up)
    members = last - first + 1
    sums, new = running(total), running(own)
    saved = (sums[last + 1] - sums[first] - members * skipped - (new[last + 1] - new[first + 1])
             - np.where(begins, total[first] - skipped, own[first]))
    leaves = running(common[1:] < size)
    branches = np.flatnonzero((size > common[:n]) & (every > 0))
    branches = np.sort(common[branches] * n + branches)
    children = (np.searchsorted(branches, depth * n + last, side="right") - np.searchsorted(branches, depth * n + first, side="right")
                + ((size[first] > depth) & (begins | (common[first] == depth))))

    # members that end at a node come before those that go on, by ascending id
    changes = np.append(np.flatnonzero((common[1:n] != size[1:]) | (size[:-1] != size[1:])) + 1, n)
    ends_text = np.full(len(first), None, dtype=object)
    ends_hash = np.full(len(first), sha256().hexdigest(), dtype=object)
    ended = np.flatnonzero(size[first] == depth)
    for node, a, b in zip(ended, first[ended], changes[np.searchsorted(changes, first[ended], side="right")], strict=True):
        text = ",".join(map(str, conv[a:b].tolist()))
        if node_key[node] is None:
            ends_hash[node] = sha256(text.encode()).hexdigest()
        else:
            ends_text[node] = text
    columns = [smallest.of(first, last), depth, pa.array(parent, mask=no_parent), members, children,
               leaves[last + 1] - leaves[first], saved, ends_hash, np.full(len(first), block), node_key, parent_key, ends_text]
    return pa.table([pa.array(c, f.type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, _SCHEMA, strict=True)], _SCHEMA)


_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                     for name, kind in (field.split() for field in _PARTS.split(", "))])


def _ends_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from sorted parts of the members' ids; one part at a time is in memory."""
    key, state = None, sha256()
    for batch in batches:
        done = []
        for now, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if now != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = now, sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in range(2)], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one of depth 0.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns go by ``turn``, null first, then by role and content;
    a null role or text is an empty one, and repeated rows are repeated turns.  Rows without conv_id belong to no conversation.
    ``conversations`` lists conv_ids that count even without a turn.  No conversation at all gives no node.

    ``conv_id`` and ``parent_conv_id`` are the smallest members of the node and of its parent, ``n_convs`` counts the members,
    ``n_children`` the beginnings one turn longer, ``n_leaves`` the nodes without such at or below this one.  ``saved_tokens`` is
    the number of words at or below it that need not be read again when each beginning is read once.  ``ends_sha256`` stands for the
    members that have no further turn, listed by id.  A conversation's digests, not its texts, lie in one row.
    """
    ordered = in_order(turn_sequences(turns, conversations), [F.col("path"), F.col("conv_id")], "conversations")
    block, within = F.shiftright("place", BLOCK_BITS), F.col("place").bitwiseAND((1 << BLOCK_BITS) - 1)
    blocks = F.array_compact(F.array(block, F.when((within == 0) & (F.col("place") > 0), block - 1),
                                     F.when(within == (1 << BLOCK_BITS) - 1, block + 1)))
    found = written(ordered.withColumn("block", F.explode(blocks)).groupBy("block").applyInArrow(_block_nodes, _PARTS), "trie")
    columns = [field.split()[0] for field in _NODES.split(", ")]

    parts = found.where("key is not null")
    ends = (parts.where("ends is not null").select("key", "ends", "block").repartition("key").sortWithinPartitions("key", "block")
            .select("key", "ends").mapInArrow(_ends_hashes, "key string, ends_sha256 string"))
    split = written(parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS]), "trie-split")
    parents = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    across = (split.join(ends, "key", "left").join(parents, "parent_key", "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

    whole = found.where("key is null")
    # by block as well, so that the children of a common beginning are not all in one task
    nearby = parts.select("block", F.col("key").alias("parent_key")).join(parents, "parent_key")
    below = whole.where("parent_key is not null").drop("parent_conv_id").join(nearby, ["block", "parent_key"])
    return (whole.where("parent_key is null").select(*columns).unionByName(below.select(*columns))
            .unionByName(across.select(*columns)))
