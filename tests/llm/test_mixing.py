from __future__ import annotations

from collections import defaultdict

import pytest

from sensorfeed.llm.mixing import PERIOD, fair_period, mix_sources, slot_shares


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1e-9, "b": 1, "c": 1}, {"a": 0, "b": 0},
                                     {f"s{i}": i**2 + 1 for i in range(30)}])
def test_every_source_stays_within_one_block_of_its_share(weights):
    shares = slot_shares(weights, 1000)
    assert sum(shares.values()) == 1000 and min(shares.values()) >= 1
    given = defaultdict(int)
    schedule = fair_period(shares)
    assert [slot for _, _, slot in schedule] == list(range(1000))
    for source, j, slot in schedule:
        assert j == given[source]
        given[source] += 1
        for s, share in shares.items():
            assert abs(given[s] - share * (slot + 1) / 1000) < 1


def test_uneven_sources_keep_their_exact_weights_for_long():
    """Twenty sources of uneven size, and one of a weight far below one slot in a thousand, over 100,000 blocks."""
    weights = {f"s{i}": (i + 1) ** 0.5 * 1.7 ** (i % 7) for i in range(20)} | {"rare": 0.01}
    total = sum(weights.values())
    shares = slot_shares(weights, PERIOD)
    given = dict.fromkeys(weights, 0)
    for source, _, slot in fair_period(shares, {"s19": int(shares["s19"] / 10) + 5}):
        given[source] += 1
        if slot % 50 == 0:
            assert all(abs(n - weights[s] / total * (slot + 1)) < 1 + slot / PERIOD for s, n in given.items())
    assert slot >= 99_999


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["doc_id", "source", "_group", "_row", "_order", "_number", "_source", "_n", "_before", "_slot", "a.b"]
    rows = [(None if i % 2 else i, "s", *[f"{name}{i}" for name in names[2:]]) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"`{name}` string" for name in names[1:]))
    got = mix_sources(made, block_size=7)
    assert got.columns == [*names, "mix_block", "mix_slot", "mix_place"]
    assert sorted(str(tuple(r)[:-3]) for r in got.collect()) == sorted(map(str, rows))


def test_all_documents_are_mixed_in_full_blocks(spark):
    sizes = {"a": 530, "b": 41, None: 207}
    rows = [(i, s, "t", 7) for s, n in sizes.items() for i in range(n)] + [(None, "b", None, None)]
    made = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_slot int")
    found = mix_sources(made, {"a": 0.5, "b": 0.3, "": 0.2}, block_size=10)
    got = found.collect()
    assert found.columns == ["doc_id", "source", "text", "mix_block", "mix_slot", "mix_place"]
    assert sorted(map(str, ((r["doc_id"], r["source"], r["text"]) for r in got))) == sorted(str(r[:3]) for r in rows)
    blocks = defaultdict(list)
    for r in got:
        blocks[r["mix_slot"], r["source"], r["mix_block"]].append(r["mix_place"])
    assert len({slot for slot, _, _ in blocks}) == len(blocks)
    assert sorted(len(b) for b in blocks.values()) == [2, 7] + [10] * 77
    assert all(sorted(b) == list(range(len(b))) for b in blocks.values())
    assert [r["mix_slot"] for r in got] == sorted(r["mix_slot"] for r in got)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
