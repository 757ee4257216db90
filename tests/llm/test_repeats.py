from __future__ import annotations

import pytest

from sensorfeed.llm.repeats import remove_repeats
from tests.llm.made_texts import corpus


def expected_remains(rows, length):
    """Every window looked up among all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), runs)
    return out


@pytest.mark.parametrize(("seed", "length"), [(3, 100), (4, 40)])
def test_what_is_left_equals_a_look_at_every_window(spark, seed, length):
    rows = corpus(seed)
    made = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
           for r in remove_repeats(made, length).select("doc_id", "repeats.*").collect()}
    assert got == expected_remains(rows, length)


def test_empty_table_copied_rows_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "ä" * 30 + "".join(chr(65 + i % 50) for i in range(120))
    rows = [(None, text), (5, text), (5, text), (6, "b" + text)]
    got = remove_repeats(spark.createDataFrame(rows, schema), as_text=True).select("doc_id", "repeats.kept").collect()
    assert sorted(map(tuple, got), key=str) == [(5, text), (5, text), (6, "b"), (None, text)]
