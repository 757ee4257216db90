"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit for each language.  Looking up an n-gram
takes the slots its hashes point to and keeps the bits that are set in all of
them: the languages whose training text contains the n-gram.  A text's count for
a language is the number of its n-grams with that bit, less what false positives
would give by chance; the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.llm.textbytes import byte_blocks

UNDETERMINED = "und"
GRAM_BYTES = 4
SLOT_BITS = 20
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_LETTER = regex.compile(r"\p{L}")

# letters in lower case and all bytes of longer characters; everything else separates words
_NORMAL = np.full(256, 32, dtype=np.uint8)
_NORMAL[97:123] = np.arange(97, 123)
_NORMAL[65:91] = np.arange(97, 123)
_NORMAL[128:] = np.arange(128, 256)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: all n-grams, where each text's begin and end among them, and its number of ASCII letters.

    Words are parted by single spaces, and a text has a space on either side.
    """
    for _, _, data, offsets in byte_blocks(texts, lower=False):
        plain = _NORMAL[np.insert(data, np.append(offsets, len(data)), 32)]
        edges = np.append(offsets, len(data)) + np.arange(len(offsets) + 1)
        keep = np.ones(len(plain), dtype=bool)
        keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
        keep[edges] = True
        letters = np.concatenate([[0], np.cumsum((plain > 32) & (plain < 128))])
        place = np.concatenate([[0], np.cumsum(keep)])[edges]
        plain = np.append(plain[keep], np.full(GRAM_BYTES, 32, np.uint8)).astype(np.uint32)
        grams = plain[:-GRAM_BYTES].copy()
        for i in range(1, GRAM_BYTES):
            grams |= plain[i:len(grams) + i] << np.uint32(8 * i)
        begin = place[:-2]
        yield grams, begin, np.maximum(place[1:-1] + 2 - GRAM_BYTES, begin), np.diff(letters[edges])[:-1]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    spread = grams ^ (grams >> np.uint32(15))
    for factor in _FACTORS:
        yield (spread * factor) >> np.uint32(32 - SLOT_BITS)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[g]`` has the bits of up to 64 languages; ``languages`` are in the order of those bits."""

    languages: list[str]
    slots: list[np.ndarray]
    usual: str

    def detect(self, texts: pa.Array) -> pd.DataFrame:
        """``lang_pred`` and ``score`` of each text."""
        counts, totals, letters = [], [], []
        for grams, begin, end, ascii_letters in _grams(texts):
            found = []
            for g, slots in enumerate(self.slots):
                bits = np.bitwise_and.reduce([slots[i] for i in _slots(grams)])
                for k in range(len(self.languages[64 * g:64 * g + 64])):
                    sums = np.zeros(len(bits) + 1, dtype=np.int32)
                    np.cumsum((bits >> slots.dtype.type(k)) & slots.dtype.type(1), out=sums[1:], dtype=np.int32)
                    found.append(sums[end] - sums[begin])
            counts.append(np.array(found).reshape(len(self.languages), len(begin)).T)
            totals.append(end - begin)
            letters.append(ascii_letters)
        if not counts:
            return pd.DataFrame({"lang_pred": pd.Series([], dtype=object), "score": pd.Series([], dtype=float)})
        total = np.maximum(np.concatenate(totals), 1).astype(float)
        lettered = np.concatenate(letters) > 0
        for i in np.flatnonzero(~lettered):
            lettered[i] = bool(_LETTER.search(texts[i].as_py() or ""))
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(total), "score": 0.0})
        chance = np.array([(np.mean((self.slots[i // 64] >> self.slots[i // 64].dtype.type(i % 64)) & 1)) ** len(_FACTORS)
                           for i in range(len(self.languages))])
        share = np.clip((np.concatenate(counts) / total[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
        best = share.argmax(axis=1)
        score = np.where(lettered, share[np.arange(len(best)), best], 0.0)
        names = np.where(score > 0, np.array(self.languages, dtype=object)[best], self.usual)
        return pd.DataFrame({"lang_pred": np.where(lettered, names, UNDETERMINED), "score": score})


def train_filter(documents: DataFrame, sample_per_language: int = 3000, least_share: float = 0.01) -> LanguageFilter:
    """Learn from (doc_id, text, lang); rows where one of them is null take no part.

    From each language about ``sample_per_language`` texts are used, chosen by
    the hash of their doc_id.  An n-gram belongs to a language if at least ``least_share`` of those
    texts contain it, so a few wrong labels or quotations do no harm.
    """
    known = documents.where("doc_id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], [], UNDETERMINED)
    # a hash threshold draws the sample where the text is read; nothing but the sample is sent on
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, sample_per_language / n)))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches):
        for batch in batches:
            langs = batch.column(1).to_pandas()
            code = {k: i for i, k in enumerate(languages)}
            keys, done = [], 0
            for grams, begin, end, _ in _grams(batch.column(0)):
                for b, e in zip(begin, end, strict=True):
                    keys.append(np.unique(grams[b:e]).astype(np.int64) | (code[langs.iat[done]] << 32))
                    done += 1
            key, n = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    counts = known.where(draw).select("text", "lang").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    drawn = {k: min(n, sample_per_language) for k, n in sizes.items()}
    least = F.create_map(*[x for i, k in enumerate(languages) for x in (F.lit(i), F.lit(least_share * drawn[k]))])
    kept = counts.where(F.col("n") >= least[F.shiftright("key", 32).cast("int")]).select("key").toArrow().column(0).to_numpy()
    slots = []
    for g in range(0, len(languages), 64):
        kind = np.dtype(f"uint{max(8, 1 << (min(len(languages) - g, 64) - 1).bit_length())}")
        table = np.zeros(1 << SLOT_BITS, dtype=kind)
        for i in range(g, min(g + 64, len(languages))):
            for at in _slots(kept[kept >> 32 == i].astype(np.uint32)):
                table[at] |= kind.type(1 << (i - g))
        slots.append(table)
    return LanguageFilter(languages, slots, max(languages, key=lambda k: (sizes[k], k)))


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``documents`` with ``lang_pred``, one of the learned languages, and ``score``, from 0 to 1.

    The score is the share of the text's n-grams that the language knows.  A text
    that is null or has no letter is ``und`` with score 0; one whose letters are
    all unknown gets the most common learned language with score 0.  With nothing
    learned, every text is ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return shared.value.detect(pa.array(texts, pa.string(), from_pandas=True))

    return documents.withColumn("_detected", detect("text")).withColumns(
        {"lang_pred": F.col("_detected.lang_pred"), "score": F.col("_detected.score")}).drop("_detected")
