"""Similarity join of shingle sets by parity sketches.

A parity sketch is a row of bits in which every shingle flips one, so two
sketches differ in no more bits than the sets do in shingles.  Sets that are
alike enough to be linked differ in at most d shingles, which leaves at least
one of d + 1 segments of the sketch equal: equal segments are the join keys.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.linking import linked_groups, parity_words
from plinth.llm.shingles import Rebuilt, mix, random_words, shingles
from plinth.llm.tables import stored

#: Segments used in each size band.  Of a larger sketch the first ones are; a smaller one is followed by others with new hashes.
SEGMENTS = 44
#: Segments with fewer bits say too little.  By this and ``SEGMENTS``, at most one in twenty million links is missed.
MIN_BITS = 3
SKETCH = "n_shingles bigint, digest binary, words array<bigint>, keys array<bigint>"
_U = np.uint64
_SEEDS = random_words(SEGMENTS, 4)
_CODES = Rebuilt(random_words, 1 << 16, 5)


def band_starts(percent: int) -> list[int]:
    """Least set size of each band.  Sets of ``percent`` likeness are in one band or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


def most_apart(sizes: int, percent: int) -> int:
    """Most shingles that only one of two linked sets has, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def _segment_keys(hashes: np.ndarray, segments: int, band: int) -> np.ndarray:
    """One key for each segment of the parity sketch that holds enough bits."""
    if segments >= SEGMENTS:
        # The hashes are sorted, and so are their segments.
        hashes = hashes[: np.searchsorted(((hashes >> _U(32)) * _U(segments)) >> _U(32), SEGMENTS)]
        at = ((hashes >> _U(32)) * _U(segments)) >> _U(32)
    else:
        seeds = _SEEDS[: -(-SEGMENTS // segments), None]
        hashes = mix(hashes ^ seeds)
        at = ((hashes >> _U(32)) * _U(segments) >> _U(32)) + np.arange(len(seeds), dtype=np.uint64)[:, None] * _U(segments)
        hashes, at = hashes[at < SEGMENTS], at[at < SEGMENTS]
    # A segment has 2^16 bits.  Its key is the XOR of a code for each bit that is set; folded to one word it shows how many are.
    found = np.zeros((2, int(at.max(initial=0)) + 1), np.uint64)
    np.bitwise_xor.at(found[0], at.astype(np.int64), _CODES()[(hashes & _U(0xFFFF)).astype(np.int64)])
    np.bitwise_xor.at(found[1], at.astype(np.int64), _U(1) << (hashes & _U(63)))
    place = np.arange(found.shape[1], dtype=np.uint64) + _U(band << 32)
    return mix(found[0] + mix(place))[np.bitwise_count(found[1]) >= MIN_BITS].view(np.int64)


def sketch(text: Column, size: int, percent: int) -> Column:
    """Struct of ``SKETCH``: number of shingles, digest of the whole set, parity sketch, and its segments in both bands."""
    starts = band_starts(percent)
    # Each band is joined with the next one; the sizes of two linked sets there have at most this sum.
    apart = [most_apart(b + c - 2, percent) for b, c in zip(starts[1:], starts[2:])]

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one in batch:
                found = shingles(one, size)
                band = bisect_right(starts, len(found)) - 1
                keys = [_segment_keys(found, apart[b] + 1, b) for b in (band - 1, band) if b >= 0 and apart[b]]
                rows.append((
                    len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), parity_words(found),
                    np.concatenate(keys) if keys else np.zeros(0, np.int64),
                ))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "words", "keys"])

    return sketches(text)


def similar_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts linked by sharing at least ``percent`` percent of their distinct ``size``-word shingles.

    A to Z count as a to z; a text with fewer words has all of them as its one
    shingle.  Returns one row per row of ``docs``: the id, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached over links.  NULL,
    empty and blank texts have no shingles and are linked with nothing.  Ids are
    bigints; rows that repeat an id should have one text.

    Candidates share a segment of their parity sketches.  Those whose sketches
    differ in more bits than linked sets can are dropped; the rest are compared
    by whole sets.
    """
    sketched = stored(
        docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col), size, percent).alias("s")).select("id", "s.*"), "sketches"
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return linked_groups(sketched, texts, size=size, percent=percent).withColumnRenamed("id", id_col)
