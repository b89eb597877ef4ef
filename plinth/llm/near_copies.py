"""Near-duplicate texts by one-permutation minhashing, confirmed on whole shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.linking import linked_groups, parity_words
from plinth.llm.shingles import Rebuilt, mix, random_words, shingles
from plinth.llm.tables import stored

# 64 bands of 8 bins: of pairs with a likeness of 0.8, 8 in a million share no band; of those with 0.5, 78 % share none.
BINS, ROWS = 512, 8
SKETCH = "n_shingles bigint, digest binary, words array<bigint>, keys array<bigint>"
_U = np.uint64
# For each bin the order in which others are asked for a value when it is empty.
_DONORS = Rebuilt(lambda bins: np.argsort(random_words(bins * bins, 2).reshape(bins, bins), axis=1), BINS)
_ASKED = 16  # at once
_EDGES = np.arange(BINS, dtype=np.uint64) << _U(64 - BINS.bit_length() + 1)
_BANDS = random_words(BINS, 3).reshape(-1, ROWS) | _U(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Bucket keys of a shingle set.

    One hash function deals the shingles over bins by its top bits and the
    least hash of each bin is kept.  An empty bin takes the value of the first
    filled bin in its own fixed order, so that sets agree in it as often as in
    any other.  Each run of bins makes one key.
    """
    first = np.searchsorted(hashes, _EDGES)
    filled = np.append(first[1:], len(hashes)) > first
    values = hashes[np.minimum(first, len(hashes) - 1)]
    empty, asked = np.flatnonzero(~filled), 0
    while len(empty):
        donors = _DONORS()[empty, asked : asked + _ASKED]
        able = filled[donors]
        at = able.argmax(axis=1)
        found = able[np.arange(len(empty)), at]
        values[empty[found]] = values[donors[found, at[found]]]
        empty, asked = empty[~found], asked + _ASKED
    bands = mix((mix(values.reshape(-1, ROWS)) * _BANDS).sum(axis=1) + _BANDS[:, 0])
    return bands.view(np.int64)


def sketch(text: Column, size: int) -> Column:
    """Struct of ``SKETCH``: number of shingles, digest of the whole set, parity sketch, bucket keys."""

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one in batch:
                found = shingles(one, size)
                rows.append((
                    len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), parity_words(found),
                    band_keys(found) if len(found) else np.zeros(0, np.int64),
                ))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "words", "keys"])

    return sketches(text)


def near_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near copies of every document.

    Two documents are linked when they share at least ``percent`` percent of
    their distinct ``size``-word shingles, A to Z in lower case; a document
    with fewer words has all of them as its one shingle.  Returns one row per
    row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest
    id that can be reached over links.  Ids are bigints.  NULL, empty and blank texts have no
    shingles and are linked with nothing.  Rows that repeat an id should have
    one text.

    Each bucket gives a star of candidates around one member; see
    :func:`~plinth.llm.linking.linked_groups` for how the rest is searched.
    """
    sketched = stored(
        docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col), size).alias("s")).select("id", "s.*"), "sketches"
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = linked_groups(sketched, texts, size=size, percent=percent)
    return found.withColumnRenamed("id", id_col)
