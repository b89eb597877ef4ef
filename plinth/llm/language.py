"""Language of texts by how well a sample of each language helps to compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LANGUAGE = "lang string, score double, margin double"
_OTHER = re.compile(r"[\W\d_]+")
#: Texts are compressed in parts of this size, so that a long text leans on the samples and not on itself.
_PART = 4000
_LEVEL = 6


def language_samples(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = 16_000, passage_chars: int = 400
) -> dict[str, bytes]:
    """One sample of about ``sample_bytes`` for every language named in ``docs``.

    It is made of passages of ``passage_chars`` from the middle of the texts with
    the smallest hashes, copies counted once.  At most 4 * sample_bytes / passage_chars
    texts a language are used.  NULL texts and languages are left out.
    """
    most = 4 * sample_bytes // passage_chars
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    # Spark cuts the hashes to the first of each language in every task before it shuffles them.
    chosen = known.select("lang", "order").distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    middle = F.greatest(F.lit(1), ((F.length("text") - passage_chars) / 2).cast("int"))
    rows = (
        known.join(F.broadcast(chosen), ["lang", "order"])
        .select("lang", "order", F.substring("text", middle, F.lit(passage_chars)).alias("passage"))
        .distinct()
        .orderBy("lang", "order", "passage")
        .collect()
    )
    samples: dict[str, bytes] = {}
    for row in rows:
        have = samples.get(row["lang"], b"")
        if len(have) < sample_bytes:
            samples[row["lang"]] = have + _letters(row["passage"]) + b" "
    return {lang: sample[:sample_bytes] for lang, sample in samples.items()}


def _letters(text: str) -> bytes:
    return _OTHER.sub(" ", text.lower()).strip().encode("utf-8", "ignore")


def _compressors(samples: Mapping[str, bytes]) -> dict[str, object]:
    import zstandard as zstd

    made = {}
    for lang, sample in sorted(samples.items()):
        settings = zstd.ZstdCompressionParameters.from_level(
            _LEVEL, source_size=_PART, dict_size=len(sample), write_content_size=0, write_checksum=0, write_dict_id=0
        )
        dictionary = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made[lang] = zstd.ZstdCompressor(dict_data=dictionary, compression_params=settings)
    return made


def classify(compressors: Mapping[str, object], text: str | None) -> tuple[str, float, float]:
    """The language with the smallest result, a score, and how much larger the second smallest is."""
    letters = _letters(text or "")
    if not letters or not compressors:
        return UNKNOWN, 0.0, 0.0
    parts = [letters[i : i + _PART] for i in range(0, len(letters), _PART)]
    sizes = sorted((sum(len(c.compress(part)) for part in parts), lang) for lang, c in compressors.items())
    margin = (sizes[1][0] - sizes[0][0]) / sizes[0][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], 0.5 + 0.5 * min(1.0, margin / 0.1), margin


def language(text: Column, samples: Mapping[str, bytes]) -> Column:
    """Language of every whole text as a struct of ``LANGUAGE``; ``und`` for NULL and for texts without a letter.

    ``margin`` is how much larger, as a share, the text becomes with the second
    best language; ``score`` rises with it from 0.5, a tie, to 1.  Ties go to
    the language first in code point order.
    """

    @F.pandas_udf(LANGUAGE)
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(samples)
        for batch in batches:
            yield pd.DataFrame([classify(compressors, text) for text in batch], columns=["lang", "score", "margin"])

    return classified(text)


def drop_unclear(
    docs: DataFrame, samples: Mapping[str, bytes], *, text_col: str = "text", least_margin: float = 0.002, short_chars: int = 100
) -> DataFrame:
    """The documents whose language is known by at least ``least_margin``.

    Texts of up to ``short_chars`` characters are too short for compression to
    tell languages apart surely, so of them only those without a letter go.
    """
    found = docs.withColumn("_language", language(F.col(text_col), samples))
    clear = (F.col("_language.margin") >= least_margin) | (F.length(text_col) <= short_chars)
    return found.where((F.col("_language.lang") != UNKNOWN) & clear).drop("_language")
