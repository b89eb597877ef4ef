"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A single space between two characters that are not spaces.  U+2581 is how
#: the tokenizer writes a space, so it counts as one here.
_SAFE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
_MARK = "▁"


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a SentencePiece model, read by Spark from any storage."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def token_count(text: Column, model: bytes, *, batch_bytes: int = 4 << 20) -> Column:
    """Number of tokens of ``text`` in a SentencePiece model, as bigint.

    No begin, end or other special tokens are added and nothing is truncated.
    NULL and empty texts have no tokens.  Texts are encoded in groups of about
    ``batch_bytes``, and only lengths leave the task.  A text is split at single
    spaces between words: the model has no piece that reaches from a character
    over a following space, so the parts have together as many tokens as the
    whole, and a part that recurs in the group is encoded once.  Models where
    that does not hold are refused.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in batches:
            lengths: list[int] = []
            group: list[str] = []
            size = 0
            for text in texts:
                value = text.as_py() or ""
                group.append(value)
                size += len(value)
                if size >= batch_bytes:
                    lengths += _lengths(encoder, group)
                    group, size = [], 0
            yield pa.array(lengths + _lengths(encoder, group), pa.int64())

    _encoder(model)
    return count(text)


def _encoder(model: bytes):
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    if any(_MARK in piece.lstrip(_MARK) for piece in pieces) or len(encoder.encode("a  b")) == len(encoder.encode("a b")):
        raise ValueError("this model joins text across spaces, so texts cannot be split there")
    return encoder


def _lengths(encoder, texts: list[str]) -> list[int]:
    parts = [_SAFE_SPACE.split(text) for text in texts]
    distinct = list({part for text in parts for part in text})
    size = dict(zip(distinct, map(len, encoder.encode(distinct, num_threads=1))))
    return [sum(map(size.__getitem__, text)) for text in parts]


def count_tokens(
    docs: DataFrame, model: bytes, *, text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    NULL texts count as empty.  Columns of those names are replaced; all others pass through.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint"),
        "n_tokens": token_count(F.col(text_col), model),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
