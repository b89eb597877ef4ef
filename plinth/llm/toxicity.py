"""Toxic sentences found from document labels by multiple-instance learning."""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORES = "score double, start int, end int, sentence_score double"
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct tokens' features."""

    weights: dict[str, float]
    bias: float


def training_sample(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_docs: int = 6000, max_chars: int = 20_000,
) -> DataFrame:
    """At most ``max_docs`` labelled documents of at most ``max_chars`` characters, chosen by a hash of the id.

    Returns ``text`` and ``label``.  Documents without a label or a text are left out.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_docs)
    )
    texts = docs.where(F.length(text_col) <= max_chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Bounded by max_docs rows of two numbers.
    return texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").limit(max_docs).select("text", "label")


def _features(token: str) -> list[str]:
    """The words of a token, each with its first four and five letters, which catch inflected and altered forms."""
    return [f for w in _WORD.findall(token) for f in ((w, w[:4] + "-", w[:5] + "-") if len(w) > 4 else (w,))]


def _text_features(text: str) -> set[str]:
    return {f for token in set(text.lower().split()) for f in _features(token)}


def train(
    sample: pd.DataFrame, *, min_docs: int = 5, rounds: int = 100, decay: float = 1e-5, miss_cost: float = 5.0
) -> ToxicityModel:
    """Fit word weights so that the noisy-or of a document's sentences matches its label.

    A document is toxic unless every sentence is harmless: the chance of that
    is the product of the sentences' chances.  Features are words and word
    beginnings found in at least ``min_docs`` documents and twice as often in
    toxic documents as in others.  A missed toxic document costs ``miss_cost``
    times a false alarm.  Without labels of both kinds the model
    scores every sentence by the share of toxic documents.
    """
    labels = sample["label"].to_numpy(dtype=float)
    if len(labels) == 0 or labels.min() == labels.max():
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4))
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    toxic, seen = Counter(), Counter()
    for text in sample["text"][labels > 0]:
        toxic.update(_text_features(text))
    for text in sample["text"]:
        seen.update(f for f in _text_features(text) if f in toxic)
    usual = 2 * labels.mean() / (1 + labels.mean())  # the share of toxic documents at twice the rate
    features = sorted(f for f, n in toxic.items() if seen[f] >= min_docs and n >= usual * seen[f])
    number = {f: i for i, f in enumerate(features)}
    at, sentence, document = array("q"), array("q"), array("q")
    for d, text in enumerate(sample["text"]):
        for words in _SENTENCE.findall(text.lower()) or [""]:
            known = [number[f] for token in set(words.split()) for f in _features(token) if f in number]
            at.extend(known)
            sentence.extend([len(document)] * len(known))
            document.append(d)
    at, sentence, document = (np.frombuffer(x, np.int64) if x else np.zeros(0, np.int64) for x in (at, sentence, document))
    weights, bias = np.zeros(len(features)), -6.0
    mean, spread = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, rounds + 1):
        odds = bias + np.bincount(sentence, weights[at], len(document))
        harmless = np.bincount(document, np.logaddexp(0, odds), len(labels))  # minus the log of the chance
        pull = np.where(labels > 0, -miss_cost / np.expm1(np.maximum(harmless, 1e-9)), 1.0)
        slope = pull[document] / (1 + np.exp(-odds)) / len(labels)
        gradient = np.append(np.bincount(at, slope[sentence], len(features)) + decay * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({f: w for f, w in zip(features, weights.tolist()) if w}, float(bias))


class TokenOdds(dict):
    """Summed weight of a token's features, worked out once a token; cleared when it has ``most`` tokens."""

    def __init__(self, model: ToxicityModel, most: int = 500_000):
        super().__init__()
        self.weights, self.most = model.weights, most

    def __missing__(self, token: str) -> float:
        if len(self) >= self.most:
            self.clear()
        odds = self[token] = sum([self.weights.get(f, 0.0) for f in _features(token)])
        return odds


def score_text(bias: float, odds_of: TokenOdds, text: str) -> tuple[float, int | None, int | None, float]:
    """Noisy-or of the sentences' chances, and the place and chance of the worst sentence."""
    harmless, worst, place = 0.0, -math.inf, (None, None)
    for m in _SENTENCE.finditer(text):
        odds = bias + sum(map(odds_of.__getitem__, set(m[0].lower().split())))
        harmless += _softplus(odds)
        if odds > worst:
            worst, place = odds, m.span()
    if place[0] is None:
        worst = bias
        harmless = _softplus(bias)
    return -math.expm1(-harmless), *place, -math.expm1(-_softplus(worst))


def _softplus(odds: float) -> float:
    return odds if odds > 30 else math.log1p(math.exp(odds))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of every text with its worst sentence, as a struct of ``SCORES``.

    ``start`` and ``end`` are code points, end exclusive.  NULL and empty texts
    get the score of one sentence without known words, and no place.
    """

    @F.pandas_udf(SCORES)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds_of = TokenOdds(model)
        for batch in batches:
            rows = [score_text(model.bias, odds_of, text or "") for text in batch]
            frame = pd.DataFrame(rows, columns=["score", "start", "end", "sentence_score"])
            yield frame.astype({"start": "Int32", "end": "Int32"})

    return scores(text)
