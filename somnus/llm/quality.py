"""Document quality by attention over passages, learned from document labels.

Only whole documents are labelled, not the passages that make them good or
bad.  Every passage of a text is encoded as a vector of word and character
statistics; a gated attention layer learns which passages decide, and the
attention-weighted mean of the vectors is scored.  Language, source and ids
play no part.

* Null and empty texts are one passage without words.
* Rows without a label are not learned from; without any labelled row every
  score is 0.5.
* Very long texts have more passages, all of them counted.
* Repeated rows and further columns need no special care.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.words import WordRows, kept_by_worker, release_memory

WORDS_PER_PASSAGE = 64
WORD_FEATURES = 9
FEATURES = WORD_FEATURES + 3


def word_features(word: bytes) -> list[float]:
    """Length and make-up of one word."""
    text = word.decode()
    n = len(text)
    letters = sum(map(str.isalpha, text))
    return [
        min(n, 40) / 10,
        letters / n,
        sum(map(str.isdigit, text)) / n,
        letters > 1 and text.isupper(),
        text[0].isupper(),
        letters == 0,
        letters < n and not text[-1].isalnum(),
        text[-1] in ".,",
        n - letters > 1,
    ]


def _features() -> WordRows:
    return WordRows(lambda words: list(map(word_features, words)), WORD_FEATURES)


def encode_passages(text: bytes | None) -> np.ndarray:
    """One row of features for every ``WORDS_PER_PASSAGE`` words of ``text``."""
    words = bytes(text or b"").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    table = kept_by_worker(_features)
    numbers = table.numbers(words)
    starts = np.arange(0, len(words), WORDS_PER_PASSAGE)
    sizes = np.diff(starts, append=len(words))[:, None]
    passage = np.arange(len(words)) // WORDS_PER_PASSAGE
    seen = np.unique(passage << 40 | numbers)
    distinct = np.bincount(seen >> 40, minlength=len(starts))[:, None]
    same = np.append(numbers[1:] == numbers[:-1], False).astype(float)
    means = np.add.reduceat(table.rows[numbers], starts) / sizes
    return np.hstack([means, distinct / sizes, np.add.reduceat(same, starts)[:, None] / sizes, sizes / WORDS_PER_PASSAGE]).astype(np.float32)


class AttentionModel:
    """Gated attention over passages and a logistic score of their weighted mean."""

    def __init__(self, width: int, hidden: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.mean, self.spread = np.zeros(width), np.ones(width)
        self.weights = [draw(0, 0.3, (width, hidden)), draw(0, 0.3, (width, hidden)), draw(0, 0.3, hidden), np.zeros(width), np.zeros(1)]

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        look, gate, attend, score, bias = self.weights
        a, g = np.tanh(x @ look), 1 / (1 + np.exp(-(x @ gate)))
        e = (a * g) @ attend
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        share = e / np.repeat(np.add.reduceat(e, starts), sizes)
        mean = np.add.reduceat(share[:, None] * x, starts)
        return a, g, share, mean, 1 / (1 + np.exp(-np.clip(mean @ score + bias[0], -30, 30)))

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of a good document for each array of passages."""
        if not documents:
            return np.zeros(0)
        sizes = np.array([len(d) for d in documents])
        x = (np.concatenate(documents) - self.mean) / self.spread
        return self._forward(x, np.cumsum(sizes) - sizes, sizes)[-1]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.03, decay: float = 1e-4) -> None:
        """Full-batch gradient descent (Adam) on the log loss."""
        sizes = np.array([len(d) for d in documents])
        starts = np.cumsum(sizes) - sizes
        x = np.concatenate(documents).astype(float)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.spread
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            a, g, share, mean, p = self._forward(x, starts, sizes)
            _, _, attend, score, _ = self.weights
            error = (p - labels) / len(labels)
            of_mean = np.repeat(error[:, None] * score, sizes, axis=0)
            of_share = (of_mean * x).sum(axis=1)
            of_e = share * (of_share - np.repeat(np.add.reduceat(share * of_share, starts), sizes))
            of_hidden = of_e[:, None] * attend
            slopes = [x.T @ (of_hidden * g * (1 - a * a)), x.T @ (of_hidden * a * g * (1 - g)), (a * g).T @ of_e, mean.T @ error, error.sum(keepdims=True)]
            for w, d, m, v in zip(self.weights, slopes, first, second, strict=True):
                d = d + decay * w
                m += 0.1 * (d - m)
                v += 0.01 * (d * d - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def fit(labelled: DataFrame, max_documents: int = 4000, max_bytes: int = 100_000) -> AttentionModel:
    """Learn from ``doc_id, text, quality``.

    At most about ``max_documents`` rows, chosen by a hash of the id, and no
    text over ``max_bytes`` are learned from; this bounds what the driver
    holds.
    """
    known = labelled.where(F.col("quality").isin(0, 1)).where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    share = max_documents / max(1, labelled.where(F.col("quality").isin(0, 1)).count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    encode = F.pandas_udf(lambda texts: texts.map(lambda t: encode_passages(t).ravel()), "array<float>")
    sample = known.where(drawn < share).select("quality", encode(F.col("text").cast("binary")).alias("x")).toPandas()
    model = AttentionModel(FEATURES)
    if len(sample):
        model.fit([np.asarray(x).reshape(-1, FEATURES) for x in sample["x"]], sample["quality"].to_numpy(float))
    return model


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the document is a good one; a column of that name is replaced."""

    @F.pandas_udf("double")
    def score_texts(texts: pd.Series) -> pd.Series:
        release_memory()
        return pd.Series(model.score([encode_passages(t) for t in texts]), dtype=float)

    return docs.withColumn("score", score_texts(F.col("text").cast("binary")))
