"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word in a language is the sum over every way of cutting
it into pieces, which a forward pass over its characters adds up; a text is
the product of its words.  Words are scored once per worker.

* Texts that are null or have no letter are ``und``, with score 0.
* Ties go to the language that comes first in the alphabet.
* Repeated rows, very long texts, words and further columns need no special
  care; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.columns import with_results
from somnus.llm.words import WordRows, kept_by_worker, release_memory

WORD_START = "▁"
TEXTS_AT_ONCE = 100
#: Signs such as fractions and Roman numerals, which regular expressions count among word characters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
#: Runs of letters; longer ones are cut, which keeps probabilities within the range of floats.
_runs = re.compile(rf"[^\W\d_{''.join(c for c in NUMERALS if c <= '\uffff')}]{{1,32}}").findall
_beyond_16_bits = re.compile("[\U00010000-\U0010ffff]").sub


def _words(text: str) -> list[str]:
    """The words of ``text``.

    Numerals beyond 16 bits are blanked first: in the pattern, they would be
    compared one by one with every letter.
    """
    return _runs(_beyond_16_bits(lambda c: " " if c[0] in NUMERALS else c[0], text))


class PieceModel:
    """Piece probabilities of each language over one vocabulary."""

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        self.languages = languages
        unknown = probabilities.min(axis=0, initial=1.0)  # of a character that is no piece
        self.probabilities = np.vstack([unknown, probabilities])
        beginnings = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        node = {"": 0} | {beginning: i for i, beginning in enumerate(beginnings, 1)}
        keys = np.array([node[b[:-1]] << 21 | ord(b[-1]) for b in beginnings] + [1 << 62], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]  # a beginning and its next character lead to a longer beginning
        self.rows = np.zeros(len(node), np.int64)  # 0: no piece, but longer ones begin so
        self.rows[[node[piece] for piece in pieces]] = np.arange(1, len(pieces) + 1)

    def _steps(self, text: str, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every piece in ``text`` that ends by the stop of its start."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        start, node, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        found = []
        while len(start):
            key = node << 21 | codes[start + length]
            at = np.searchsorted(self.keys, key)
            known = self.keys[at] == key
            node, length = self.order[at] + 1, length + 1
            row = np.where(known, self.rows[node % len(self.rows)], 0)
            step = (row > 0) | (length == 1)
            found.append((start[step], start[step] + length, row[step]))
            known &= start + length < stops[start]
            start, node = start[known], node[known]
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (start, start, start)

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        stops = np.cumsum(lengths)
        number = np.repeat(np.arange(len(words)), lengths)
        start, end, row = self._steps("".join(WORD_START + word for word in words), stops[number])
        word = number[start]
        start, end = start - (stops - lengths)[word], end - (stops - lengths)[word]
        order = np.lexsort([word, end])
        word, start, row = word[order], start[order], row[order]
        forward = np.zeros((int(lengths.max(initial=0)) + 1, len(words), len(self.languages)))
        forward[0] = 1
        borders = np.searchsorted(end[order], np.arange(1, len(forward) + 1))
        for at, (low, high) in enumerate(zip(borders, borders[1:], strict=False), 1):
            first = np.flatnonzero(np.diff(word[low:high], prepend=-1))
            ways = forward[start[low:high], word[low:high]] * self.probabilities[row[low:high]]
            forward[at, word[low:high][first]] = np.add.reduceat(ways, first)
        return np.log(np.maximum(forward[lengths, np.arange(len(words))], 1e-300))


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language at most, chosen by a hash of the id."""
    counts = labelled.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], per_language / r["count"])]) if counts else F.lit(None)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(drawn < share[F.col("lang")]) if counts else labelled


def fit(labelled: DataFrame, vocabulary_file: str, per_language: int = 3000, smoothing: float = 0.5) -> PieceModel:
    """Learn piece probabilities from ``doc_id, text, lang``.

    Pieces are counted in the vocabulary's own segmentation of a sample of
    about ``per_language`` texts for each language.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = labelled.sparkSession.sparkContext.broadcast(file.read())
    sample = _sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), per_language)

    def count(batches):
        import sentencepiece

        pieces_of = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
        counts = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.update((lang, piece) for piece in pieces_of.encode(text.lower(), out_type=str))
        rows = [(lang, piece, n) for (lang, piece), n in counts.items()]
        yield pd.DataFrame(rows, columns=["lang", "piece", "n"])

    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
    pieces = {processor.id_to_piece(i): i for i in range(len(processor)) if not processor.is_control(i) and not processor.is_byte(i) and not processor.is_unknown(i)}
    counted = sample.mapInPandas(count, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counted})
    n = np.full((len(pieces), len(languages)), smoothing)
    for r in counted:
        if r["piece"] in pieces:
            n[pieces[r["piece"]] - min(pieces.values()), languages.index(r["lang"])] += r["n"]
    n /= n.sum(axis=0)
    return PieceModel(languages, list(pieces), n)


def _word_scores(model: PieceModel) -> WordRows:
    return WordRows(model.words, len(model.languages))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the best language in all.

    Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        release_memory()
        model = shared.value
        scores = kept_by_worker(_word_scores, model)
        found = []
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            words = [_words((text or "").lower()) for text in texts[begin : begin + TEXTS_AT_ONCE]]
            numbers = scores.numbers(list(chain.from_iterable(words)))
            for end, n in zip(accumulate(map(len, words)), map(len, words), strict=True):
                if not n or not model.languages:
                    found.append(("und", 0.0))
                    continue
                total = scores.rows[numbers[end - n : end]].sum(axis=0)
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return with_results(docs, predict("text"), ["lang_pred", "score"])
