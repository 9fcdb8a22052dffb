"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The encoding of every byte prefix of a piece ends in one token only, so it is
enough to store that token per prefix: the token before it is the stored one
of the prefix that remains.  A token that ends a prefix is the right one when
it and the token before it would also be encoded as these two.  The table
makes appends exact (earlier entries never change) and limits an edit to the
bytes after it, up to where old and new entries agree again.

* Null and empty texts have no tokens.
* Texts are split by the vocabulary's pattern first; no token crosses a split.
* Repeated rows, very long texts and further columns need no special care.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.words import Memo

#: The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the word after it: splits never cross from one to the next,
#: unless a text has white space other than these ASCII characters.
_CHUNKS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+").findall
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search

#: ASCII marks that split from a word before them; an apostrophe may begin a piece with letters.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class Vocabulary:
    """Tokens with their ranks, and which pairs of tokens can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary lacks a byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts = Memo(self._parts, limit=1 << 62)
        self.neighbours = Memo(self._neighbours, limit=1_000_000)

    def _parts(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        token = self.tokens[rank]
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            merged = [self.ranks.get(a + b, rank) for a, b in zip(pieces, pieces[1:], strict=False)]
            at = min(range(len(merged)), key=merged.__getitem__)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return (self.ranks[pieces[0]], self.ranks[pieces[1]]) if len(pieces) == 2 else None

    def _neighbours(self, pair: tuple[int, int]) -> bool:
        """Whether no merge across their border comes before those that make the two tokens."""
        left, right = pair
        limit = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            inner_left, inner_right = self.parts[left], self.parts[right]
            if inner_left and (left > right or not inner_right):  # undo the later merge
                limit, left = left, inner_left[1]
            elif inner_right:  # of equal merges the left one comes first
                limit, right = right + 1, inner_right[0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary = vocabulary
        self.piece = b""
        self.last: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Encode ``more`` after what is there; earlier entries stay as they are."""
        self.piece += more
        self._extend(len(self.last), len(self.piece))

    def _extend(self, begin: int, stop: int) -> None:
        piece, last, longest = self.piece, self.last, self.vocabulary.longest
        token_of, neighbours = self.vocabulary.ranks.get, self.vocabulary.neighbours
        for end in range(begin + 1, stop + 1):
            token = token_of(piece[:end]) if end <= longest else None
            start = end - 1  # short tokens are looked up first: most prefixes end in one
            while token is None:
                token = token_of(piece[start:end])
                if token is not None and not neighbours[last[start - 1], token]:
                    token = None
                start -= 1
            last.append(token)

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace bytes ``start`` to ``end``, encoding again only near the edit."""
        kept = self.last[end:]
        self.piece = self.piece[:start] + new + self.piece[end:]
        del self.last[start:]
        agreed = 0  # entries after the edit that came out as before, in a row
        for at in range(start + 1, len(self.piece) + 1):
            self._extend(at - 1, at)
            old = at - start - len(new) - 1
            agreed = agreed + 1 if old >= 0 and self.last[-1] == kept[old] else 0
            if agreed >= self.vocabulary.longest:
                self.last += kept[old + 1 :]
                break

    def ids(self) -> list[int]:
        """Token ids of the whole piece, read backwards from its end."""
        ids, end = [], len(self.piece)
        while end:
            ids.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return ids[::-1]


class PieceTables:
    """The tables of many pieces: the entries at one place of all short pieces are found together."""

    SHORT = 48  # bytes
    PAIRS = 21  # bits of a place among the remembered pairs

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = np.zeros(max(vocabulary.tokens) + 1, np.int64)
        steps, ends = {}, [-1]  # a tree of all tokens, read backwards, and the token that each node completes
        for token, rank in vocabulary.ranks.items():
            self.lengths[rank] = len(token)
            node = 0
            for byte in reversed(token):
                node = steps.setdefault(node << 8 | byte, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = rank
        self.steps = np.array(sorted(steps))
        self.nodes = np.array([steps[step] for step in self.steps.tolist()])
        self.ends = np.array(ends)
        self.first_nodes = self.nodes[np.searchsorted(self.steps, np.arange(256))]
        self.pairs = np.full(1 << self.PAIRS, -1)  # twice the pair, plus one for neighbours

    def _neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        places = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.PAIRS)).view(np.int64)
        found = self.pairs[places]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            known = self.vocabulary.neighbours
            answers = [known[pair] for pair in zip(left[new].tolist(), right[new].tolist(), strict=True)]
            found[new] = self.pairs[places[new]] = pairs[new] << 1 | np.array(answers)
        return (found & 1).astype(bool)

    def ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and how many each piece has."""
        text = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        last = np.zeros(len(text), np.int64)
        for i in np.flatnonzero(sizes > self.SHORT).tolist():
            last[starts[i] : starts[i] + sizes[i]] = PrefixTable(self.vocabulary, pieces[i]).last
        short = sizes <= self.SHORT
        for end in range(int(sizes[short].max(initial=0))):
            at = starts[short & (sizes > end)] + end
            node = self.first_nodes[text[at]]
            for back in range(end + 1):  # longer and longer tokens, until each prefix has its last one
                if back:
                    node = self.nodes[np.searchsorted(self.steps, node << 8 | text[at - back])]
                token = self.ends[node]
                right = np.flatnonzero(token >= 0)
                if back < end:
                    right = right[self._neighbours(last[at[right] - back - 1], token[right])]
                last[at[right]] = token[right]
                open_ = np.ones(len(at), bool)
                open_[right] = False
                at, node = at[open_], node[open_]
                if not len(at):
                    break
        chosen = np.zeros(len(text), np.int64)
        first, at = starts[sizes > 0], (starts + sizes - 1)[sizes > 0]
        while len(at):  # backwards from the end of every piece
            chosen[at] = 1
            at = at - self.lengths[last[at]]
            first, at = first[at >= first], at[at >= first]
        before = np.concatenate([[0], np.cumsum(chosen)])
        return last[chosen > 0], before[starts + sizes] - before[starts]


class Codec:
    """Ids by text and bytes by id; each distinct chunk of text is encoded once while it is remembered."""

    GROUP = 2_000_000  # characters whose new chunks are encoded together
    REMEMBERED = 400_000  # chunks

    def __init__(self, rank_lines: str):
        lines = map(str.split, rank_lines.splitlines())
        self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})
        self.piece_tables = PieceTables(self.vocabulary)
        lengths = self.piece_tables.lengths
        self.begins = np.cumsum(lengths) - lengths  # of every token in token_bytes
        self.token_bytes = np.frombuffer(b"".join(token for _, token in sorted(self.vocabulary.tokens.items())), np.uint8)
        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.chunks: dict[str, bytes] = {}

    def _pieces(self, chunk: str) -> list[str]:
        word = chunk.rstrip(_MARKS)
        if word[word[:1] == " " :].isalpha():  # one piece, and so are the marks after it
            return [word, chunk[len(word) :]] if word != chunk else [word]
        return self.split(chunk)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """Token ids of every chunk."""
        pieces = list(map(self._pieces, chunks))
        ids, counts = self.piece_tables.ids(list(map(str.encode, chain.from_iterable(pieces))))
        ids = ids.astype("<u4").tobytes()
        last_pieces = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ends = (4 * np.concatenate([[0], np.cumsum(counts)])[last_pieces]).tolist()
        return (ids[begin:end] for begin, end in pairwise([0, *ends]))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of every text, as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(self.split(text) if _OTHER_SPACE(text) else _CHUNKS(text))
            size += len(text)
            if size >= self.GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        seen = set().union(*group)
        if len(self.chunks) > self.REMEMBERED:  # frequent chunks are in this group too
            self.chunks = {chunk: self.chunks[chunk] for chunk in seen.intersection(self.chunks)}
        new = list(seen.difference(self.chunks))
        self.chunks.update(zip(new, self._encode_chunks(new), strict=True))
        for chunks in group:
            yield b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.piece_tables.lengths[tokens]
        shifts = self.begins[tokens] - (np.cumsum(sizes) - sizes)  # from places in the text to places in token_bytes
        return self.token_bytes[np.arange(sizes.sum()) + np.repeat(shifts, sizes)].tobytes()


@lru_cache(maxsize=1)
def _codec(rank_lines: str) -> Codec:
    return Codec(rank_lines)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as little-endian unsigned 32-bit integers."""
    ranks = _shared_ranks(docs, rank_file)

    @F.pandas_udf("binary")
    def encode_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_codec(ranks.value).encode(texts)), texts.index, object)

    return docs.select("doc_id", encode_texts(F.coalesce("text", F.lit(""))).alias("ids"))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``ids`` stand for."""
    ranks = _shared_ranks(encoded, rank_file)

    # Spark runs this in one step with ``encode``, so it returns the ids too: read beside it, they would be encoded again.
    @F.pandas_udf("ids binary, decoded binary")
    def decode_ids(ids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"ids": ids, "decoded": ids.map(_codec(ranks.value).decode)})

    both = decode_ids("ids")
    return encoded.withColumns({"ids": both["ids"], "decoded": both["decoded"]})


def _shared_ranks(df: DataFrame, rank_file: str):
    with open(rank_file, encoding="ascii") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
