"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Supports files that lower-case text, split it into pieces by a pattern, and
merge the bytes of each piece with a mark at its end.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Encoded words after which a worker begins to forget those that it no longer meets.
REMEMBERED = 120_000
#: Tree cells that are worked on at once.
CELLS = 1 << 18
#: Bytes of text that are encoded at once.
TEXT_AT_ONCE = 2_000_000

#: First UTF-8 bytes of the marks that compose with ASCII letters, U+0300 to U+036F.
COMBINING = (b"\xcc", b"\xcd")

_NONE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is visible, else the next from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of a tokenizer file."""

    def __init__(self, content: str) -> None:
        rules = json.loads(content)
        model = rules["model"]
        ids: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.tokens = dict(map(reversed, (ids | added).items()))
        self.added = added
        self.added_bytes = [token.encode().lower() for token in added]
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        split = next(s for s in rules["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + suffix] for x in letters], np.int64)
        self.size = max(self.tokens) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in model["merges"]], np.int64)
        merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        self.order = np.argsort(pairs)
        self.pairs, self.merged = pairs[self.order], merged
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of adjacent tokens among the merges; the lowest is merged first."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (32-bit) of pieces of at most the same power of two in length, merged side by side.

        Each piece has a segment tree over the ranks of its adjacent pairs. The
        root names the leftmost pair of lowest rank. Merging it changes three
        leaves, and their ancestors are set anew, until no pair can be merged.
        """
        lengths = np.array([len(p) for p in pieces])
        width = 1 << int(lengths.max() - 1).bit_length()
        rows = np.arange(len(pieces))
        tokens = np.zeros((len(pieces), width + 1), np.int64)
        inside = np.arange(width) < lengths[:, None]
        tokens[:, :width][inside] = self.inner[np.frombuffer(b"".join(pieces), np.uint8)]
        tokens[rows, lengths - 1] = self.last[[p[-1] for p in pieces]]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = after - 2
        small = len(self.pairs) * width < _NONE
        none = _NONE if small else np.iinfo(np.int64).max
        tree = np.full((len(pieces), 2 * width), none, np.int32 if small else np.int64)
        paired = np.arange(width) < lengths[:, None] - 1
        ranks = self.ranks(tokens[:, :-1][paired], tokens[:, 1:][paired])
        places = np.broadcast_to(np.arange(width), paired.shape)[paired]
        tree[:, width:][paired] = np.where(ranks == _NONE, none, ranks * width + places)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        alive = np.ones((len(pieces), width + 1), bool)
        alive[:, :width] = inside
        alive[:, width] = False

        def put(r: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = at + width
            tree[r, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])

        def rank_at(r: np.ndarray, at: np.ndarray) -> np.ndarray:
            follower = after[r, at]
            exists = follower < lengths[r]
            rank = self.ranks(tokens[r, at], tokens[r, np.where(exists, follower, 0)])
            return np.where(exists & (rank != _NONE), rank * width + at, none)

        root = 1
        rows = rows[tree[:, root] != none]
        while len(rows):
            rank, at = np.divmod(tree[rows, root], width)
            gone = after[rows, at]
            follower = after[rows, gone]
            tokens[rows, at] = self.merged[rank]
            alive[rows, gone] = False
            after[rows, at] = follower
            before[rows, np.minimum(follower, width)] = at
            put(rows, gone, none)
            put(rows, at, rank_at(rows, at))
            previous = before[rows, at]
            some = previous >= 0
            if some.any():
                put(rows[some], previous[some], rank_at(rows[some], previous[some]))
            rows = rows[tree[rows, root] != none]
        flat = tokens[alive].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(alive.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def merge_all(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids of each piece; pieces of similar length are merged together."""
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            coded = piece.encode()
            by_width.setdefault((len(coded) - 1).bit_length(), []).append(coded)
        found: dict[str, bytes] = {}
        for bits, group in by_width.items():
            step = max(1, CELLS >> bits + 1)
            for n in range(0, len(group), step):
                some = group[n:n + step]
                found.update(zip(map(bytes.decode, some), self.merge(some)))
        return found

    def plain_pieces(self, word: str) -> list[str]:
        """Pieces of a text without white space and without added tokens."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return self.pieces(word.lower())

    def split(self, word: str) -> list[str]:
        """Pieces of a text without white space; an added token, as written, is a piece of its own."""
        found: list[str] = []
        for n, part in enumerate(self.split_added.split(word) if self.split_added else [word]):
            found += [part] if n % 2 else self.plain_pieces(part) if part else []
        return found

    def _words(self, text: bytes) -> tuple[list[bytes], bool]:
        """The words between white space, and whether one of them could hold an added token.

        A-Z come in lower case, so that fewer words are new, except in a text that
        could hold an added token. Letters are composed before their case is
        folded, so where a text has combining marks, only its ASCII words are.
        """
        folded = text.lower()
        if any(token in folded for token in self.added_bytes):
            return text.split(), True
        if text.isascii() or not any(lead in text for lead in COMBINING):
            return folded.split(), False
        return [word.lower() if word.isascii() else word for word in text.split()], False

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each UTF-8 text.

        Pieces never reach across white space, so each word between white space
        is encoded once and then remembered. When many are remembered, they become
        the older ones, which are forgotten the next time unless they are met until then.
        """
        split, marked = [], set()
        for text in texts:
            words, added = self._words(text)
            split.append(words)
            if added:
                marked.update(words)
        met = set().union(*split)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        self.known.update((word, self.older[word]) for word in met.difference(self.known).intersection(self.older))
        new = {word: (self.split if word in marked else self.plain_pieces)(word.decode()) for word in met.difference(self.known)}
        if new:
            merged = self.merge_all(set(chain.from_iterable(new.values())).difference(self.added))
            merged.update((token, np.int32(i).tobytes()) for token, i in self.added.items())
            self.known.update((word, merged[pieces[0]] if len(pieces) == 1 else b"".join(map(merged.__getitem__, pieces)))
                              for word, pieces in new.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, as the vocabulary writes them, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(content: str) -> Vocabulary:
    """The vocabulary of a file's content, built once in each worker."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(content)
    return _LOADED[key]


def _in_small_batches(texts: pa.Array, most: int = TEXT_AT_ONCE):
    """Lists of texts (null: empty) of limited total size, in order."""
    held, total = [], 0
    for text in texts:
        held.append(text.as_py() or b"")
        total += len(held[-1])
        if total >= most:
            yield held
            held, total = [], 0
    yield held


def encode(text: Column, tokenizer_file: str) -> Column:
    """Struct of ``ids``, the token ids of ``text``, and ``decoded``, the text that they decode to; null is an empty text.

    Both come from one function, as Spark would run an encoder again for a
    decoder that reads its result. The tokenizer file (a megabyte or two) is
    read here and sent to the workers.
    """
    shared = open(tokenizer_file, encoding="utf-8").read()

    def batch(texts: pa.Array) -> pa.Array:
        vocabulary, parts = _vocabulary(shared), []
        for some in _in_small_batches(texts):
            ids = vocabulary.encode(some)
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            parts.append(pa.StructArray.from_arrays([lists, pa.array(map(vocabulary.decode, ids), pa.string())], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(batch, "struct<ids: array<int>, decoded: string>")(text.cast("binary"))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs`` (doc_id, text; other columns are ignored)."""
    return docs.select("doc_id", encode(F.col("text"), tokenizer_file).alias("encoded")).select("doc_id", "encoded.*")
