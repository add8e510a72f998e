"""Byte-pair encoding of whole texts with a word-end vocabulary, and decoding of the ids.

Short words are encoded many at a time.  Each word is a row of an array that
holds its parts, beside it a row with the merge rank of every pair of
neighbouring parts.  The smallest rank of a row is found by a scan, the
boundary there is deleted, and the ranks of the new part with its neighbours
are looked up again, until no row has a pair that merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from fleetlake.llm.common import WordTable, batch_of, chunks, id_and_text

SHORT = 40
"""Longest word, in bytes, that goes through the rank array; its cost grows with the square of the length."""

NO_RANK = np.int32(1 << 24)
"""Above every merge rank, and small enough to be packed with a position."""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = (b for b in range(256) if b not in plain)
    shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [shown[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` file whose model is BPE with a word-end suffix.

    Texts are normalised as the file asks (NFC, white space, lower case) and
    split by its pattern; special tokens found in a text keep their own ids.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{file} does not hold a lower-casing BPE vocabulary with word ends")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(pattern).findall
        self.pieces_and_lines = regex.compile(pattern + r"|\n").findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                          or r"(?!)")
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int32)
        self.final = np.array([vocab[c + end] for c in byte_characters()], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known_pieces = WordTable(lambda new: self.encode_pieces(new.to_pylist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, or ``NO_RANK``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def short_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length, none longer than ``SHORT`` bytes.

        A word is a column here, so that each step runs along rows that lie
        together in memory.
        """
        count, width = len(words), len(words[0])
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(count, width).T
        parts = np.vstack([self.inner[letters[:-1]], self.final[letters[-1:]]])
        # ranks[i] belongs to the pair (i, i + 1); the last part has no pair.
        ranks = np.full((width, count), NO_RANK)
        ranks[:-1] = self.rank(parts[:-1], parts[1:])
        place = np.arange(width, dtype=np.int32)[:, None]
        done, sizes = np.zeros((count, width), np.int32), np.empty(count, np.int64)
        word, size = np.arange(count), width
        while len(word):
            # Every word still here has merged once a turn, so all have the same number of parts.
            first = (ranks * width + place[:size]).min(0)
            best, at = first // width, first % width
            if (ended := best == NO_RANK).any():
                done[word[ended], :size], sizes[word[ended]] = parts[:, ended].T, size
                go = ~ended
                word, parts, ranks, best, at = word[go], parts[:, go], ranks[:, go], best[go], at[go]
            size -= 1
            if not size or not len(word):
                break
            behind = place[:size] > at
            parts = np.where(behind, parts[1:], parts[:-1])
            ranks = np.where(behind, ranks[1:], ranks[:-1])
            column = np.arange(len(word))
            new = parts[at, column] = self.merged[best]
            ranks[at, column] = np.where(at + 1 < size, self.rank(new, parts[np.minimum(at + 1, size - 1), column]), NO_RANK)
            before = np.maximum(at - 1, 0)
            ranks[before, column] = np.where(at > 0, self.rank(parts[before, column], new), ranks[before, column])
        raw, ends = done.tobytes(), (np.arange(count) * width + sizes) * 4
        return [raw[i * width * 4:end] for i, end in enumerate(ends.tolist())]

    def long_word(self, word: bytes) -> bytes:
        """Ids of one word of any length, with a heap of pairs in place of the scan."""
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.final[word[-1]])]
        left, right = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        ranks = self.rank(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64)).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has merged with another part since
            parts[i], parts[j] = int(self.merged[rank]), None
            right[i] = right[j]
            if right[i] >= 0:
                left[right[i]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y >= 0 and (new := self.pair_rank(parts[x], parts[y])) != NO_RANK:
                    heapq.heappush(heap, (new, x, parts[x], parts[y]))
        return np.array([p for p in parts if p is not None], np.int32).tobytes()

    @lru_cache(100_000)
    def pair_rank(self, left: int, right: int) -> int:
        return int(self.rank(np.array([left]), np.array([right]))[0])

    def split(self, text: str) -> list[str | int]:
        """The pieces of a text that are encoded one by one; special tokens as their ids."""
        if not any(map(text.__contains__, self.special)):
            return self.split_plain(text)
        found, start = [], 0
        for m in self.find_special.finditer(text):
            found += [*self.split_plain(text[start:m.start()]), self.special[m[0]]]
            start = m.end()
        return found + self.split_plain(text[start:])

    def split_plain(self, text: str) -> list[str]:
        text = self.normal(text)
        return [text] if text.isalpha() else self.pieces(text)

    def normal(self, text: str) -> str:
        """The text in composed form and lower case."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Lower case is taken by character: a capital sigma at the end of a word becomes no final sigma.
        return text.lower() if "Σ" not in text else "".join(map(str.lower, text))

    def encode_pieces(self, pieces: list[str | int]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        found: dict[str | int, bytes] = dict.fromkeys(pieces, b"")
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in found:
            if piece == "\n":
                continue  # it parts words and has no ids
            if isinstance(piece, int):
                found[piece] = np.int32(piece).tobytes()
            elif len(raw := piece.encode()) <= SHORT:
                by_length.setdefault(len(raw), []).append((piece, raw))
            else:
                found[piece] = self.long_word(raw)
        for same in by_length.values():
            for start in range(0, len(same), 4096):
                part = same[start:start + 4096]
                found.update(zip((p for p, _ in part), self.short_words([raw for _, raw in part])))
        return [found[p] for p in pieces]

    def encode_words(self, words: pa.StringArray) -> list[bytes]:
        """Ids of each word, for words parted by ASCII white space.

        Words that differ in punctuation alone share their pieces, so these are remembered too.
        """
        words = words.view(pa.binary()).to_pylist()
        lines = b"\n".join(words).decode("utf-8", "replace")
        if any(map(lines.__contains__, self.special)):
            split = [self.split(w) for w in lines.split("\n")]
            found = list(set(chain.from_iterable(split)))
            known = dict(zip(found, self.encode_pieces(found)))
            return [b"".join(map(known.__getitem__, s)) for s in split]
        # One search finds the pieces of all words; a line feed parts one word from the next.
        pieces = pa.array([*self.pieces_and_lines(self.normal(lines)), "\n"], pa.string())
        return self.known_pieces.joined(pieces, np.r_[0, np.flatnonzero(pc.equal(pieces, "\n")) + 1])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: their vocabulary entries, joined by blanks."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def word_bpe(file: str) -> tuple[WordBpe, WordTable]:
    """The encoder for a file, with its memory of words; a Python worker keeps both from task to task."""
    bpe = WordBpe(file)
    return bpe, WordTable(bpe.encode_words)


CODED = pa.schema([("id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


def encode(docs: DataFrame, file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``id`` and ``ids``, little-endian unsigned 32-bit integers, packed.

    A null or empty text has no ids.  Other columns of ``docs`` are left behind;
    repeated rows stay repeated.
    """
    return code_texts(docs, file, id_col, text_col, decoded=False)


def encode_and_decode(docs: DataFrame, file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode`, with the text that the ids decode to as ``decoded``; it is empty where there are no ids."""
    return code_texts(docs, file, id_col, text_col, decoded=True)


def code_texts(docs: DataFrame, file: str, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    def code(batches):
        bpe, coder = word_bpe(file)
        for ids, texts in chunks(batches):
            coded = coder(texts)
            rows = batch_of(CODED, [ids, coded, map(bpe.decode, coded) if decoded else [None] * len(ids)])
            yield rows if decoded else rows.select(["id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(code, "id long, ids binary" + ", decoded string" * decoded)
