"""Secrets in texts: plain patterns, and a conditional random field that tags what they miss.

The field tags each word as outside, beginning or inside a secret, from the
word's shape, its neighbours and a feature of the whole text.  It is trained on
texts whose secrets the patterns mark.  Most words are outside whatever stands
beside them; only runs of the others go through the Viterbi search, which gives
the same tags as a search over the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import WordMemo, batch_of, chunks, id_and_text, stored

ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "tagged"]
"""Kinds of spans in the order in which they are listed; the last is the tagger's."""

ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
KEY_WORDS = re.compile(rb"(?i)passw|passphrase|pwd|secret|token|key|credential|auth|bearer")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
OPEN_RUN = re.compile(rb"\x01+(?:\x00{1,2}\x01+)*")
"""Flagged words with the neighbours that they leave open; two runs never share a neighbour."""
OUTSIDE, BEGIN, INSIDE = range(3)
NEAR_KINDS, PLAIN, MARGIN = 6, [0, 2], 4
"""Kinds of neighbouring words, those that say nothing, and the words on either side of a training window's middle."""

DIGITS, LOWER, UPPER = b"0123456789", bytes([*range(97, 123), *range(128, 256)]), bytes(range(65, 91))
"""Letters beyond ASCII count as lower case."""
LETTERS = DIGITS + LOWER[:26] + UPPER
LONG_CODE = re.compile(rb"[A-Za-z0-9]{16,}")
SHAPES = 26


def pattern_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the plain patterns find, in code points; ``raw`` is the text in UTF-8."""
    found = []
    lower = raw.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def shape(word: bytes) -> tuple[int, ...]:
    """Numbers of the features that a word has by itself."""
    size = len(word)
    digits, lower, upper = (size - len(word.translate(None, c)) for c in (DIGITS, LOWER, UPPER))
    signs = size - digits - lower - upper
    length = (size > 5) + (size > 11) + (size > 15) + (size > 19) + (size > 31) + (size > 63)
    if not digits and not upper and not signs:
        return (length, 7, 24) if KEY_WORDS.search(word) else (length, 7)
    tests = (size == upper + lower, 0 < digits < 0.2 * size, digits >= 0.2 * size, digits == size,
             digits and upper + lower, digits and upper and not lower, digits and lower and not upper,
             upper and lower and digits, b"=" in word, b":" in word, b'"' in word or b"'" in word, b"@" in word,
             b"/" in word, word.count(b".") > 1, signs == size, signs > 0.3 * size, KEY_WORDS.search(word))
    return (length, *(8 + i for i, t in enumerate(tests) if t),
            *((25,) if size > 11 and len(set(word)) > 0.4 * size else ()))


def near_kind(word: bytes | None) -> int:
    """What a word says about the words beside it."""
    if word is None:
        return 0
    if not word.translate(None, b":=>\"'"):
        return 1
    ends = word[-1:] in b":="
    return 2 + 2 * bool(KEY_WORDS.search(word)) + ends


def has_key_word(raw: bytes) -> bool:
    return KEY_WORDS.search(raw) is not None


@dataclass
class Field:
    """Weights by feature and tag: of shapes, of the words before and after, of the text; and of tag pairs."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text: np.ndarray
    step: np.ndarray

    def __post_init__(self):
        self.shape_score = lru_cache(100_000)(lambda features: self.own[list(features)].sum(0))
        # The most that a tag other than outside can gain beside plain words, from them, the tags around and the text.
        tags = [max(self.step[p, y] + self.step[y, n] - self.step[p, OUTSIDE] - self.step[OUTSIDE, n]
                    for p in range(3) for n in range(3)) for y in (BEGIN, INSIDE)]
        self.reach = tags + sum((w[:, 1:] - w[:, :1]).max(0) for w in (self.before[PLAIN], self.after[PLAIN], self.text))

    def __reduce__(self):
        return Field, (self.own, self.before, self.after, self.text, self.step)

    def uncertain(self, words: list[bytes]) -> list[bytes]:
        """One byte for each word: 0 if it is plain, and outside wherever its neighbours are plain too."""
        scores = np.array([self.shape_score(shape(w)) for w in words]).reshape(-1, 3)
        open_ = (scores[:, 1:] - scores[:, :1] + self.reach >= 0).any(1).tolist()
        return [b"\1" if o or near_kind(w) not in PLAIN else b"\0" for o, w in zip(open_, words)]

    def tags(self, words: list[bytes | None], key_word: bool) -> list[int]:
        """Best tags of a run of words between two that are outside and stand at its ends."""
        score, back = np.array([0.0, -np.inf, -np.inf]), []
        for i in range(1, len(words) - 1):
            emit = (self.shape_score(shape(words[i])) + self.before[near_kind(words[i - 1])]
                    + self.after[near_kind(words[i + 1])] + self.text[int(key_word)])
            through = score[:, None] + self.step
            back.append(through.argmax(0))
            score = through.max(0) + emit
        tag = int((score + self.step[:, OUTSIDE]).argmax())
        found = [tag]
        for b in reversed(back[1:]):
            found.append(tag := int(b[tag]))
        return found[::-1]


def word_tags(places: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> list[int]:
    """Tags of words from sorted spans; spans that overlap or share a word make one secret."""
    tags, k, reached = [], 0, 0
    for start, end in places:
        going_on = reached > start
        while k < len(spans) and spans[k][0] < end:
            reached = max(reached, spans[k][2])
            k += 1
        tags.append(INSIDE if going_on else BEGIN if reached > start else OUTSIDE)
    return tags


WINDOW = pa.schema([("words", pa.list_(pa.binary())), ("tags", pa.list_(pa.int32())), ("key_word", pa.bool_())])


LIKELY_SECRET = r"AKIA[A-Z0-9]{16}|[0-9a-f]{32}|(?i:passw|secret|token|api_?key)[a-z]*+[\"']?\x20*+[:=]"
"""Picks out nearly all texts in which the patterns find a secret."""


def training_windows(docs: DataFrame, max_docs: int, id_col: str, text_col: str) -> DataFrame:
    """Windows of words with tags from the patterns: around every secret and every word with a digit or key word.

    Half of the documents are taken from those that are likely to hold a secret, however rare they are.
    """
    named = stored(docs.select(F.col(id_col).alias("picked"), F.coalesce(F.col(text_col).rlike(LIKELY_SECRET), F.lit(False)).alias("likely")),
                   "likely-secrets")
    order = F.xxhash64("picked"), "picked"
    likely, others = (named.where("picked is not null").where(F.col("likely") == side).orderBy(*order).limit(max_docs // 2)
                      for side in (True, False))
    picked = likely.unionByName(others).select("picked").distinct()

    def windows(batches):
        for _, texts in chunks(batches):
            rows = []
            for raw in texts:
                text = raw.decode("utf-8", "replace")
                at = [m.span() for m in WORD.finditer(text)]
                if not at:
                    continue
                words = [text[a:b].encode() for a, b in at]
                tags = word_tags(at, pattern_spans(text, raw))
                key_word = has_key_word(raw)
                middle = {i for i, w in enumerate(words) if tags[i] or len(shape(w)) > 4 and i % 4 == 0}
                for i in sorted(middle | {len(words) // 2}):
                    around = range(i - MARGIN, i + MARGIN + 1)
                    rows.append(([words[j] if 0 <= j < len(words) else None for j in around],
                                 [tags[j] if 0 <= j < len(words) else OUTSIDE for j in around], key_word))
            if rows:
                yield batch_of(WINDOW, list(zip(*rows)))

    texts = docs.join(F.broadcast(picked), docs[id_col] == picked.picked).select("picked", docs[text_col].alias("body"))
    return id_and_text(texts, "picked", "body").mapInArrow(windows, "words array<binary>, tags array<int>, key_word boolean")


def disguised(row: tuple[list, list[int], bool], seed: int) -> tuple[list, list[int], bool]:
    """A window whose long secrets are written anew in letters of both cases and digits, as other issuers do."""
    words, tags, key_word = row
    pick = Random(seed)
    anew = [LONG_CODE.sub(lambda m: bytes(pick.choices(LETTERS, k=len(m[0]))), w) if t else w for w, t in zip(words, tags)]
    return anew, tags, key_word


def fit(rows: list[tuple[list[bytes | None], list[int], bool]], *, turns: int = 200, rate: float = 0.3,
        decay: float = 1e-6) -> Field:
    """Maximise the likelihood of the windows' tags by gradient steps; forward and backward sums run over all at once."""
    sizes = [SHAPES, NEAR_KINDS, NEAR_KINDS, 2]
    edges = np.cumsum([0, *sizes])
    if not rows:
        own, before, after, text = (np.zeros((n, 3)) for n in sizes)
        own[:, 1:] = -100
        return Field(own, before, after, text, np.zeros((3, 3)))
    length = len(rows[0][0]) - 2  # the outermost words serve as neighbours only
    x = np.zeros((length, len(rows), edges[-1]), np.float32)
    y = np.array([tags[1:-1] for _, tags, _ in rows]).T
    for k, (words, _, key_word) in enumerate(rows):
        for i in range(length):
            x[i, k, list(shape(words[i + 1] or b""))] = 1
            x[i, k, edges[1] + near_kind(words[i])] = x[i, k, edges[2] + near_kind(words[i + 2])] = 1
            x[i, k, edges[3] + int(key_word)] = 1
    w, step = np.zeros((edges[-1], 3), np.float32), np.zeros((3, 3), np.float32)
    truth = np.eye(3, dtype=np.float32)[y]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (w, step)]
    pairs_seen = np.einsum("tka,tkb->ab", truth[:-1], truth[1:]) / len(rows)
    for turn in range(1, turns + 1):
        emit, jump = np.exp(np.clip(x @ w, -30, 30)), np.exp(step)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for i in range(1, length):
            ahead[i] = (ahead[i - 1] @ jump) * emit[i]
            ahead[i] /= ahead[i].sum(1, keepdims=True)
        for i in range(length - 2, -1, -1):
            behind[i] = (behind[i + 1] * emit[i + 1]) @ jump.T
            behind[i] /= behind[i].sum(1, keepdims=True)
        single = ahead * behind
        single /= single.sum(2, keepdims=True)
        both = ahead[:-1, :, :, None] * jump * (emit[1:] * behind[1:])[:, :, None, :]
        both /= both.sum((2, 3), keepdims=True)
        slopes = (np.einsum("tkf,tka->fa", x, truth - single) / len(rows) - decay * w,
                  pairs_seen - both.sum((0, 1)) / len(rows) - decay * step)
        for value, slope, (mean, square) in zip((w, step), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return Field(*np.split(w.astype(float), edges[1:-1]), step.astype(float))


def train(docs: DataFrame, *, max_docs: int = 8_000, max_windows: int = 8_000, id_col: str = "doc_id",
          text_col: str = "text") -> Field:
    """Fit the tagger to documents marked by the patterns.

    At most ``max_docs`` documents are read for it, picked by a hash of the id, and at most
    ``max_windows`` runs of words are learned from.  If there are more, three in four hold a secret.
    """
    found = training_windows(docs, max_docs, id_col, text_col).withColumn("secret", F.exists("tags", lambda t: t > 0))
    place = F.row_number().over(Window.partitionBy("secret").orderBy(F.xxhash64("words", "tags")))
    picked = found.withColumn("place", place * F.when(F.col("secret"), 1).otherwise(3)).orderBy("place", "secret").limit(max_windows).collect()
    rows = [([None if w is None else bytes(w) for w in r.words], list(r.tags), r.key_word) for r in picked]
    return fit(rows + [disguised(r, i) for i, r in enumerate(rows) if any(r[1])])


def trimmed(text: str, start: int, end: int) -> tuple[int, int, int]:
    """A tagged span without quotes and stops at its ends; nothing else is left out."""
    body = text[start:end]
    return (start + len(body) - len(body.lstrip("\"'`([{<,;")), KINDS.index("tagged"),
            start + len(body.rstrip("\"'`()[]{}<>.,;")))


def outside(text: str, span: tuple[int, int, int], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parts of a tagged span that none of the sorted ``spans`` covers."""
    at, _, stop = span
    parts = []
    for start, _, end in spans:
        if start < stop and end > at:
            parts.append(trimmed(text, at, max(at, start)))
            at = end
    return [p for p in [*parts, trimmed(text, at, max(at, stop))] if p[2] > p[0]] if parts else [span]


def tagged_spans(text: str, words: list[bytes], flags: bytes, field: Field, key_word: bool) -> list[tuple[int, int, int]]:
    """Spans of tagged words, without quotes and stops at their ends."""
    marked = []
    ends = [None, *words, None]
    for run in OPEN_RUN.finditer(flags):
        first, stop = max(0, run.start() - 1), min(len(words), run.end() + 1)
        tags = field.tags(ends[first:stop + 2], key_word)
        marked += [(first + i, tag) for i, tag in enumerate(tags) if tag != OUTSIDE]
    if not marked:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    spans: list[list[int]] = []
    last = -2
    for i, tag in marked:
        if tag == INSIDE and last == i - 1:
            spans[-1][1] = places[i][1]
        else:
            spans.append(list(places[i]))
        last = i
    return [s for s in (trimmed(text, *span) for span in spans) if s[2] > s[0]]


SPANS = "id long, starts array<int>, kinds array<int>, ends array<int>"
SPAN_ROWS = pa.schema([("id", pa.int64()), *((c, pa.list_(pa.int32())) for c in ("starts", "kinds", "ends"))])


def find_secrets(docs: DataFrame, field: Field, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text as ``spans``, an array of ``start``, ``kind`` and ``end`` in code points.

    Spans are sorted by start, then kind.  What the patterns find always stays;
    the tagger adds what it finds outside those.  Null and empty texts have none.
    """
    def find(batches):
        uncertain = WordMemo(field.uncertain)
        for ids, texts in chunks(batches):
            rows = []
            split = [t.split() for t in texts]
            for raw, words, flags in zip(texts, split, uncertain(split)):
                text = raw.decode("utf-8", "replace")
                spans = pattern_spans(text, raw)
                if b"\1" in flags:
                    added = tagged_spans(text, words, flags, field, has_key_word(raw))
                    parts = [part for a in added for part in outside(text, a, spans)]
                    # Punctuation alone is no secret.
                    spans = sorted(spans + [p for p in parts if any(map(str.isalnum, text[p[0]:p[2]]))])
                rows.append(tuple(map(list, zip(*spans))) or ([], [], []))
            yield batch_of(SPAN_ROWS, [ids, *zip(*rows)])

    names = F.array(*map(F.lit, KINDS))
    found = id_and_text(docs, id_col, text_col).mapInArrow(find, SPANS)
    return found.select("id", F.transform(
        F.arrays_zip("starts", "kinds", "ends"),
        lambda s: F.struct(s["starts"].alias("start"), names[s["kinds"]].alias("kind"), s["ends"].alias("end"))).alias("spans"))


def mask_secrets(docs: DataFrame, field: Field, *, mask: str = "[secret]", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with every secret of ``text_col`` replaced by ``mask``; spans that overlap or touch give one mask.

    Texts without secrets, null ones included, stay as they are.
    """
    found = find_secrets(docs, field, id_col=id_col, text_col=text_col).where(F.size("spans") > 0)
    # Spans that touch are joined; then the text is changed from its end, so that the places ahead stay right.
    joined = F.expr("""aggregate(spans, cast(array() as array<struct<start: int, end: int>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1),
                  array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
           concat(done, array(struct(s.start as start, s.end as end)))))""")
    spans = stored(found.select(F.col("id").alias("holder"), joined.alias("holes")).dropDuplicates(["holder"]), "secrets")
    masked = F.aggregate(F.reverse("holes"), F.col(text_col),
                         lambda text, s: F.overlay(text, F.lit(mask), s["start"] + 1, s["end"] - s["start"]))
    columns = [F.when(F.col("holes").isNull(), F.col(text_col)).otherwise(masked).alias(c) if c == text_col else docs[c]
               for c in docs.columns]
    return docs.join(spans, docs[id_col] == spans.holder, "left").select(*columns)
