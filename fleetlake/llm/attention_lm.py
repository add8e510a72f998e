"""Log-probabilities of whole texts by a small causal attention model over subword ids.

Every subword id of a text, and the text's end, is predicted from the ids before
it.  Masked self-attention reads the earlier ids by vectors of their own and
weighs ``CLASSES`` states; a state stands for what follows one class of ids in the
whole training corpus, so the weighted states give each id its probability.  A
text is scored in windows that overlap by half: each id is scored once, with at
least ``STRIDE`` ids of context behind it.

Training encodes the texts once, counts ids and what follows them with Spark,
then fits the attention on every id of all training documents: tasks take
gradient steps on their own texts, and their parameters are averaged after each pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.bpe import word_bpe
from fleetlake.llm.common import as_words, batch_of, chunks, id_and_text, stored

CLASSES, KEY, HIDDEN, STRIDE = 128, 16, 32, 32
"""Classes of ids (0: the border of a text), sizes of keys and of the hidden layer, and half a window."""
OWN_CLASSES = 96
"""Classes that hold a single frequent id; the others share the rest by frequency."""
COMMON_WORDS = 200_000
"""Most frequent words whose counts each task holds; the counts of all others are joined."""
CALM = 20.0

BATCH = 16
"""Windows scored at once; their arrays then stay in the processor's cache."""

Parameters = dict[str, np.ndarray]

BY_ID = ("query", "key", "value", "own")
"""Parameters with a row for each id."""


def fresh_parameters(follows: np.ndarray) -> Parameters:
    """Start from ``follows``, the logarithm of how likely each id (row) is in each state; attention learns to weigh these."""
    pick = np.random.default_rng(0)
    small = lambda *shape: pick.normal(0, 0.1, shape).astype(np.float32)
    ids = len(follows)
    return {"query": small(ids, KEY), "key": small(ids, KEY), "value": small(ids, KEY),
            "place": np.zeros((STRIDE, 2 * STRIDE), np.float32), "mixed": small(KEY, HIDDEN),
            "own": small(ids, HIDDEN), "out": np.zeros((HIDDEN, CLASSES), np.float32),
            "trust": np.full(CLASSES, 7, np.float32), "follows": follows.astype(np.float32)}


FUTURE = np.triu(np.ones((STRIDE, 2 * STRIDE), bool), STRIDE + 1)


def attend(p: Parameters, window: np.ndarray, classes: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Logits of the states after each of the last ``STRIDE`` ids of the windows, and what led to them.

    ``classes`` holds the class of each id; without it each id is its own class.
    """
    now = window[:, STRIDE:]
    query, key, value = p["query"].take(now, 0), p["key"].take(window, 0), p["value"].take(window, 0)
    weight = query @ key.transpose(0, 2, 1)
    weight += np.where(FUTURE, np.float32(-1e4), p["place"])
    np.exp(np.minimum(weight, 30, out=weight), out=weight)
    total = weight @ np.ones((2 * STRIDE, 1), weight.dtype)
    seen = weight @ value
    seen /= total
    hidden = np.maximum(seen.reshape(-1, KEY) @ p["mixed"] + p["own"].take(now.ravel(), 0), 0)
    logits = hidden @ p["out"]
    latest = now.ravel() if classes is None else classes.take(now.ravel())
    logits[np.arange(len(logits)), latest] += p["trust"].take(latest)
    return np.minimum(logits, 60, out=logits), hidden, seen, weight, total, query, key, value, latest


def window_log_probabilities(p: Parameters, window: np.ndarray, following: np.ndarray,
                             classes: np.ndarray | None = None) -> np.ndarray:
    """Natural logarithm of the probability of each id in ``following``."""
    logits = attend(p, window, classes)[0]
    said = p["follows"].take(following.ravel(), 0)
    said += logits
    ones = np.ones(CLASSES, logits.dtype)
    return np.log((np.exp(said, out=said) @ ones) / (np.exp(logits, out=logits) @ ones)).reshape(following.shape)


def sums_by_id(ids: np.ndarray, size: int, *columns: np.ndarray) -> list[np.ndarray]:
    """Sum the rows of each array over equal ids, in runs of sorted rows."""
    ids = ids.astype(np.uint16) if size <= 1 << 16 else ids  # short numbers are sorted by their digits
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sums = np.zeros((size, sum(c.shape[1] for c in columns)), columns[0].dtype)
    sums[ordered[starts]] = np.add.reduceat(np.hstack(columns)[order], starts)
    return np.split(sums, np.cumsum([c.shape[1] for c in columns])[:-1], 1)


def gradient(p: Parameters, window: np.ndarray, following: np.ndarray, counted: np.ndarray,
             classes: np.ndarray | None = None) -> Parameters:
    """Slope of the mean log-probability of the counted ids; ``follows`` stays at its counts."""
    logits, hidden, seen, weight, total, query, key, value, latest = attend(p, window, classes)
    weight /= total
    part = counted.ravel().astype(np.float32) / max(1, int(counted.sum()))
    d = p["follows"].take(following.ravel(), 0)
    d += logits
    np.exp(d, out=d)
    ones = np.ones(CLASSES, d.dtype)
    d *= (part / (d @ ones))[:, None]
    np.exp(logits, out=logits)
    logits *= (part / (logits @ ones))[:, None]
    d -= logits
    d_hidden = d @ p["out"].T
    d_hidden *= hidden > 0
    d_seen = (d_hidden @ p["mixed"].T).reshape(seen.shape)
    d_score = d_seen @ value.transpose(0, 2, 1)
    d_score -= (d_seen * seen).sum(2, keepdims=True)
    d_score *= weight
    size = len(p["key"])
    d_query, own = sums_by_id(window[:, STRIDE:].ravel(), size, (d_score @ key).reshape(-1, KEY), d_hidden)
    d_key, d_value = sums_by_id(window.ravel(), size, (d_score.transpose(0, 2, 1) @ query).reshape(-1, KEY),
                                (weight.transpose(0, 2, 1) @ d_seen).reshape(-1, KEY))
    return {"query": d_query, "key": d_key, "value": d_value, "place": d_score.sum(0), "mixed": seen.reshape(-1, KEY).T @ d_hidden,
            "own": own, "out": hidden.T @ d, "trust": np.bincount(latest, d[np.arange(len(d)), latest], CLASSES).astype(d.dtype)}


@dataclass
class Windows:
    """Texts laid out one behind the other, each after half a window of border, and where their windows start."""

    ids: np.ndarray
    counted: np.ndarray  # whether a place holds an id or the end of a text
    starts: np.ndarray
    sizes: list[int]  # windows of each text

    def rows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is read, what is to be predicted, and which of it counts, for the windows at ``starts``."""
        at = starts[:, None] + np.arange(2 * STRIDE + 1)
        rows = self.ids[at]
        return rows[:, :-1], rows[:, STRIDE + 1:], self.counted[at[:, STRIDE + 1:]]


def text_windows(texts: list[np.ndarray]) -> Windows:
    """All windows of whole texts; each id and each text's end is predicted in one of them."""
    sizes = [len(t) // STRIDE + 1 for t in texts]
    ids = np.zeros((sum(sizes) + len(sizes)) * STRIDE + 1, np.int32)
    counted = np.zeros(len(ids), bool)
    starts, at = [], 0
    for text, blocks in zip(texts, sizes):
        ids[at + STRIDE + 1:at + STRIDE + 1 + len(text)] = text
        counted[at + STRIDE + 1:at + STRIDE + 2 + len(text)] = True
        starts.append(np.arange(blocks) * STRIDE + at)
        at += (blocks + 1) * STRIDE
    return Windows(ids, counted, np.concatenate(starts), sizes)


def climb(p: Parameters, groups: Iterable[Windows], rate: float, batch: int = 64, classes: np.ndarray | None = None) -> Parameters:
    """One pass of gradient steps over all windows; those of one text don't follow each other."""
    pick = np.random.default_rng(0)
    p = {k: v if k == "follows" else v.copy() for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items() if k != "follows"} for _ in range(2))
    place = np.zeros(len(p["key"]), np.int32)
    parts = (group.rows(part) for group in groups for order in [pick.permutation(group.starts)]
             for part in np.split(order, range(batch, len(order), batch)))
    for turn, (window, following, counted) in enumerate(parts, 1):
        # A step touches only the vectors of the ids it reads.
        place[window] = 1
        met = np.flatnonzero(place)
        place[met] = np.arange(len(met))
        here = p | {k: p[k][met] for k in BY_ID}
        slope = gradient(here, place[window], following, counted, met if classes is None else classes[met])
        place[met] = 0
        for k, g in slope.items():
            rows = met if k in BY_ID else slice(None)
            m = mean[k][rows] * 0.9 + 0.1 * g
            s = square[k][rows] * 0.99 + 0.01 * g ** 2
            mean[k][rows], square[k][rows] = m, s
            p[k][rows] += rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-6)
    return p


def log_probabilities(attention: Parameters, texts: list[np.ndarray], classes: np.ndarray | None = None) -> list[float]:
    """Sum over each text of the log-probabilities of its ids and of its end."""
    windows = text_windows(texts)
    sums = np.empty(len(windows.starts))
    for k in range(0, len(sums), BATCH):
        window, following, counted = windows.rows(windows.starts[k:k + BATCH])
        sums[k:k + BATCH] = (window_log_probabilities(attention, window, following, classes) * counted).sum(1, dtype=float)
    return np.add.reduceat(sums, np.cumsum([0, *windows.sizes[:-1]])).tolist()


def count_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``word`` and its count ``n``; each task adds up before anything is shuffled."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches):
        forget_words()
        words: Counter[bytes] = Counter()
        for _, texts in chunks(batches):
            for text in texts:
                words.update(text.lower().split())
            if len(words) > 500_000:
                yield batch_of(schema, [list(words), list(words.values())])
                words.clear()
        yield batch_of(schema, [list(words), list(words.values())])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def id_type(size: int) -> type[np.generic]:
    """The shortest integers that hold the ids of a vocabulary of ``size``."""
    return np.uint16 if size <= 1 << 16 else np.int32


def forget_words() -> None:
    """Free what a worker remembers from encoding texts; the steps after that read stored ids."""
    word_bpe.cache_clear()
    pa.default_memory_pool().release_unused()


CODED = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("ids", pa.binary())])


def with_ids(docs: DataFrame, file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and its subword ``ids``, stored, so that training and scoring need not encode the texts again.

    The ids are packed as :func:`id_type` says.
    """
    def code(batches):
        bpe, encode = word_bpe(file)
        short = id_type(len(bpe.names))
        for ids, texts in chunks(batches):
            yield batch_of(CODED, [ids, texts, [np.frombuffer(t, np.int32).astype(short).tobytes() for t in encode(texts)]])

    return stored(id_and_text(docs, id_col, text_col).mapInArrow(code, "id long, text binary, ids binary"), "text-ids")


@dataclass
class Ranks:
    """Subword ids by falling frequency: 1 is the most frequent, 0 the border of a text.

    Nothing tells apart the ids that training never met, so they share the last rank.
    """

    rank: np.ndarray  # of each id of the vocabulary
    classes: np.ndarray  # class of each rank
    share: np.ndarray  # of an id of each rank among all ids and ends

    def texts(self, column: pa.Array) -> list[np.ndarray]:
        """The ranks of packed ids, for each text."""
        short = id_type(len(self.rank))
        return [self.rank.take(np.frombuffer(v.as_buffer(), short)) if len(v.as_buffer()) else np.zeros(0, np.int32) for v in column]

    def groups(self, batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[Windows]:
        """Windows of about ``rows`` texts at once."""
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield text_windows(self.texts(batch.column("ids").slice(start, rows)))


def count_pairs(coded: DataFrame, pairs) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that ``pairs`` makes of each batch, and how often each comes up; there are at most as many as the vocabulary allows."""
    def count(batches):
        forget_words()
        total = np.zeros(0, np.int64)
        for numbers in pairs(batches):
            n = np.bincount(numbers, minlength=len(total))
            n[:len(total)] += total
            total = n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = coded.select("ids").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    return found["at"].to_numpy(), found["n"].to_numpy()


def rank_ids(coded: DataFrame, file: str) -> Ranks:
    """Order and classes of all ids by their counts in ``coded``."""
    size = len(word_bpe(file)[0].names)
    short = id_type(size)

    def ids(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield np.frombuffer(b"".join(batch.column("ids").slice(start, 1000).to_pylist()), short)

    counts = np.zeros(size)
    at, n = count_pairs(coded, ids)
    counts[at] = n
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(size, np.int32)
    rank[order] = np.arange(1, size + 1)
    classes = np.zeros(size + 1, np.int32)
    classes[1:OWN_CLASSES + 1] = np.arange(1, OWN_CLASSES + 1)
    spread = np.cumsum(np.sqrt(counts[order[OWN_CLASSES:]] + 1e-9))
    left = CLASSES - OWN_CLASSES - 1
    classes[OWN_CLASSES + 1:] = OWN_CLASSES + 1 + np.minimum(spread / spread[-1] * left, left - 1)
    ordered = np.r_[coded.count(), counts[order]] + 1
    last = min(size, np.count_nonzero(counts) + 1)
    return Ranks(np.minimum(rank, last), classes[:last + 1], (ordered / ordered.sum())[:last + 1])


@dataclass
class AttentionModel:
    """The fitted attention, the order of ids, and the counts for the plain word model beside it."""

    file: str
    attention: Parameters
    ranks: Ranks
    counts: DataFrame
    texts: int
    tokens: int
    distinct: int


PIECE = 8192
"""Parameters averaged together; each task sends one such piece of its own to a group."""


def averaged(learned: DataFrame) -> np.ndarray:
    """The mean of all tasks' parameters, weighted by the windows that each has seen."""
    def mean(table: pa.Table) -> pa.Table:
        total, rows = 0.0, 0
        for values, seen in zip(table["values"], table["rows"].to_pylist()):
            total, rows = total + np.frombuffer(values.as_buffer(), np.float32) * float(seen), rows + seen
        return pa.table({"piece": table["piece"][:1], "values": pa.array([(total / rows).astype(np.float32).tobytes()], pa.binary())})

    found = learned.groupBy("piece").applyInArrow(mean, "piece int, values binary").toArrow().sort_by("piece")
    return np.frombuffer(b"".join(found["values"].to_pylist()), np.float32)


def train(docs: DataFrame, file: str, *, passes: int = 1, rate: float = 0.01, id_col: str = "doc_id",
          text_col: str = "text", ids_col: str | None = None) -> AttentionModel:
    """Fit the model to all rows of ``docs`` with the subword vocabulary in ``file``.

    ``ids_col`` names the ids of :func:`with_ids`, if ``docs`` has them.
    """
    counts = stored(count_words(docs, id_col, text_col), "word-counts")
    said, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    coded = docs.select(F.col(ids_col).alias("ids")) if ids_col else with_ids(docs, file, id_col=id_col, text_col=text_col).select("ids")
    texts = coded.count()
    ranks = rank_ids(coded, file)
    spark, size = docs.sparkSession, len(ranks.classes)
    shared = spark.sparkContext.broadcast(ranks)

    def followers(batches):
        for group in shared.value.groups(batches):
            at = np.flatnonzero(group.counted)
            yield shared.value.classes[group.ids[at - 1]].astype(np.int64) * size + group.ids[at]

    at, n = count_pairs(coded, followers)
    follows = np.zeros((size, CLASSES), np.float32)
    follows[at % size, at // size] = n
    present = fresh_parameters(np.log((follows + CALM * ranks.share[:, None]) / (follows.sum(0) + CALM)))
    fitted = [k for k in present if k != "follows"]
    for turn in range(passes):
        start = spark.sparkContext.broadcast(present)

        def learn(batches, start=start, step=rate / (turn + 1)):
            seen = 0

            def groups():
                nonlocal seen
                for group in shared.value.groups(batches):
                    seen += len(group.starts)
                    yield group

            after = climb(start.value, groups(), step, classes=shared.value.classes)
            if seen:
                flat = np.concatenate([after[k].ravel() for k in fitted]).astype(np.float32)
                pieces = [flat[i:i + PIECE].tobytes() for i in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary()),
                                                  pa.array([seen] * len(pieces), pa.int64())], ["piece", "values", "rows"])

        mean = averaged(coded.mapInArrow(learn, "piece int, values binary, rows long"))
        if len(mean):
            cuts = np.cumsum([present[k].size for k in fitted])[:-1]
            present = present | {k: part.reshape(present[k].shape) for k, part in zip(fitted, np.split(mean, cuts))}
    # Every text ends with one token more, the same for all.
    return AttentionModel(file, present, ranks, counts, texts, said + texts, distinct + (texts > 0))


SCORED = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("known", pa.float64()),
                    ("score", pa.float64()), ("rare", pa.list_(pa.binary()))])


def score(docs: DataFrame, model: AttentionModel, *, id_col: str = "doc_id", text_col: str = "text",
          ids_col: str | None = None) -> DataFrame:
    """Score every whole text of ``docs``; null and empty texts consist of their end alone.

    Returns per row ``id``, ``n_tokens`` (words and the end), ``n_known`` (those met
    in training), ``base_score`` (log10 by add-one word counts) and ``score`` (log10
    by the attention model).  Repeated rows are scored alike.  ``ids_col`` is as in :func:`train`.
    """
    spark = docs.sparkSession
    top = model.counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    shared = spark.sparkContext.broadcast((model.attention, model.ranks, top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1)))
    end = log10(model.texts + 1)

    def rate(batches):
        forget_words()
        attention, ranks, common, logs = shared.value
        common = pa.array(common, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                scores = log_probabilities(attention, ranks.texts(part.column("ids")), ranks.classes)
                words = as_words([t.as_py().lower() for t in part.column("text")])
                said = words.flatten().dictionary_encode()
                spelled = said.dictionary.view(pa.binary())
                at = pc.index_in(spelled, value_set=common)
                known = np.r_[logs, -1.0][at.fill_null(len(logs)).to_numpy()]
                known[pc.equal(pc.binary_length(spelled), 0).to_numpy(zero_copy_only=False)] = np.nan  # a text without words
                order, borders = said.indices.to_numpy(), words.offsets.to_numpy()
                each = known[order]
                rare = np.flatnonzero(each == -1)
                total = lambda values: np.diff(np.r_[0, np.cumsum(values)][borders])
                n_words, n_rare = total(~np.isnan(each)), total(each == -1)
                sums = np.add.reduceat(np.where(each > 0, each, 0), borders[:-1])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.nulls(len(part), pa.int64()), pa.array(n_words + 1), pa.array(n_words + 1 - n_rare),
                    pa.array(sums + end), pa.array(np.array(scores) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_rare)], pa.int32()), spelled.take(pa.array(order[rare])))],
                    schema=SCORED)

    coded = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                         F.col(ids_col).alias("ids")) if ids_col else with_ids(docs, model.file, id_col=id_col, text_col=text_col))
    rated = stored(coded.mapInArrow(
        rate, "id long, row long, n_tokens long, n_known long, known double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = rated.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
    found = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    every = model.tokens + model.distinct + 1
    return rated.drop("rare").join(found, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("known") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(log10(every))).alias("base_score"), "score")
