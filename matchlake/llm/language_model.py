"""Score texts with a log-bilinear neural language model over word classes.

Every word belongs to a class: the end of a text and each frequent word have
their own, other words share one by their ending. The model predicts a token's
class from the classes of the two tokens before it: their vectors, each turned
by its place's matrix, are added and multiplied with the vectors of all
classes. As it sees classes alone, the counts of all triples of neighbouring
classes hold everything it can learn from the training texts. It is trained on
the different triples by noise-contrastive estimation: on the driver from the
counts of pairs, a table of fixed size, then in tasks that each take a part of
the triples and average their parameters. Within a class, words have their share of the class's smoothed counts, so all tokens together have
probability one, with one unseen word in each shared class.

The sum over all classes that normalises a prediction splits into a factor for
each of the two places, so one matrix product gives it for every context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved
from matchlake.llm.words import PRINTED, folded, hashes_at, locate, mix

#: Words with a class of their own, after the end of a text; then classes by ending.
FREQUENT, ENDINGS = 767, 256
CLASSES = 1 + FREQUENT + ENDINGS
#: Most frequent words whose counts every task holds; others get theirs by a join.
KEPT_COUNTS = 1 << 16
#: Tokens whose triples are counted in memory at a time.
POOL = 1 << 20
#: Triples, about, that one task learns from before parameters are averaged.
TASK_TRIPLES = 1 << 20
#: States averaged by one task.
MERGED = 16
SMOOTHING = 0.1
END = np.uint64(0)


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending of every token: the words, A-Z in lower case, then the end."""
    data, inside, starts, ends = locate(folded(text), PRINTED)
    pair = data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(ends - 2, starts)]
    return np.append(hashes_at(data, inside, starts, ends), END), np.append(mix(pair) % np.uint64(ENDINGS), END)


@dataclass
class Vocabulary:
    """What the training texts say about tokens; hashes are sorted."""

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray  # of the kept words that have a class of their own, else 0
    mass: np.ndarray  # smoothed counts of each class

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place among the kept words, and whether it is one."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def classify(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, kept = self.lookup(hashes)
        own = np.where(kept, self.classes[at], 0)
        return np.where(hashes == END, 0, np.where(own > 0, own, 1 + FREQUENT + endings.astype(np.int64)))


def count_tokens(texts: DataFrame) -> DataFrame:
    """(``token``, ``ending``, ``n``) of all tokens in column ``text``, counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [tokens(t) for t in batch.column(0).to_pylist()]
            hashes, endings = (np.concatenate(part) for part in zip(*pairs)) if pairs else (np.empty(0, np.uint64),) * 2
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                                              pa.array(n)], names=["token", "ending", "n"])

    return (texts.select("text").mapInArrow(count, "token bigint, ending int, n bigint")
            .groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _least_kept(counts: DataFrame) -> float:
    """A count that no more than ``KEPT_COUNTS`` tokens reach, from a histogram with 32 steps for each doubling."""
    steps = counts.groupBy(F.floor(F.log2("n") * 32).alias("step")).agg(F.count(F.lit(1)).alias("tokens")).collect()
    least, reached = float("inf"), 0
    for step, number in sorted(steps, reverse=True):
        reached += number
        if reached > KEPT_COUNTS:
            break
        least = step
    return 2.0 ** (least / 32) * (1 - 1e-12)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect the kept words and the classes' masses; both are of fixed size."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rows = sorted(counts.where(F.col("n") >= _least_kept(counts)).select("token", "n", "ending").collect(),
                  key=lambda r: (-r["n"], r["token"]))
    hashes = np.array([r["token"] for r in rows], np.int64).view(np.uint64)
    n, words = np.array([r["n"] for r in rows], np.int64), hashes != END
    own = np.where(words, np.cumsum(words), 0)
    own[own > FREQUENT] = 0
    mass = np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():
        mass[1 + FREQUENT + r["ending"]] = r["mass"]
    alone = (own > 0) | ~words
    endings = np.array([r["ending"] for r in rows], np.int64)
    np.subtract.at(mass, 1 + FREQUENT + endings[alone], n[alone] + SMOOTHING)
    mass[1 + FREQUENT:] = np.maximum(mass[1 + FREQUENT:], 0) + SMOOTHING  # the class's unseen word
    mass[own[alone]] = n[alone] + SMOOTHING
    mass[0] = max(mass[0], SMOOTHING)
    order = np.argsort(hashes)
    if not len(order):
        return Vocabulary(0, 0, np.array([END]), np.zeros(1), np.zeros(1, np.int64), np.maximum(mass, SMOOTHING))
    return Vocabulary(total, distinct, hashes[order], n[order], own[order], np.maximum(mass, SMOOTHING))


def context(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two tokens before; ends of text stand before the first."""
    before = np.concatenate([np.zeros(2, classes.dtype), classes])
    return before[1:-1], before[:-2]


def triples(classes: np.ndarray) -> np.ndarray:
    """Each token's class with those one and two tokens before, as one number."""
    one, two = context(classes.astype(np.int64))
    return (classes * CLASSES + one) * CLASSES + two


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to its row of ``total``."""
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    total[at[order][first]] += np.add.reduceat(rows[order], first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 80)))


class LogBilinear:
    """Class vectors, two context matrices and biases."""

    def __init__(self, mass: np.ndarray, size: int = 48, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.rng, self.noise = rng, mass / mass.sum()
        self.bias = np.log(self.noise).astype(np.float32)
        self.into, self.out = (rng.normal(0, 0.1, (len(mass), size)).astype(np.float32) for _ in range(2))
        self.turn = np.stack([np.eye(size), np.zeros((size, size))]).astype(np.float32)

    def _parameters(self) -> tuple[np.ndarray, ...]:
        return self.into, self.out, self.bias, self.turn

    def state(self) -> np.ndarray:
        """All parameters in one row of fixed size."""
        return np.concatenate([p.ravel() for p in self._parameters()])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for p in self._parameters():
            p[...] = state[at:at + p.size].reshape(p.shape)
            at += p.size

    def learn_pairs(self, counts: np.ndarray, steps: int = 150, samples: int = 64, rate: float = 0.02) -> None:
        """Tell classes from noise by the class before alone.

        ``counts`` holds how often each class (row) is followed by each other
        (column). It is small enough to weigh every class as noise instead of
        drawing ``samples`` for each token.
        """
        share = counts / max(counts.sum(), 1)
        true = share.astype(np.float32)
        noise = (share.sum(axis=1, keepdims=True) * samples * self.noise).astype(np.float32)
        expected = np.log(samples * self.noise).astype(np.float32)
        values = self.into, self.out, self.bias, self.turn[0]
        squares = [np.zeros_like(v) for v in values]
        for _ in range(steps):
            predicted = self.into @ self.turn[0]
            likely = _sigmoid(predicted @ self.out.T + self.bias - expected)
            ahead = true * (1 - likely) - noise * likely
            back = ahead @ self.out
            slopes = back @ self.turn[0].T, ahead.T @ predicted, ahead.sum(axis=0), self.into.T @ back
            for value, slope, square in zip(values, slopes, squares):
                square += (slope ** 2 - square) / 10
                value += np.float32(rate) * slope / (np.sqrt(square) + 1e-9)

    def learn(self, found: np.ndarray, counts: np.ndarray, batch: int = 4096, samples: int = 32, rate: float = 0.02) -> None:
        """Pass once over different ``triples``, weighted by their ``counts``, in random order and AdaGrad steps."""
        sums = [np.full(p.shape, 1e-2, np.float32) for p in self._parameters()]
        order, weights = self.rng.permutation(len(found)), (counts / counts.mean()).astype(np.float32)
        for i in range(0, len(found), batch):
            part = order[i:i + batch]
            rest, two = np.divmod(found[part], CLASSES)
            seen, one = np.divmod(rest, CLASSES)
            slopes = self._slopes(one, two, seen, weights[part], samples)
            for value, slope, total in zip(self._parameters(), slopes, sums):
                slope /= len(part)
                total += slope ** 2
                value += np.float32(rate) * slope / np.sqrt(total)

    def _slopes(self, one: np.ndarray, two: np.ndarray, seen: np.ndarray, weights: np.ndarray,
                samples: int) -> tuple[np.ndarray, ...]:
        noise = self.rng.choice(len(self.bias), samples, p=self.noise)
        a, b, target, others = self.into[one], self.into[two], self.out[seen], self.out[noise]
        predicted = a @ self.turn[0] + b @ self.turn[1]
        expected = np.log(samples * self.noise).astype(np.float32)
        up = weights * _sigmoid(expected[seen] - (predicted * target).sum(axis=1) - self.bias[seen])
        down = -weights[:, None] * _sigmoid(predicted @ others.T + self.bias[noise] - expected[noise])
        ahead = up[:, None] * target + down @ others
        into, out = np.zeros_like(self.into), np.zeros_like(self.out)
        _add_rows(into, one, ahead @ self.turn[0].T)
        _add_rows(into, two, ahead @ self.turn[1].T)
        _add_rows(out, seen, up[:, None] * predicted)
        _add_rows(out, noise, down.T @ predicted)
        bias = np.bincount(seen, up, len(self.bias)) + np.bincount(noise, down.sum(axis=0), len(self.bias))
        return into, out, bias.astype(np.float32), np.stack([a.T @ ahead, b.T @ ahead])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms of a class given the class one and two before (rows), and the log of each context's sum."""
        into, out, bias, turn = (p.astype(np.float64) for p in self._parameters())
        one = into @ turn[0] @ out.T + bias
        two = into @ turn[1] @ out.T
        tops = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        whole = np.log(np.exp(one - tops[0]) @ np.exp(two - tops[1]).T) + tops[0] + tops[1].T
        return tuple(t.astype(np.float32) for t in (one, two, whole))

    def log_probability(self, tables: tuple[np.ndarray, ...], classes: np.ndarray) -> float:
        """Natural logarithm of a sequence of classes."""
        one, two = context(classes)
        return float((tables[0][one, classes] + tables[1][two, classes] - tables[2][one, two]).sum(dtype=np.float64))


def count_triples(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """(``triple``, ``n``) of all tokens in column ``text``, counted in each task first."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], names=["triple", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                pool.append(triples(words.classify(*tokens(text.as_py()))))
                size += len(pool[-1])
                if size >= POOL:
                    yield counted(pool)
                    pool, size = [], 0
        if pool:
            yield counted(pool)

    return texts.select("text").mapInArrow(count, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of the states in all batches, weighted by the tokens behind each."""
    seen, total = 0, np.zeros(1)
    for batch in batches:
        for n, state in zip(batch.column("seen").to_pylist(), batch.column("state")):
            seen, total = seen + n, total + n * np.frombuffer(state.as_buffer(), np.float32).astype(np.float64)
    if seen:
        yield _state(seen, total / seen)


def _state(seen: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([state.astype(np.float32).tobytes()])], names=["seen", "state"])


def train(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """Learn the classes of all ``texts``; only a table of pairs and one averaged state reach the driver.

    Triples are dealt to tasks by their value and sorted, so the same texts
    give the same model however they are stored.
    """
    model = LogBilinear(words.mass)
    if not words.total:
        return model
    found = saved(count_triples(texts, words))
    pair = F.floor(F.col("triple") / CLASSES).cast("int")
    pairs = found.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES * CLASSES)
    counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    model.learn_pairs(counts.reshape(CLASSES, CLASSES).T)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("triple", pa.int32()), ("n", pa.int64())]))
        if len(rows):
            values, n = rows["triple"].to_numpy().astype(np.int64), rows["n"].to_numpy()
            model.rng = np.random.default_rng(TaskContext.get().partitionId())
            model.learn(values, n)
            yield _state(int(n.sum()), model.state())

    parts, schema = -(-found.count() // TASK_TRIPLES), "seen bigint, state binary"
    states = found.repartition(parts, "triple").sortWithinPartitions("triple").mapInArrow(learn, schema)
    merging = True
    while merging:
        parts = -(-parts // MERGED)
        states, merging = states.repartition(parts).sortWithinPartitions("seen", "state").mapInArrow(_average, schema), parts > 1
    model.restore(np.frombuffer(states.first()["state"], np.float32))
    return model


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``training`` holds.

    One row for each document: its id, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token counts alone) and ``score`` (by the model). A null text has
    no words, only its end. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), training.alias("training"))
    learnt = texts.where("training")
    counts = saved(count_tokens(learnt))
    words = vocabulary(counts)
    model = train(learnt, words)
    tables = model.tables()
    log_mass, log_counts = np.log10(words.mass), np.log10(words.counts + SMOOTHING)

    def score(value: str | None) -> dict:
        hashes, endings = tokens(value)
        classes = words.classify(hashes, endings)
        at, kept = words.lookup(hashes)
        by_count = log_counts[at] * kept
        return {"n_tokens": len(hashes), "n_known": int(kept.sum() if words.total else 0), "by_count": float(by_count.sum()),
                "by_model": model.log_probability(tables, classes) / np.log(10) + float((by_count - log_mass[classes]).sum()),
                "others": hashes[~kept].view(np.int64)}

    @F.pandas_udf("struct<n_tokens:bigint,n_known:bigint,by_count:double,by_model:double,others:array<bigint>>")
    def scored(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score(v) for v in values], columns=["n_tokens", "n_known", "by_count", "by_model", "others"])

    rows = saved(texts.select("id", F.monotonically_increasing_id().alias("row"), scored("text").alias("s"))
                 .select("id", "row", "s.*"))
    rare = (rows.select("row", F.explode("others").alias("token"))
            .join(counts.select("token", "n"), "token", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare"), F.count("n").alias("rare_known")))
    rest = F.coalesce("rare", F.lit(0.0))
    level = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("by_count") + rest - F.col("n_tokens") * level).alias("base_score"), (F.col("by_model") + rest).alias("score"))
