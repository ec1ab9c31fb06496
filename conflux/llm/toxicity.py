"""Toxicity scores from a linear classifier over averaged subword embeddings.

A word is the bag of its character n-grams, each with an embedding; a passage
of eight words is the mean of its n-gram embeddings, and a linear softmax on
that mean tells toxic from clean.  Embeddings and softmax are trained together
on a bounded sample of labelled documents.  Misspelt and inflected words share
n-grams with known ones, so they need not occur in the sample.  A document is
as toxic as its most toxic passage, whatever its length.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.llm.contamination import words_of
from conflux.llm.texts import map_texts, read_table

BUCKETS, DIMENSIONS, PASSAGE = 1 << 18, 4, 8
#: Labelled documents that the model is fitted on; the rest of the labels are not read.
SAMPLE_DOCUMENTS = 4000
#: A document is called toxic from this score on.
THRESHOLD = 0.7
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Scale of the mean, so that small embeddings can decide.
SCALE = 50.0


def subwords(word: bytes) -> list[int]:
    """Buckets of the word's n-grams of three to six bytes, its ends marked."""
    marked = b"<" + word + b">"
    size = len(marked)
    return [zlib.crc32(marked[i : i + n]) % BUCKETS for n in (3, 4, 5, 6) for i in range(size - n + 1)]


class Passages:
    """Documents as passages of words, each word as its n-gram buckets, in flat arrays."""

    def __init__(self, texts: list[str]):
        known: dict[bytes, int] = {}
        words, sizes = [], []
        for text in texts:
            own = [known.setdefault(w, len(known)) for w in words_of(text)]
            words += own
            sizes.append(len(own))
        grams = [subwords(w) for w in known]
        self.grams = np.array([g for own in grams for g in own], dtype=np.int64)
        self.gram_count = np.array([len(own) for own in grams], dtype=np.int64)
        self.gram_start = np.cumsum(self.gram_count) - self.gram_count
        self.words = np.array(words, dtype=np.int64)
        counts = [-(-n // PASSAGE) for n in sizes]
        self.document = np.repeat(np.arange(len(texts)), counts)
        first = np.repeat(np.cumsum(sizes) - sizes, counts).astype(np.int64)
        order = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.start = (first + order * PASSAGE).astype(np.int64)
        self.size = np.minimum(PASSAGE, np.repeat(np.cumsum(sizes), counts) - self.start).astype(np.int64)

    def batch(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-gram buckets of the passages, which passage each is of, and its share in the mean."""
        words = self.words[_ranges(self.start[passages], self.size[passages])]
        counts = self.gram_count[words]
        owner = np.repeat(np.repeat(np.arange(len(passages)), self.size[passages]), counts)
        total = np.maximum(np.bincount(owner, minlength=len(passages)), 1)
        return self.grams[_ranges(self.gram_start[words], counts)], owner, SCALE / total[owner]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + size), one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _best(scores: np.ndarray, documents: np.ndarray, n: int) -> np.ndarray:
    best = np.full(n, -np.inf)
    np.maximum.at(best, documents, scores)
    return best


def train(texts: list[str], labels: list[int], updates: int = 3000, seed: int = 7) -> tuple[np.ndarray, float]:
    """Log-odds that each n-gram bucket adds to a passage when averaged, and the constant beside them.

    A fifth of either class is held back to place the threshold: the constant
    is shifted so that the best cut between the two scores ``THRESHOLD``.  The
    passages are gone through three times, and as often as it takes to make
    ``updates`` steps.
    """
    y = np.array(labels, dtype=np.int64)
    held = np.zeros(len(y), dtype=bool)
    for label in (0, 1):
        held[np.flatnonzero(y == label)[::5]] = True
    check, truth = Passages([t for t, h in zip(texts, held, strict=True) if h]), y[held]
    data, y = Passages([t for t, h in zip(texts, held, strict=True) if not h]), y[~held]
    if not y.any():
        return np.zeros(BUCKETS, np.float32), -20.0
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    # An n-gram of a few words only would fit noise.
    uses = np.bincount(data.grams, np.repeat(np.bincount(data.words, minlength=len(data.gram_count)), data.gram_count), BUCKETS)
    rare = uses < max(3, len(data.words) / 100_000)
    vectors[rare] = 0
    softmax = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([1.0, -1.0], dtype=np.float32)
    steps = np.full(BUCKETS, 1e-8, np.float32), np.full((DIMENSIONS, 2), 1e-8, np.float32)
    target = y[data.document]
    chosen = np.arange(len(target))
    for epoch in range(max(3, -(-updates * 64 // max(len(target), 1)))):
        if epoch:
            # A toxic document need not be toxic throughout: only its most toxic passages teach from now on.
            odds = vectors @ (softmax[:, 1] - softmax[:, 0])
            scores = np.concatenate([_scores(data, odds, part) for part in np.array_split(np.arange(len(target)), 64)])
            best = _best(scores, data.document, len(y))[data.document]
            chosen = np.flatnonzero((target == 0) | (scores >= best) | (scores > 2))
        rng.shuffle(chosen)
        for at in range(0, len(chosen), 64):
            part = chosen[at : at + 64]
            grams, owner, share = data.batch(part)
            mean = np.stack([np.bincount(owner, share * vectors[grams, d], len(part)) for d in range(DIMENSIONS)], 1)
            z = mean @ softmax + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(len(part)), target[part]] -= 1
            back = (error @ softmax.T)[owner] * (share / len(part))[:, None]
            used, which = np.unique(grams, return_inverse=True)
            slope = np.stack([np.bincount(which, back[:, d], len(used)) for d in range(DIMENSIONS)], 1)
            slope[rare[used]] = 0
            steps[0][used] += (slope**2).mean(1)
            vectors[used] -= 0.05 * slope / np.sqrt(steps[0][used])[:, None]
            slope = mean.T @ error / len(part)
            steps[1][:] += slope**2
            softmax -= 0.05 * slope / np.sqrt(steps[1])
            bias -= 0.05 * error.mean(0)
    odds = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    constant = float(bias[1] - bias[0])
    scores = _best(_scores(check, odds, np.arange(len(check.start))) + constant, check.document, len(truth))
    return odds, constant - _cut(scores, truth) + float(np.log(THRESHOLD / (1 - THRESHOLD)))


def _scores(data: Passages, odds: np.ndarray, passages: np.ndarray) -> np.ndarray:
    if not len(passages):
        return np.zeros(0)
    grams, owner, share = data.batch(passages)
    return np.bincount(owner, share * odds[grams], len(passages))


def _cut(scores: np.ndarray, truth: np.ndarray) -> float:
    """Where a cut separates the two classes best (F1): in the gap between scores, nearer to the toxic side."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(truth[order])
    if not len(right) or not right[-1]:
        return 0.0
    f1 = 2 * right / (np.arange(1, len(order) + 1) + right[-1])
    k = int(np.argmax(f1))
    low = scores[order[k + 1]] if k + 1 < len(order) and np.isfinite(scores[order[k + 1]]) else scores[order[k]] - 1
    return float(0.7 * scores[order[k]] + 0.3 * low)


class Scorer:
    """Scores whole texts with a trained model; remembers the words it has met."""

    def __init__(self, odds: np.ndarray, constant: float):
        self.odds, self.constant = odds, constant
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums, self.counts = np.zeros(0), np.zeros(0)

    def __call__(self, texts: list[str]) -> list[float]:
        if len(self.known) > REMEMBERED:
            self.clear()
        known, before, rows = self.known, len(self.known), []
        for text in texts:
            rows.append([known.setdefault(w, len(known)) for w in words_of(text)])
        if len(known) > before:
            grams = [subwords(w) for w in list(known)[before:]]
            counts = np.array([len(g) for g in grams])
            flat = np.array([x for g in grams for x in g], dtype=np.int64)
            sums = np.bincount(np.repeat(np.arange(len(grams)), counts), self.odds[flat], len(grams))
            self.sums, self.counts = np.concatenate([self.sums, sums]), np.concatenate([self.counts, counts])
        scores = []
        for row in rows:
            if not row:
                scores.append(0.0)
                continue
            words, starts = np.array(row), np.arange(0, len(row), PASSAGE)
            total = np.maximum(np.add.reduceat(self.counts[words], starts), 1)
            z = SCALE * (np.add.reduceat(self.sums[words], starts) / total).max() + self.constant
            scores.append(float(1 / (1 + np.exp(-np.clip(z, -50, 50)))))
        return scores


def held_out(id_col: str) -> F.Column:
    """Rows that never teach: the checksum of their id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Trains on at most ``sample`` labelled documents outside the held-out third, drawn by a hash of their id."""
    drawn = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample)
        .dropDuplicates(["doc_id"])
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text or ""))
    return train([r.text or "" for r in rows], [r.toxic for r in rows])


def score_toxicity(
    df: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) for every text; 0 for one without words."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = Scorer(*shared.value)
        return lambda texts: [scorer(texts)]

    scored = map_texts(df, text_col, make, T.StructType().add("toxicity_score", "double"), keep)
    score = F.col("toxicity_score")
    return scored.select(*keep, score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a model trained on the labelled ones."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
