"""Text quality by similarity-weighted votes of labelled neighbours in a latent-semantic space."""

from __future__ import annotations

from collections import Counter
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

TERMS = 1024
REPEATS = 4
WORDS = 1024
WORD_WEIGHT = 0.5
WIDTH = TERMS + REPEATS + WORDS
DIMENSIONS = 64
NEIGHBOURS = 15
SAMPLE_PER_LABEL = 1000
THRESHOLD = 0.3

# Classes of UTF-8 bytes, so that terms describe writing style in any language:
# 1 small or non-ASCII letters, 2 capitals, 3 digits, 4 line ends, 5 spaces and
# controls, 6 to 31 the other signs.
CLASSES = np.array(
    [1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b == 10 else 5 if b <= 32 else 6 + b % 26 for b in range(256)],
    np.uint8,
)


def terms(text: str | None) -> np.ndarray:
    """The term weights of a whole text: its class trigrams, its shares of repeated words and phrases, and its words by hash."""
    out = np.zeros(WIDTH, np.float32)
    if not text:
        return out
    b = CLASSES[np.frombuffer(text.encode(), np.uint8)].astype(np.int32)
    if len(b) >= 3:
        code = (b[:-2] << 10) + (b[1:-1] << 5) + b[2:]
        out[:TERMS] = np.sqrt(np.bincount((code * 40503 >> 4) % TERMS, minlength=TERMS) / len(code))
    words = text.split()
    if words:
        counted = Counter(words)
        places = np.fromiter((crc32(w.lower().encode()) % WORDS for w in counted), np.int64, len(counted))
        shares = np.bincount(places, np.fromiter(counted.values(), np.float64, len(counted)), WORDS) / len(words)
        out[TERMS + REPEATS :] = WORD_WEIGHT * np.sqrt(shares)
        following = words[1:]
        counts = (
            sum(map(eq, words, following)),
            len(words) - len(counted),
            max(0, len(following) - len(set(zip(words, following, strict=False)))),
            max(0, len(words) - 2 - len(set(zip(words, following, words[2:], strict=False)))),
        )
        out[TERMS : TERMS + REPEATS] = np.array(counts, np.float32) / len(words)
    return out


def principal_axes(centred: np.ndarray, rounds: int = 8) -> np.ndarray:
    """The ``DIMENSIONS`` directions of greatest variance, by subspace iteration: no matrix of terms by terms is built."""
    basis = np.random.default_rng(0).normal(size=(centred.shape[1], DIMENSIONS + 16)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
    turn = np.linalg.svd(centred @ basis, full_matrices=False)[2]
    return basis @ turn[:DIMENSIONS].T


class NeighbourVote:
    """Labelled vectors in the latent space of their own terms; a fixed number of rows, whatever the corpus."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.mean = weights.mean(axis=0) if len(labels) else np.zeros(WIDTH, np.float32)
        self.axes = principal_axes(weights - self.mean)
        self.vectors = self._latent(weights)

    def _latent(self, weights: np.ndarray) -> np.ndarray:
        v = (weights - self.mean) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None], block: int = 1024) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled texts, weighted by the fourth power of the cosine."""
        out = np.full(len(texts), self.prior)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts) if k else 0, block):
            cosine = self._latent(np.array([terms(t) for t in texts[at : at + block]])) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 4
            total = weight.sum(axis=1)
            vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
            out[at : at + block] = np.where(total > 0, vote, self.prior)
        return np.clip(out, 0.0, 1.0)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> NeighbourVote:
    """Learn from at most ``sample`` labelled documents of each label, chosen by the hash of their ids."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    by_hash = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = stored(by_hash[0].union(by_hash[1]), "quality")

    @F.pandas_udf("binary")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([terms(t).tobytes() for t in texts], dtype=object)

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", weights("text").alias("w")).toPandas()
    rows = rows.sort_values(["doc_id", "quality"], kind="stable")
    matrix = np.frombuffer(b"".join(rows["w"]), np.float32).reshape(-1, WIDTH)
    return NeighbourVote(matrix, rows["quality"].to_numpy(np.float32))


def with_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher where label 1 is likelier.

    The labelled vectors (a bounded sample) are broadcast, and every
    document's whole text is compared with all of them where it is read,
    without a shuffle. Null and empty texts are scored by the labelled
    texts nearest to an empty one. Without any usable label every score is
    0.5. Only ``text`` enters a score.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, sample))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores(texts.tolist()), dtype="float64")

    return docs.withColumn("score", score("text"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``."""
    scored = with_quality(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, labels)
    kept = scored.filter(F.col("score") >= threshold).drop("score")
    return kept.withColumnRenamed("_score", "score") if "score" in docs.columns else kept
