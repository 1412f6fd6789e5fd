"""Score document quality by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: counts of hashed terms, weighted by how
rare a term is, projected on the main directions of the labelled documents.  The
labelled vectors are few and bounded, so every executor holds all of them and
compares each document with every one; the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used at most; chosen by hash of their id.  Bounds the broadcast (about 1 MB) and the fit.
SAMPLE = 4096
#: Hashed terms, directions kept, voters per document, and documents compared at a time.
TERMS, DIRECTIONS, VOTERS, BLOCK = 2048, 48, 25, 512
#: Weight of repeated words and lines, which are two terms among some hundreds.
REPEATS = 4
#: Power of the similarity by which a neighbour's vote counts.
SHARPNESS = 8


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of a text's three-byte runs, and of words and lines that repeat the one before."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(TERMS + 2, np.float32)
    for start in range(0, len(raw), 1 << 20):
        b = np.frombuffer(raw[start:start + (1 << 20) + 2], np.uint8).astype(np.uint32)
        if len(b) > 2:
            codes = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 21
            counts[:TERMS] += np.bincount(codes, minlength=TERMS)
    words, lines = raw.split(), raw.split(b"\n")
    counts[TERMS] = sum(a == b for a, b in zip(words, words[1:]))
    counts[TERMS + 1] = len(lines) - len(set(lines))
    counts = np.log1p(counts / max(1, len(words)) * 200)
    counts[TERMS:] *= REPEATS
    return counts


@dataclass(frozen=True)
class Voters:
    """``rarity`` per term, ``directions`` (terms by directions), unit ``vectors`` and ``labels`` of the labelled documents."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[str | None]) -> np.ndarray:
        terms = np.array([term_counts(t) for t in texts], np.float32).reshape(-1, TERMS + 2) * self.rarity
        return _unit(_unit(terms) @ self.directions)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest, between 0 and 1; the overall share where nothing is similar, and 0.5 without voters."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for start in range(0, len(texts), BLOCK):
            near = self.place(texts[start:start + BLOCK]) @ self.vectors.T
            k = min(VOTERS, near.shape[1])
            who = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(near, who, axis=1), 0, 1).astype(np.float64) ** SHARPNESS + 1e-9
            scores.append((weight * self.labels[who]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(scores) if scores else np.zeros(0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(terms: np.ndarray, labels: list[int]) -> Voters:
    """Directions and vectors of labelled documents, given the ``term_counts`` of each; without any, there are no voters."""
    terms = np.asarray(terms, np.float32).reshape(-1, TERMS + 2)
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(terms * rarity)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    directions = np.ascontiguousarray(vectors[:, ::-1][:, :DIRECTIONS])
    return Voters(rarity, directions, _unit(weighted @ directions), np.array(labels, np.float64))


def held_out(key: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def fit_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", size: int = SAMPLE) -> Voters:
    """Fit on at most ``size`` labelled documents outside the held-out fifth.

    Null ids, null labels and labels without a document are not used.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    )
    # Texts stay on the executors; a document's counts take 8 KB, however long it is.
    counts = F.pandas_udf(lambda texts: texts.map(lambda text: term_counts(text).tobytes()), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", counts("text").alias("counts")).orderBy("doc_id", "label", "counts").limit(size).collect()
    return fit(np.array([np.frombuffer(r["counts"], np.float32) for r in rows]), [r["label"] for r in rows])


def score(docs: DataFrame, voters: Voters, text: str = "text") -> Column:
    """Score of every whole text; null and empty texts get one as well."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return of(docs[text])
