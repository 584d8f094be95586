"""Quality classifier: labelled neighbours vote, weighted by similarity.

Texts become vectors of a latent semantic space: hashed three-byte sequences and
repeated words are counted, weighted by rarity and projected on the main
directions of a sample of labelled documents. The labelled vectors are broadcast,
and every document is compared with all of them in blocks of exact cosine
products. The most similar ones vote with their label.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bytes_of, first_by_hash, stage

#: Hashed terms; the last one counts words that repeat the word before.
TERMS = 2048
#: Dimensions of the latent space.
DIMENSIONS = 64
NEIGHBOURS = 25
#: Documents compared with the labelled ones at once.
STEP = 256
#: Bytes of text hashed at once.
BLOCK = 1 << 20


def term_counts(text: bytes) -> np.ndarray:
    """Counts of the hashed terms of a whole text."""
    counts = np.zeros(TERMS, np.int64)
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(data) - 2, 0), BLOCK):
        part = data[start: start + BLOCK + 2].astype(np.uint32)
        mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D).astype(np.uint32)
        counts += np.bincount((mixed >> 12) % (TERMS - 1), minlength=TERMS)
    words = text.split()
    counts[-1] = sum(map(bytes.__eq__, words, islice(words, 1, None)))
    return counts


def damped(counts: np.ndarray) -> np.ndarray:
    """Term shares on a scale on which doubling a small share counts most."""
    total = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return np.sqrt(counts / total).astype(np.float32)


@dataclass
class Voters:
    """The latent space and the labelled vectors in it."""

    centre: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray, seed: int = 9) -> Voters:
        """Find the main directions of labelled term counts by a randomised decomposition."""
        shares = damped(counts)
        rarity = np.log1p(len(counts) / np.maximum((counts > 0).sum(axis=0), 1)).astype(np.float32)
        centre = shares.mean(axis=0)
        rows = (shares - centre) * rarity
        size = min(DIMENSIONS, *rows.shape)
        basis = rows.T @ np.random.default_rng(seed).standard_normal((len(rows), size)).astype(np.float32)
        for _ in range(4):
            basis = rows.T @ (rows @ np.linalg.qr(basis)[0])
        voters = Voters(centre, rarity[:, None] * np.linalg.qr(basis)[0], np.zeros(0), labels.astype(np.float32))
        voters.vectors = voters.place(counts)
        return voters

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space."""
        vectors = (damped(counts) - self.centre) @ self.weights
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest labelled vectors."""
        cosines = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def fit_voters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_fit_rows: int = 6_000
) -> Voters | None:
    """Fit on at most ``max_fit_rows`` labelled documents, chosen by a hash of the key.

    ``labels`` holds the key and ``quality`` (1 good, 0 bad; others are left
    out). Without labelled documents the result is None.
    """

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(t).astype(np.uint32).tobytes() for t in bytes_of(texts)], pa.binary())

    labelled = stage(labels.where("quality in (0, 1)").select(key, "quality").join(docs.select(key), key, "left_semi"))
    chosen = first_by_hash(labelled, key, max_fit_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, "quality", counted(F.col(text)).alias("counts"))
    table = rows.toArrow().sort_by([(key, "ascending"), ("quality", "ascending")])
    if not table.num_rows:
        return None
    counts = np.stack([np.frombuffer(x.as_py(), np.uint32) for x in table.column("counts")]).astype(np.int64)
    return Voters.fit(counts, table.column("quality").to_numpy())


def quality_score(text: Column, voters: Voters | None) -> Column:
    """Score from 0 to 1 for a text column; higher means a good label is likelier.

    Null and empty texts are placed like a text without terms. Without voters
    every score is 0.5.
    """
    if voters is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        source, scores = bytes_of(texts), []
        while counts := [term_counts(t) for t in islice(source, STEP)]:
            scores.append(voters.score(np.stack(counts)))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return of_batch(text)
