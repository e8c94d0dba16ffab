"""Quality scores by a vote of the nearest labelled documents.

A document is described by terms of its writing (which kinds of characters follow each
other, how long its words are and how often they repeat) and by its words, which count less.
Latent-semantic analysis of a labelled sample turns the weighted term counts into short
vectors.  The sample's vectors go to every task, which takes the exact cosines of its
documents with all of them, block by block, and lets the nearest vote.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.common import map_texts


SAMPLE_DOCUMENTS = 4_000    # labelled documents that are learned from, chosen by a hash of their id
DIMENSIONS = 48
NEIGHBOURS = 25
SHARPNESS = 8               # a neighbour's weight is its cosine to this power
BLOCK = 500                 # documents compared with the sample at once

# Kinds of bytes: white space, line end, lower case (and all beyond ASCII), upper case, digit,
# and each mark of punctuation for itself.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 5 + len(PUNCTUATION)
LENGTHS = 20                # words of this length and over are one term
TERMS = KINDS * KINDS + LENGTHS + 3
WORDS = 1024                # terms that all words share by a hash
WORD_SHARE = 0.5            # length of a document's words beside its writing


def _kinds() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[10, 13]] = 1
    table[ord("a"):ord("z") + 1] = table[128:] = 2
    table[ord("A"):ord("Z") + 1] = 3
    table[ord("0"):ord("9") + 1] = 4
    table[list(PUNCTUATION)] = np.arange(5, KINDS)
    return table


KIND = _kinds()


def count_terms(text: bytes) -> np.ndarray:
    """How often each term occurs in UTF-8 ``text``."""
    kind = KIND[np.frombuffer(text, np.uint8)]
    kind = kind[np.r_[True, kind[1:] != kind[:-1]][:len(kind)]]     # a run counts once
    words = text.split()
    lengths = np.bincount(np.minimum([len(w) for w in words] or [0], LENGTHS) - 1 + (not words), minlength=LENGTHS)
    again = sum(map(eq, words, words[1:]))
    hashed = [crc32(w) % WORDS for w in text.lower().split()]
    return np.concatenate([np.bincount(kind[:-1] * KINDS + kind[1:], minlength=KINDS * KINDS),
                           lengths * bool(words), [again, len(words) - len(set(words)), 1],
                           np.bincount(np.array(hashed, np.int64), minlength=WORDS)]).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray         # of each term
    axes: np.ndarray            # terms x dimensions
    vectors: np.ndarray         # of the labelled documents, one in each row
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        return _unit(_weigh(np.stack([count_terms(t) for t in texts]), self.weights) @ self.axes)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Similarity-weighted share of good documents among each text's nearest neighbours."""
        near = self.embed(texts) @ self.vectors.T
        nearest = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
        weight = np.clip(np.take_along_axis(near, best, 1), 1e-6, 1) ** SHARPNESS
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    terms = np.log1p(counts) * weights
    return np.hstack([_unit(terms[:, :TERMS]), _unit(terms[:, TERMS:]) * WORD_SHARE]).astype(np.float32)


def fit_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Latent-semantic axes and vectors of labelled texts."""
    counts = np.stack([count_terms(t) for t in texts])
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    terms = _weigh(counts, weights)
    # The leading right singular vectors, from the terms' own products.
    _, axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    model = QualityModel(weights, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, 0)),
                         np.asarray(labels, np.float32))
    model.vectors = _unit(terms @ model.axes)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on at most SAMPLE_DOCUMENTS of ``documents`` that have a non-null ``quality`` in ``labels``.

    Both are joined by ``doc_id``; repeated rows are learned from as often as they match.
    None if there is no labelled document.
    """
    chosen = (labels.select("doc_id", "quality").filter("quality is not null and doc_id is not null")
              .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_DOCUMENTS))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit_quality([(r.text or "").encode() for r in sample], [r.quality for r in sample]) if sample else None


def score_quality(documents: DataFrame, model: QualityModel | None, threshold: float = 0.7,
                  carry: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``threshold`` on) to every document.

    ``carry`` names the columns to keep, by default all; old columns of the added names are
    replaced.  Null texts are scored as empty ones.  Without a model nothing speaks against a
    document and its score is 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list:
        data = [t.encode() for t in texts]
        scores = np.ones(len(data)) if shared.value is None else np.concatenate(
            [shared.value.score(data[i:i + BLOCK]) for i in range(0, len(data), BLOCK)])
        return [scores.astype(float), (scores >= threshold).astype(np.int32)]

    return map_texts(documents, score, "score double, predicted int", carry)
