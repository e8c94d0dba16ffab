"""Language identification word by word with a linear-chain conditional random field.

Each word has features of its letters (beginnings, endings, n-grams, the whole word) and of
a lexicon of words that one language owns.  Learned transitions tie neighbouring words
together, and the forward-backward algorithm gives every word of a text, which may switch
between languages, its probability for each of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.common import map_texts

LETTERS = 24                # letters of a word; a longer run counts as several words
WORD = re.compile(r"[^\W\d_]{1,%d}" % LETTERS)
BUCKETS = 1 << 16           # weights that hashed features share
AFFIX, GRAM = 3, 3          # longest beginning or ending, longest n-gram
LEXICON_COUNT, LEXICON_SHARE = 5, 0.9   # a lexicon word's least count, and least share in one language
LEXICON_WORDS = 20_000
SAMPLE_DOCUMENTS = 400      # documents of each language that are learned from, chosen by a hash of their id
SAMPLE_CHARACTERS = 400_000 # no further document of a language is taken once those before it hold as many
SEQUENCE = 64               # words of a training sequence, and of a block of a text
SWITCH = 20                 # mean words between two switches in a training sequence
ROUNDS = 40
UNKNOWN = "und"


def word_features(words: np.ndarray) -> np.ndarray:
    """Feature numbers of each word (row), padded with 0."""
    n = len(words)
    codes = np.ascontiguousarray(words.astype(f"U{LETTERS}")).view(np.uint32).reshape(n, LETTERS).astype(np.uint64)
    length = (codes > 0).sum(1)
    found = []

    def add(value: np.ndarray, kind: int, there: np.ndarray) -> None:
        mixed = (value + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        bucket = (mixed >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1
        found.append(np.where(there, bucket, 0))

    prime = np.uint64(0x100000001B3)
    start = np.zeros(n, np.uint64)
    for i in range(LETTERS):
        start = np.where(codes[:, i] > 0, (start + codes[:, i]) * prime, start)
        if i < AFFIX:
            add(start, 1, length > i)
    add(start, 2, length > 0)
    end = np.zeros(n, np.uint64)
    for i in range(1, AFFIX + 1):
        end = (end + codes[np.arange(n), np.maximum(length - i, 0)]) * prime
        add(end, 3, length >= i)
    gram = codes
    for size in range(2, GRAM + 1):
        gram = gram[:, :-1] * prime + codes[:, size - 1:]
        widest = max(int(length.max(initial=0)) - size + 1, 0)
        for i in range(widest):
            add(gram[:, i], 3 + size, length >= i + size)
    return np.stack(found, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]     # language number of each lexicon word
    weights: np.ndarray         # (BUCKETS + languages) x languages; the last rows are the lexicon's
    transitions: np.ndarray     # log weight of one language after another

    def features(self, words: np.ndarray) -> np.ndarray:
        owner = np.array([self.lexicon.get(w, -1) for w in words], np.int64)
        return np.column_stack([word_features(words), np.where(owner >= 0, BUCKETS + owner, 0)])

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Unnormalised probability of each language (column) for each word by itself."""
        scores = np.zeros((len(words), len(self.languages)))
        for begin in range(0, len(words), 20_000):
            scores[begin:begin + 20_000] = self.weights[self.features(words[begin:begin + 20_000])].sum(1)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language that most words of each text are in, and its mean probability over them."""
        split = [WORD.findall(t.lower()) for t in texts]
        code, words = pd.factorize(np.array([w for s in split for w in s], object))
        lengths = np.array([len(s) for s in split])
        found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages or not len(words):
            return found, score
        letters = np.array([any(map(str.isalpha, w)) for w in words])[code]     # not only fractions and the like
        of = np.repeat(np.arange(len(texts)), lengths)[letters]
        lengths = np.bincount(of, minlength=len(texts))
        chance = word_chances(self.word_scores(words)[code[letters]], lengths, np.exp(self.transitions))
        total = np.stack([np.bincount(of, c, len(texts)) for c in chance.T], 1)
        some = np.flatnonzero(lengths)
        best = total.argmax(1)
        for i in some:
            found[i] = self.languages[best[i]]
        score[some] = np.minimum(total[some, best[some]] / lengths[some], 1)
        return found, score


def word_chances(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over texts of ``lengths`` words that follow each other in ``scores``.

    Texts are cut into blocks.  All blocks multiply up their transitions at once, a short
    walk over the blocks gives what enters each from both sides, and all blocks then run
    forward and backward at once.
    """
    n, size = scores.shape
    blocks = -(-lengths // SEQUENCE)
    text = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = (np.cumsum(lengths) - lengths)[text][:, None] + number[:, None] * SEQUENCE + np.arange(SEQUENCE)
    there = at < np.cumsum(lengths)[text][:, None]
    score = np.where(there[..., None], scores[np.minimum(at, n - 1)], 1.0)
    # A step beyond the end of a text changes nothing.
    step = np.where(there[..., None, None], transitions * score[:, :, None, :], np.eye(size))

    across = np.broadcast_to(np.eye(size), (len(text), size, size))
    for t in range(SEQUENCE):
        across = across @ step[:, t]
        across = across / across.max((1, 2), keepdims=True)
    ahead, behind = np.ones((len(text), size)), np.ones((len(text), size))
    for b in range(1, len(text)):
        if number[b]:
            ahead[b] = ahead[b - 1] @ across[b - 1]
            ahead[b] /= ahead[b].max()
    for b in range(len(text) - 2, -1, -1):
        if number[b + 1]:
            behind[b] = across[b + 1] @ behind[b + 1]
            behind[b] /= behind[b].max()

    forward = np.empty_like(score)
    for t in range(SEQUENCE):
        ahead = (ahead[:, None] @ step[:, t])[:, 0]
        ahead /= ahead.max(1, keepdims=True)
        forward[:, t] = ahead
    for t in range(SEQUENCE - 1, -1, -1):
        forward[:, t] *= behind
        behind = (step[:, t] @ behind[:, :, None])[..., 0]
        behind /= behind.max(1, keepdims=True)
    chance = forward[there]
    return chance / chance.sum(1, keepdims=True)


def fit_language(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Learn from monolingual ``texts``, spliced into sequences that switch between languages."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    words, owner = _splice(texts, np.searchsorted(languages, labels), rng)
    sequences = len(words) // SEQUENCE
    words, owner = words[:sequences * SEQUENCE], owner[:sequences * SEQUENCE]
    code, types = pd.factorize(words)
    counts = np.zeros((len(types), len(languages)))
    np.add.at(counts, (code, owner), 1)
    typical = (counts.sum(1) >= LEXICON_COUNT) & (counts.max(1, initial=0) >= LEXICON_SHARE * counts.sum(1))
    typical = np.flatnonzero(typical)[np.argsort(-counts.sum(1)[typical], kind="stable")][:LEXICON_WORDS]
    model = LanguageModel(languages, {types[i]: int(counts[i].argmax()) for i in typical},
                          np.zeros((BUCKETS + len(languages), len(languages))), np.zeros((len(languages),) * 2))
    if not sequences:
        return model
    features = model.features(types)
    row = np.nonzero(features)[0]
    feature = features[features > 0]
    code, owner = code.reshape(-1, SEQUENCE), owner.reshape(-1, SEQUENCE)
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (owner[:, :-1], owner[:, 1:]), 1)
    step = [np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)]
    for _ in range(ROUNDS):
        scores = np.stack([np.bincount(row, weight[feature], len(types)) for weight in model.weights.T], 1)
        scores = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
        chance, pairs = _expect(scores[code], np.exp(model.transitions))
        missing = counts.copy()
        for k in range(len(languages)):
            missing[:, k] -= np.bincount(code.ravel(), chance[..., k].ravel(), len(types))
        slope = np.stack([np.bincount(feature, m[row], len(model.weights)) for m in missing.T], 1)
        # Adagrad on the likelihood for each word, with a small penalty on large weights.
        for value, change, past in ((model.weights, slope / len(words) - 1e-6 * model.weights, step[0]),
                                    (model.transitions, (seen - pairs) / len(words), step[1])):
            past += change ** 2
            value += 0.2 * change / np.sqrt(past)
    return model


def _splice(texts: list[str], labels: np.ndarray, rng) -> tuple[np.ndarray, np.ndarray]:
    """Words and their languages, in spans of random length from all languages in random order."""
    spans = []
    for text, label in zip(texts, labels):
        words = WORD.findall(text.lower())
        while words:
            size = int(rng.geometric(1 / SWITCH))
            spans.append((words[:size], label))
            words = words[size:]
    order = rng.permutation(len(spans))
    return (np.array([w for i in order for w in spans[i][0]], object),
            np.repeat([spans[i][1] for i in order], [len(spans[i][0]) for i in order]).astype(np.int64))


def _expect(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each language at each word of equally long sequences, and expected transitions."""
    count, length, size = scores.shape
    forward, behind = np.empty_like(scores), np.ones((count, size))
    ahead = np.ones((count, size))
    for t in range(length):
        ahead = ahead @ transitions * scores[:, t]
        ahead /= ahead.sum(1, keepdims=True)
        forward[:, t] = ahead
    chance, pairs = np.empty_like(scores), np.zeros((size, size))
    for t in range(length - 1, -1, -1):
        chance[:, t] = forward[:, t] * behind
        chance[:, t] /= chance[:, t].sum(1, keepdims=True)
        after = scores[:, t] * behind
        if t:
            both = forward[:, t - 1, :, None] * transitions * after[:, None]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        behind = after @ transitions.T
        behind /= behind.sum(1, keepdims=True)
    return chance, pairs


def learn_language(documents: DataFrame) -> LanguageModel:
    """Fit on whole ``documents`` (``doc_id``, ``text``, ``lang``), taken for each language in a hashed order.

    At most SAMPLE_DOCUMENTS of a language are taken, and none after those that reach
    SAMPLE_CHARACTERS.  Rows with a null id, text or language teach nothing; repeated ones count each.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = documents.select("doc_id", "text", F.col("lang").cast("string"))
    chosen = (rows.filter("doc_id is not null and text is not null and lang is not null")
              .select("doc_id", "lang", F.length("text").alias("size"))
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
              .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .filter(F.coalesce("before", F.lit(0)) < SAMPLE_CHARACTERS)
              .select("doc_id").distinct())
    sample = (rows.join(F.broadcast(chosen), "doc_id", "left_semi").filter("text is not null and lang is not null")
              .orderBy("doc_id", "lang").collect())
    return fit_language([r.text for r in sample], [r.lang for r in sample])


def identify_languages(documents: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (mean probability of that language over the words) to every document.

    A null text and one without a letter are ``und`` with score 0, as is every text where no
    language was learned.  ``carry`` names the columns to keep, by default all; old columns
    of the added names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, lambda texts: shared.value.predict(texts), "lang_pred string, score double", carry)
