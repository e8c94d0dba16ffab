"""Finding personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns with exact checks find the usual ways to write them.  A linear-chain conditional
random field over the shapes of words finds further ones, such as a phone number without its
plus sign.  It is trained on a small table of labelled sentences, and what it finds must pass
the same checks.

In most stretches of a text no finding can win.  Running sums over the words' scores tell which
ones these are, so the Viterbi algorithm only runs over the few others, over all of them at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.tokens import text_slices

KINDS = ["email", "ip", "card", "phone"]
LABELS = 1 + 2 * len(KINDS)         # none, then the first word and any further word of each kind
MOST_EXAMPLES = 2000                # labelled rows that are learned from
PIECE, MARGIN = 1 << 19, 2000       # characters labelled at once, and of context on both sides

# Made-up findings, and numbers that are none; each stands once in every frame.
FINDINGS = {
    "email": ["jane.roe@example.com", "tom@example.net", "j-roe99@mail.example.org", "first.last+news@example.co.uk",
              "admin@localhost", "root@backup", "jane.roe @ example.com", "tom @ example.org"],
    "ip": ["192.0.2.17", "203.0.113.250", "10.0.0.8", "192 . 0 . 2 . 44"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3400 000000 00009",
             "4111.1111.1111.1111", "4111/1111/1111/1111"],
    "phone": ["+1 (202) 555-0134", "+44 20 7946 0018", "+49.30.5550.1235", "(202) 555-0134", "202-555-0134",
              "202.555.0147", "(020) 7946 0018", "(040) 5550-1234", "(0221) 5550-1234", "(0711) 5550 4321"],
    "": ["2024-03-15", "2024-03-15 10:30", "2023-11-02 08:15:59", "01.02.2023", "01.02.2023 - 28.02.2023", "1,250.00",
         "1.250,00", "3.14.2", "3.14159265358979", "20240315-0007", "978-3-16-148410-0", "2019-2021", "0.4571",
         "100 200 300 400 500 600", "1 2 3 4 5 6 7 8 9 10 11 12", "10:30 - 12:45", "12", "1984", "9876543210",
         "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3", "550e8400-e29b-41d4-a716-446655440000", "@jane", "a + b = c",
         "2+2=4", "(a - b) / (c + 1.5)", "(1999)", "30 x 40 x 50 cm", "12%", "No. 7/2024", "plain words"]}
FRAMES = ["%s", "Write to %s for details.", "so we used %s, and then (in the end) left", "Number: %s", "of 3 items, %s too",
          'THEY SAID "%s"!! NO!!', "It is %s or another; ask Ann in room 404"]
EXAMPLES = [(frame % (f"<{kind}>{text}</{kind}>" if kind else text),)
            for kind, texts in FINDINGS.items() for text in texts for frame in FRAMES]

MARK = re.compile(r"<(/?)(%s)>" % "|".join(KINDS))
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# An address can only begin where a number does, which keeps long numbers from being tried again and again.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")


# --- patterns ------------------------------------------------------------------------

def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for around each at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_address(text: str) -> bool:
    parts = DIGITS.findall(text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = [int(d) for part in DIGITS.findall(text) for d in part]
    return 12 <= len(digits) <= 19 and (
        sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(len, DIGITS.findall(text))) <= 15


CHECKS = {"email": lambda t: t.count("@") == 1 and t[0] != "@" and t[-1] != "@", "ip": _is_address, "card": _is_card,
          "phone": _is_phone}


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find in ``text``: start, number of the kind, end; in this order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if CHECKS[KINDS[kind]](m[0])]
    return sorted(found)


# --- word shapes ---------------------------------------------------------------------

BLANK, LOWER, UPPER, DIGIT, EDGE = range(5)
CLASSES = np.r_[np.arange(128), LOWER].astype(np.uint64)    # other marks are classes of their own
CLASSES[:32], CLASSES[[9, 10, 11, 12, 13, 32]], CLASSES[0] = 127, BLANK, EDGE
CLASSES[48:58], CLASSES[65:91], CLASSES[97:123] = DIGIT, UPPER, LOWER
# Lengths that are told apart in a shape: 1 to 4, up to 7, 11 and 19, and longer.
LENGTHS = np.searchsorted([1, 2, 3, 4, 7, 11, 19], np.arange(21)).astype(np.uint64)
BUCKETS = 1 << 12
ORDINARY = 1.0                      # what each shape says for an ordinary word before anything is learned
WINDOW = 2                          # words on both sides whose shapes matter
FEATURES = 4 * WINDOW + 2             # shapes and pairs of shapes in that window, and the blanks around the word
EDGES = "\0" * WINDOW               # stands between texts


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray            # FEATURES rows, a column for each word


def shaped_words(text: str) -> Words:
    """The words of ``text``: runs of letters and digits, and single other marks.

    A shape tells runs of small letters, capitals and digits, and their rough lengths.
    """
    kind = CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    visible, inner = kind != BLANK, (kind == LOWER) | (kind == UPPER) | (kind == DIGIT)
    begins = visible.copy()
    begins[1:] &= ~(inner[1:] & inner[:-1])
    turns = begins.copy()
    turns[1:] |= visible[1:] & (kind[1:] != kind[:-1])
    bounds = np.flatnonzero(turns | ~visible)
    lengths = np.diff(np.r_[bounds, len(kind)])
    runs = visible[bounds]
    at, lengths = bounds[runs], lengths[runs]
    first = np.flatnonzero(begins[at])          # run with which each word begins
    if not len(first):
        return Words(np.empty(0, int), np.empty(0, int), np.empty((FEATURES, 0), int))
    place = np.minimum(np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)])), 7).astype(np.uint64)
    codes = (kind[at] << np.uint64(3) | LENGTHS[np.minimum(lengths, 20)]) + np.uint64(1)
    codes = codes * (np.uint64(0x9E3779B97F4A7C15) ** (place + np.uint64(1)))
    shapes = (np.add.reduceat(codes, first) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(52)).astype(np.int64)
    starts, last = at[first], np.r_[first[1:], len(at)] - 1
    ends = at[last] + lengths[last]
    padded = np.r_[shapes[:1].repeat(WINDOW), shapes, shapes[-1:].repeat(WINDOW)]
    gaps = np.r_[True, starts[1:] > ends[:-1], True]
    pairs = (padded[:-1] * 31 + padded[1:]) % BUCKETS
    return Words(starts, ends, np.stack([*(padded[i:i + len(shapes)] for i in range(2 * WINDOW + 1)),
                                         *(pairs[i:i + len(shapes)] for i in range(2 * WINDOW)),
                                         gaps[:-1] * 2 + gaps[1:]]))


# --- random field --------------------------------------------------------------------

@dataclass
class ShapeModel:
    weights: np.ndarray             # feature, bucket, label
    transitions: np.ndarray         # label, next label

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[i, f] for i, f in enumerate(features))

    def candidates(self, scores: np.ndarray) -> np.ndarray:
        """Whether each word may have a label at all in the best labelling.

        Labelling a stretch can gain at most what this adds up over its words, so a word
        counts only if some stretch around it has a gain.
        """
        change = self.transitions - self.transitions[0, 0]
        inside = change[1:, 1:].max()
        around = change[0, 1:].max() + change[1:, 0].max() - inside
        sums = np.r_[0, np.cumsum(inside + scores[:, 1:].max(1) - scores[:, 0])]
        return np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1]) + around > 0

    def label(self, words: Words) -> np.ndarray:
        """The best label of every word (Viterbi)."""
        labels = np.zeros(len(words.starts), np.int64)
        score = self.scores(words.features)
        places = np.flatnonzero(self.candidates(score)) if len(labels) else labels
        if not len(places):
            return labels
        begins = np.flatnonzero(np.r_[True, np.diff(places) > 1])
        lengths = np.diff(np.r_[begins, len(places)])
        order = np.argsort(-lengths, kind="stable")      # the stretches still running are always the first ones
        begins, lengths = begins[order], lengths[order]
        score = score[places]
        before = np.zeros((len(places), LABELS), np.int8)
        last = self.transitions[0] + score[begins]
        for step in range(1, lengths[0]):
            running = np.searchsorted(-lengths, -step)
            paths = last[:running, :, None] + self.transitions
            at = begins[:running] + step
            before[at] = paths.argmax(1)
            last[:running] = paths.max(1) + score[at]
        label = (last + self.transitions[:, 0]).argmax(1)
        for step in range(lengths[0] - 1, -1, -1):
            running = np.searchsorted(-lengths, -step)
            at = begins[:running] + step
            labels[places[at]] = label[:running]
            label[:running] = before[at, label[:running]]
        return labels

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Labelled stretches of ``text`` that pass the check of their kind: start, number of the kind, end."""
        words = shaped_words(EDGES + text + EDGES)
        labels = self.label(words)
        inside = np.flatnonzero(labels)
        kinds = (labels - 1) // 2
        heads = np.flatnonzero((labels[inside] % 2 == 1) | (kinds[inside - 1] != kinds[inside]))
        tails = np.r_[heads[1:], len(inside)][:len(heads)] - 1
        found = zip((words.starts[inside[heads]] - WINDOW).tolist(), kinds[inside[heads]].tolist(),
                    (words.ends[inside[tails]] - WINDOW).tolist())
        return [(s, k, e) for s, k, e in found if "\0" not in text[s:e] and CHECKS[KINDS[k]](text[s:e])]


def fit_shapes(examples: list[str], rounds: int = 150) -> ShapeModel:
    """Fit on texts whose findings stand between marks such as ``<phone>`` and ``</phone>``."""
    model = ShapeModel(np.zeros((FEATURES, BUCKETS, LABELS)), np.zeros((LABELS, LABELS)))
    model.weights[..., 0] = ORDINARY
    if not examples:
        return model
    rows = [_labelled_words(text) for text in examples]
    longest = max(len(labels) for _, labels in rows)
    # Shorter texts go on with the edge behind them.
    features = np.stack([np.pad(f, ((0, 0), (0, longest - f.shape[1])), "edge") for f, _ in rows], 1)
    truth = np.stack([np.pad(labels, (0, longest - len(labels))) for _, labels in rows])
    known = np.eye(LABELS)[truth]
    seen = np.einsum("ntk,ntl->kl", known[:, :-1], known[:, 1:])
    usual = model.weights.copy()
    past = [np.full_like(model.weights, 1e-3), np.full_like(model.transitions, 1e-3)]
    for _ in range(rounds):
        chance, pairs = _expectations(np.exp(np.minimum(model.scores(features), 50)), np.exp(model.transitions))
        slope = 1e-3 * (usual - model.weights)
        for i, f in enumerate(features):
            np.add.at(slope[i], f.ravel(), (known - chance).reshape(-1, LABELS))
        for value, change, squares in ((model.weights, slope, past[0]),
                                       (model.transitions, seen - pairs - 1e-3 * model.transitions, past[1])):
            squares += change ** 2
            value += 0.3 * change / np.sqrt(squares)
    return model


def _labelled_words(example: str) -> tuple[np.ndarray, np.ndarray]:
    text, spans, end = EDGES, [], 0
    for mark in MARK.finditer(example):
        text += example[end:mark.start()]
        end = mark.end()
        if mark[1]:
            spans[-1][2] = len(text)
        else:
            spans.append([KINDS.index(mark[2]), len(text), 0])
    words = shaped_words(text + example[end:] + EDGES)
    labels = np.zeros(len(words.starts), np.int64)
    for kind, start, stop in spans:
        inside = np.flatnonzero((words.starts >= start) & (words.ends <= stop))
        labels[inside] = 2 * kind + 2
        labels[inside[:1]] = 2 * kind + 1
    return words.features, labels


def _expectations(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label at each word of equally long texts, and expected transitions (forward-backward)."""
    count, length, _ = scores.shape
    ahead = [scores[:, 0] / scores[:, 0].sum(1, keepdims=True)]
    for t in range(1, length):
        now = ahead[-1] @ transitions * scores[:, t]
        ahead.append(now / now.sum(1, keepdims=True))
    chance, pairs, behind = np.empty_like(scores), np.zeros_like(transitions), np.ones((count, LABELS))
    for t in range(length - 1, -1, -1):
        now = ahead[t] * behind
        chance[:, t] = now / now.sum(1, keepdims=True)
        if t:
            after = scores[:, t] * behind
            both = ahead[t - 1][:, :, None] * transitions * after[:, None]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            behind = after @ transitions.T
            behind /= behind.sum(1, keepdims=True)
    return chance, pairs


def learn_personal_data(labelled: DataFrame) -> ShapeModel:
    """Fit on the column ``text`` of at most MOST_EXAMPLES rows of ``labelled``; null texts teach nothing.

    Findings stand between marks of their kind, as in ``call <phone>202-555-0134</phone>``.
    Which rows are taken and their order do not depend on how the table is stored.
    """
    rows = labelled.filter("text is not null").select("text").orderBy(F.xxhash64("text"), "text").limit(MOST_EXAMPLES)
    return fit_shapes([row.text for row in rows.collect()])


def find_personal_data(documents: DataFrame, model: ShapeModel) -> DataFrame:
    """Personal data in every ``text`` of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array ordered by start, then kind: ``kind``, ``start`` and
    ``end`` in characters (end exclusive), and ``by_pattern``, which is false for what only the
    model finds.  The model's findings never overlap those of a pattern.  A null or empty text has
    none; repeated rows are each searched; other columns are ignored.

    The patterns see a text whole.  The model sees very long ones in pieces with MARGIN characters
    of context, which changes nothing unless so many characters in a row might all be personal data.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(batches):
        for batch, texts in text_slices(batches):
            found = _find(texts, shared.value)
            flat = [(KINDS[k], s, e, sure) for spans in found for s, k, e, sure in spans]
            fields = [pa.array(x, f.type) for x, f in zip(zip(*flat) if flat else [()] * 4, span)]
            spans = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32),
                                             pa.StructArray.from_arrays(fields, fields=list(span)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def _find(texts: list[str], model: ShapeModel) -> list[list[tuple[int, int, int, bool]]]:
    sure = [pattern_spans(t) for t in texts]
    likely: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts = np.cumsum([0, *(len(t) + WINDOW for t in texts)])
    joined = EDGES.join(texts)          # short texts are labelled together
    for begin in range(0, len(joined), PIECE):
        left = max(begin - MARGIN, 0)
        for s, k, e in model.spans(joined[left:begin + PIECE + MARGIN]):
            if begin <= s + left < begin + PIECE:
                i = int(np.searchsorted(starts, s + left, "right")) - 1
                likely[i].append((s + left - int(starts[i]), k, e + left - int(starts[i])))
    found = []
    for known, more in zip(sure, likely):
        begins, reached = [s for s, _, _ in known], [0, *accumulate((e for _, _, e in known), max)]
        more = [(s, k, e, False) for s, k, e in more if reached[bisect_left(begins, e)] <= s]
        found.append(sorted([(s, k, e, True) for s, k, e in known] + more))
    return found
