"""Fill-in-the-middle training texts.

A text is cut twice at random ends of words, and its middle moves behind the rest, so that a
model learns to write what belongs between two given parts.  Marks stand before the parts;
they tell how to put the text together again.

A text is laid out in blocks of fixed length.  A Fenwick tree over the blocks counts the
words that end and the characters that begin in them: a descent from its root finds the block
of a cut in as many steps as the number of blocks has digits, and only that block is searched.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.tokens import text_slices

BLOCK = 4096                # bytes
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class BlockTree:
    """The words and characters of a text (in UTF-8), counted over its blocks.

    A word takes the blanks before it with it; blanks at the end of the text are one more.
    """

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        blank = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
        self.ends, self.begins = ~blank, (codes & 0xC0) != 0x80
        self.ends[:-1] &= blank[1:]
        self.ends[-1:] = True
        starts = np.arange(0, len(codes), BLOCK)
        words, characters = (np.add.reduceat(x, starts, dtype=np.int64).tolist() if len(codes) else []
                             for x in (self.ends, self.begins))
        self.words, self.characters = [0, *words], [0, *characters]
        self.n_words = sum(words)
        for node in range(1, len(self.words)):
            above = node + (node & -node)
            if above < len(self.words):
                self.words[above] += self.words[node]
                self.characters[above] += self.characters[node]

    def cut(self, words: int) -> tuple[int, int]:
        """Bytes and characters of the first ``words`` words."""
        if not words:
            return 0, 0
        block, characters, step = 0, 0, 1 << len(self.words).bit_length()
        while step:
            if block + step < len(self.words) and self.words[block + step] < words:
                block += step
                words -= self.words[block]
                characters += self.characters[block]
            step >>= 1
        start = block * BLOCK
        end = start + int(np.flatnonzero(self.ends[start:start + BLOCK])[words - 1]) + 1
        return end, characters + int(np.count_nonzero(self.begins[start:end]))


def move_middle(documents: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every ``text`` of ``documents`` (``doc_id``, ``text``) as a training text.

    ``moved`` percent of the texts are rewritten: ``suffix_first`` percent of these as suffix,
    prefix, middle (``form`` spm), the others as prefix, suffix, middle (psm).  The rest, empty
    texts and those that hold a mark already stay as they are (plain).  Choices and cuts depend
    only on ``seed`` and ``doc_id``; rows that repeat are treated alike, and a null id counts as
    empty, as does a null text.  Other columns are ignored.

    Returns ``doc_id``, ``n`` (words), ``form``, ``prefix_chars``, ``middle_chars`` (null if plain)
    and ``output``.
    """

    def rewrite(batches):
        for batch, texts in text_slices(batches):
            ids = ["" if i is None else i for i in batch.column("doc_id").to_pylist()]
            rows = [_rewrite(t.encode(), f"{seed}:{i}", moved, suffix_first) for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _rewrite(text: bytes, key: str, moved: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    digest = sha256(key.encode()).hexdigest()
    one, other, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    tree = BlockTree(text)
    if not text or change % 100 >= moved or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tree.n_words, "plain", None, None, text
    cuts = sorted((one % (tree.n_words + 1), other % (tree.n_words + 1)))
    (first, before), (second, until) = map(tree.cut, cuts)
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    form, parts = ("spm", (suffix, prefix, middle)) if order % 100 < suffix_first else ("psm", (prefix, suffix, middle))
    return tree.n_words, form, before, until - before, b"".join(parts)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which :func:`move_middle` made ``output``."""
    def between(mark: bytes, following: bytes | None) -> Column:
        part = F.substring_index(output, mark.decode(), -1)
        return F.substring_index(part, following.decode(), 1) if following else part

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))
