"""Splitting texts into chunks that byte-level BPE encodes on their own.

A token of a GPT-2 style vocabulary never reaches from a visible character into the
white space behind it, so a text falls apart there.  Most chunks recur, and only new
ones go to the actual encoder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the split pattern has it: without the separators U+001C to U+001F.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
SLICE_BYTES = 1_000_000     # text that is split at once
KNOWN_CHUNKS = 400_000      # chunks remembered by one worker
KNOWN_LENGTH = 40           # longer chunks are encoded anew each time


class ChunkEncoder:
    """Encode texts with ``encode_new``, which turns distinct chunks into token ids (as bytes)."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new, self.known = encode_new, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [CHUNK.findall(t) for t in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        ids = self.known
        ids.update(zip(new, self.encode_new(new)))
        found = [b"".join(map(ids.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > KNOWN_LENGTH:
                del ids[chunk]
        return found


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that each part holds about SLICE_BYTES of ``text``; null is empty.

    Only the texts of one part are Python strings at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        begins = np.unique(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, return_index=True)[1].tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            part = batch.slice(begin, end - begin)
            yield part, [t or "" for t in part.column("text").to_pylist()]
