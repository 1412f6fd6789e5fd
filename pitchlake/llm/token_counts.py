"""Count the tokens of documents, also of very long ones, exactly as the tokenizer library does.

Encoding time and memory grow faster than the text, so huge documents are encoded
in overlapping chunks and the encodings spliced.  A splice must not change the
result: it is made at a place in the overlap where the two characters around it
are neighbours in no piece of the vocabulary.  No merge can ever cross such a
place, so both chunks are encoded there as the whole text would be.  If an overlap
has no such place it is widened until it has one or reaches the end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a chunk and of the first try at an overlap.
CHUNK, OVERLAP = 20_000, 200
SPACE = "▁"


class ChunkedCounter:
    """Token counts of one sentencepiece BPE model whose normaliser only marks spaces."""

    def __init__(self, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        self.joined = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}

    def stable(self, text: str, start: int, end: int) -> int | None:
        """First place after ``start`` and before ``end`` that no token can cross."""
        part = text[start:end].replace(" ", SPACE)
        return next((start + i for i in range(1, len(part)) if part[i - 1:i + 1] not in self.joined), None)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk + self.overlap:
            return len(self.model.encode(text))
        total, start, spliced = 0, 0, 0
        while True:
            overlap, end = self.overlap, start + self.chunk
            splice = self.stable(text, end, end + overlap)
            while splice is None and end + overlap < len(text):
                overlap *= 2
                splice = self.stable(text, end, end + overlap)
            part = text[start:end + overlap]
            offsets = [p.begin for p in self.model.encode(part, return_type="proto").pieces]
            # Offsets are in bytes of the chunk; what lies before the last splice was counted with the chunk before.
            first = len(text[start:spliced].encode())
            if splice is None:
                return total + sum(first <= o for o in offsets)
            last = len(text[start:splice].encode())
            total += sum(first <= o < last for o in offsets)
            start, spliced = end, splice


@lru_cache(maxsize=2)
def _counter(model_file: str) -> ChunkedCounter:
    return ChunkedCounter(model_file)


def count_tokens(text: Column, model_file: str | None = None) -> Column:
    """Tokens of each whole text, without begin and end tokens; 0 for null and empty texts.

    ``model_file`` is on every executor; by default it is the 32,000-piece model
    in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return of(text)
