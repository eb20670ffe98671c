"""Tokenising documents and cutting them into pieces of bounded length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from struct import pack
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
CACHED_PARTS = 600_000
# The parts of a lower-case text that the tokenizer looks for merges in: letters,
# contractions, single digits, and other signs.
LETTER, DIGIT, SPACE = "a-zA-Zªµº\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f", "0-9²³¹¼½¾", r" \t-\r\x85\xa0"
PARTS = re.compile(f"[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)|[{DIGIT}]|[^{LETTER}{DIGIT}{SPACE}]+")
# Other scripts, combining marks, and a letter that grows when lower-cased.
OTHER = re.compile("[^\x00-\u012f\u0131-\u017f]")
# Byte-level vocabularies write printable bytes as themselves, others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))
END = bytes(4)  # id 0 closes a document


class PartTokens(dict):
    """Token ids, as little-endian 32-bit numbers, of the parts of texts.

    Merges never cross the parts, and parts repeat, so most cost one lookup. Texts
    whose parts aren't plain are left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        signs = part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(BYTE_SIGNS)
        ids = self[part] = _packed([token.id for token in self.model.tokenize(signs)])
        return ids

    def of(self, text: str | None) -> bytes:
        """A document's ids, closed by id 0."""
        text = text or ""
        if "<|" in text or not text.isascii() and OTHER.search(text):  # <| may begin a special token
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids) + END
        return b"".join(map(self.__getitem__, PARTS.findall(text.lower()))) + END


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def part_tokens(path: str) -> PartTokens:
    return PartTokens(path)


def _pieces(path: str, length: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tokens = part_tokens(path)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = tokens.of(text)
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def pieces(docs: DataFrame, length: int, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of each document, cut every ``length`` ids.

    ``vocabulary`` is a tokenizers file that lower-cases and splits as ``PARTS``
    does; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names. A null
    text is an empty one: a single piece holding the closing id.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "text").mapInPandas(partial(_pieces, path, length), PIECES)
