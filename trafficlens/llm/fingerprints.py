"""Document fingerprints as Merkle trees over pieces, paragraphs and sections.

A paragraph (a line) is cut into pieces at words picked by their hash, and runs
of paragraphs form sections, cut in the same way. Every node hashes its
children, so equal roots mean equal texts, and two trees differ only below the
branches whose tags differ. A fingerprint is the tree written as one string:
the root's 128-bit hash, then for every section its tag, ``:`` and its
paragraphs joined by ``,``, each a row of 4-character piece tags.
"""

from __future__ import annotations

from base64 import urlsafe_b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .text_arrays import hash_words, text_blocks

WORDS_IN_PIECE = 4
PARAGRAPHS_IN_SECTION = 4


def _node(children: bytes) -> bytes:
    return blake2b(children, digest_size=16).digest()


def _tree(text: memoryview, piece_ends: list[int]) -> str:
    """Write the tree of one text whose pieces end at the given bytes."""
    sections, paragraphs, pieces = [], [], []
    section_hashes, paragraph_hashes, piece_hashes = [], [], []

    def end_section() -> None:
        tag = _node(b"s" + b"".join(paragraph_hashes))
        section_hashes.append(tag)
        sections.append(urlsafe_b64encode(tag[:6]).decode() + ":" + ",".join(paragraphs))
        paragraphs.clear()
        paragraph_hashes.clear()

    start = 0
    for end in piece_ends:
        tag = blake2b(text[start:end], digest_size=12).digest()
        piece_hashes.append(tag)
        pieces.append(tag[:3])
        start = end
        if end == len(text) or text[end - 1] == 10:
            tag = _node(b"p" + b"".join(piece_hashes))
            paragraph_hashes.append(tag)
            paragraphs.append(urlsafe_b64encode(b"".join(pieces)).decode())
            pieces.clear()
            piece_hashes.clear()
            if tag[0] % PARAGRAPHS_IN_SECTION == 0:
                end_section()
    if paragraphs:
        end_section()
    return ";".join([_node(b"r" + b"".join(section_hashes)).hex(), *sections])


def fingerprint_texts(column: pa.Array) -> list[str]:
    """Fingerprints of a string column; null counts as empty."""
    out = []
    for _, data, bounds in text_blocks(column):
        words = hash_words(data, bounds)
        picked = words.ends[(words.hashes >> np.uint64(40)) % np.uint64(WORDS_IN_PIECE) == 0]
        # A line feed ends a piece, and so does the end of a text.
        ends = np.unique(np.concatenate([picked, np.flatnonzero(data == 10) + 1, bounds[1:]]))
        raw = memoryview(data.tobytes())
        at = np.searchsorted(ends, bounds, "right")
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            out.append(_tree(raw[low:high], (ends[at[i]:at[i + 1]] - low).tolist() if high > low else []))
    return out


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprint_texts(texts), pa.string())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column. Null has that of the empty text."""
    return _fingerprint(text)


def _pieces(section: str) -> Iterator[str]:
    for paragraph in section.partition(":")[2].split(","):
        for i in range(0, len(paragraph), 4):
            yield paragraph[i:i + 4]


def fingerprint_likeness(a: str, b: str) -> float:
    """Common part of two trees' pieces, from 0 to 1; 1 only for equal texts.

    Sections with equal tags count whole; only the others are opened.
    """
    root_a, *sections_a = a.split(";")
    root_b, *sections_b = b.split(";")
    if root_a == root_b:
        return 1.0
    left, right = Counter(sections_a), Counter(sections_b)
    same = left & right
    common = sum(len(list(_pieces(s))) * n for s, n in same.items())
    rest_a = Counter(p for s, n in (left - same).items() for p in _pieces(s) for _ in range(n))
    rest_b = Counter(p for s, n in (right - same).items() for p in _pieces(s) for _ in range(n))
    shared = common + (rest_a & rest_b).total()
    total = 2 * common + rest_a.total() + rest_b.total()
    return min(2 * shared / total, 1 - 1e-9) if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``b`` that ``a`` does not have."""
    known = {p for s in a.split(";")[1:] for p in s.partition(":")[2].split(",")}
    paragraphs = [p for s in b.split(";")[1:] for p in s.partition(":")[2].split(",")]
    return [i for i, p in enumerate(paragraphs) if p not in known]


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns; null if either is null."""
    return _likeness(a, b)
