"""Quality of texts: word and line statistics, and bands of compression ratios.

Text in any language compresses to a share of its bytes that depends mostly on
its length. Repeated boilerplate falls far below that share, random letters,
keys and encoded files stay above it. Each text is compressed as a whole and in
chunks of fixed size, and every ratio is held against the band for its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from .text_arrays import STEP, Words, hash_words, mix, text_blocks

LEVEL = 3
CHUNK_BYTES = 4096
ODD_CHUNKS = 1 / 3

# Texts of at least so many bytes: least and greatest share that compression leaves.
# Shorter ones consist mostly of zstandard's own frame, so they are not judged. The upper
# limits lie about halfway between prose and base64 that is broken into words.
BANDS = ((64, 0.30, 1.25), (128, 0.25, 1.00), (256, 0.20, 0.88), (512, 0.15, 0.75),
         (1024, 0.15, 0.69), (2048, 0.12, 0.65), (4096, 0.12, 0.61))
_FROM = np.array([b[0] for b in BANDS])

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHAR = np.ones(256, bool)
_CHAR[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False  # white space and inner bytes of a character

_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "ratio": "double", "odd_bytes": "double", "in_band": "boolean"}
_TYPES = {"long": (LongType, pa.int64()), "double": (DoubleType, pa.float64()), "boolean": (BooleanType, pa.bool_())}


def in_band(size: int, ratio: float) -> bool:
    """Whether text of ``size`` bytes usually compresses to such a share."""
    at = int(np.searchsorted(_FROM, size, "right")) - 1
    return at < 0 or BANDS[at][1] <= ratio <= BANDS[at][2]


def _repeated_words(words: Words) -> np.ndarray:
    """For each text, its words in three-word windows that it has more than once."""
    n_words = np.diff(words.first)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    h = words.hashes
    repeated = np.zeros(len(h), bool)
    if len(h) > 2:
        windows = mix((h[:-2] * STEP + h[1:-1]) * STEP + h[2:]) + doc[2:].astype(np.uint64) * STEP
        at = np.flatnonzero(doc[:-2] == doc[2:])
        _, same, times = np.unique(windows[at], return_inverse=True, return_counts=True)
        at = at[times[same] > 1]
        for k in range(3):
            repeated[at + k] = True
    return np.bincount(doc[repeated], minlength=len(n_words))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Share of the text's bytes that compression leaves, and the share of bytes in odd chunks."""
    if not text:
        return 0.0, 0.0
    ratio = len(compressor.compress(text)) / len(text)
    if len(text) <= CHUNK_BYTES:
        return ratio, 0.0
    odd = 0
    for at in range(0, len(text), CHUNK_BYTES):
        chunk = text[at:at + CHUNK_BYTES]
        if not in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk)):
            odd += len(chunk)
    return ratio, odd / len(text)


def measure(column: pa.Array) -> pa.StructArray:
    """Statistics and compression of a string column; null counts as empty."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    found: list[list] = [[] for _ in range(8)]
    for _, data, bounds in text_blocks(column):
        words = hash_words(data, bounds)
        totals = [np.concatenate(([0], np.cumsum(kind[data])))[bounds] for kind in (_CHAR, _SYMBOL)]
        raw = data.tobytes()
        texts = [raw[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
        shares = [_compression(text, compressor) for text in texts]
        judged = [in_band(len(text), ratio) and odd <= ODD_CHUNKS for text, (ratio, odd) in zip(texts, shares)]
        for values, more in zip(found, (np.diff(words.first), *map(np.diff, totals), map(_repeated_lines, texts),
                                        _repeated_words(words), *zip(*shares), judged)):
            values.extend(more)
    return pa.StructArray.from_arrays([pa.array(v, _TYPES[t][1]) for v, t in zip(found, _MEASURES.values())], list(_MEASURES))


@F.arrow_udf(StructType([StructField(name, _TYPES[kind][0]()) for name, kind in _MEASURES.items()]))
def _measured(texts: pa.Array) -> pa.Array:
    return measure(texts)


def text_quality(text: Column | str) -> Column:
    """Measures of a text column as one struct; null has those of the empty text.

    - ``n_words``, ``word_chars``: words (runs without ASCII white space) and the characters in them
    - ``n_symbols``: characters that markup and tables are made of
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in three-word windows that occur more than once
    - ``ratio``: share of the bytes that compression of the whole text leaves
    - ``odd_bytes``: share of the bytes in chunks outside their band
    - ``in_band``: the whole text is in its band, and so are two thirds of it by chunks
    """
    return _measured(text)


def fails_base_rules(quality: Column) -> Column:
    """Under 50 words, or more than half of them in repeated three-word windows."""
    return (quality["n_words"] < 50) | (100 * quality["n_repeat_words"] > 50 * quality["n_words"])
