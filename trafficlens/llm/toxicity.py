"""Toxicity scores that see through obfuscated spelling.

Abuse hides behind "1d10t", "i d i o t", "id iot" or "idiooot". Each suspicious
token is read as the output of a noisy channel: its characters span a lattice of
letters they may stand for, letters that were doubled, and separators that end a
word or were put into it. Short neighbouring tokens share one lattice with all the
spaces between them. A Viterbi search under a character language model of the
corpus picks the likeliest original in one pass, however long the text is, and the restored words are scored by stems whose
documents were labelled toxic. Tokens without anything to restore have one path
through their lattice and are taken as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import id_and_text, kept
from .text_arrays import distinct, hash_words, shingles, text_blocks

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e", "£": "l"}
SWAP, DROP_REPEAT, DROP_SIGN, DROP_SEPARATOR = -0.7, -2.5, -9.0, -0.2
LONE = -1.0  # cost of a real space between single characters, which are seldom words

EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "…“”„‘’«»¿¡–—"
OPENERS = EDGES.replace("$", "").replace("@", "")  # these two may stand for a word's first letter
_PIECE = r"(?![0-9@$!|+]{2,4}(?![A-Za-z0-9@$!|+]))[A-Za-z0-9@$!|+]{1,4}"
#: Neighbouring tokens of up to four characters, which may be parts of a word; longer numbers are none.
SHORT_RUN = re.compile(rf"(?<![^\s\"'(]){_PIECE}(?:[ \t]+{_PIECE})+(?=[.,;:?!)\"'…]*(?!\S))")
#: A word with a space after every letter.
SPACED = re.compile(r"(?<!\S)[A-Za-z0-9@$!|+](?:[ \t]+[A-Za-z0-9@$!|+]){2,}(?!\S)")
LONG_RUN = re.compile(r"(.)\1{2,}")
DOUBLED = re.compile(r"(.)\1+")
REPEATS = re.compile(r"(.)\1")
LONE_SPACE = re.compile(r"(?<!\S)\S(?= \S(?!\S))")

SYMBOLS = 28  # a word's edge, a to z, any other letter
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[0x80:] = 27
CACHED_WORDS = 100_000
CACHED_BYTES = 64 << 20


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of symbol triples over all texts of a task."""
    totals = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        for _, data, bounds in text_blocks(batch.column("text")):
            s = _SYMBOL[data]
            if len(s) > 2:
                totals += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(totals))
    found = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["triple", "seen"])


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of a symbol after two others, from all texts.

    The result has 28 x 28 x 28 entries at any size of the corpus.
    """
    rows = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count_letters, "triple long, seen long")
            .groupBy("triple").agg(F.sum("seen").alias("seen")).collect())
    counts = np.full(SYMBOLS ** 3, 0.5)
    for row in rows:
        counts[row.triple] += row.seen
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True))


#: Log-probabilities by three symbols, as nested lists, which are faster to look up one by one than an array.
Letters = list[list[list[float]]]


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(token: str, letters: Letters) -> str:
    """The likeliest original of lower-case tokens, its words separated by spaces."""
    token = LONG_RUN.sub(r"\1\1", token)
    lone = {m.end() for m in LONE_SPACE.finditer(token)}
    paths = {(0, 0): (0.0, None)}
    before = ""
    for at, char in enumerate(token):
        if char.isalpha():
            options = [(char, _symbol(char), 0.0)]
        elif char in LOOKALIKES:
            options = [*((c, _symbol(c), SWAP) for c in LOOKALIKES[char]), ("", 0, DROP_SIGN)]
        else:
            options = [(" ", 0, LONE if at in lone else 0.0), ("", 0, 0.0 if char == " " else DROP_SEPARATOR)]
        if char != " ":
            if char == before:
                options.append(("", 0, DROP_REPEAT))
            before = char
        longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            after = letters[a][b]
            for letter, symbol, cost in options:
                state, total = ((b, symbol), score + cost + after[symbol]) if letter else ((a, b), score + cost)
                if state not in longer or total > longer[state][0]:
                    longer[state] = (total, (text, letter) if letter else text)
        paths = longer
    _, text = max(((score + letters[a][b][0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])
    found = []
    while text:
        text, letter = text
        found.append(letter)
    return "".join(reversed(found))


def restored_words(word: str, letters: Letters) -> list[str]:
    """What a word without signs around it stands for, restored if anything in it looks disguised."""
    core = word.lower().rstrip(EDGES).lstrip(OPENERS)
    if core.isalpha():
        return [restore(core, letters) if LONG_RUN.search(core) or len(REPEATS.findall(core)) > 2 else core]
    # Numbers are no disguised words.
    return restore(core, letters).split() if any(c.isalpha() for c in core) else [core]


def spaced_words(text: str) -> Iterator[str]:
    """Words that were spelt with a space after every letter."""
    for match in SPACED.finditer(text):
        yield "".join(match[0].split())


def letter_bits(text: str) -> int:
    """Letters that the characters of a text may stand for, as bits."""
    bits = 0
    for char in set(text):
        for letter in char if char.isalpha() else LOOKALIKES.get(char, ""):
            bits |= 1 << ord(letter) % 64
    return bits


def begins_with(tokens: list[str], heads: tuple[str, ...]) -> bool:
    """Whether letters from the start of a token on, without doubled ones, are one of ``heads``."""
    single, starts = [], []
    for token in tokens:
        for at, letter in enumerate(token):
            if single[-1:] != [letter]:
                single.append(letter)
            if not at:
                starts.append(len(single) - 1)
    text = "".join(single)
    return any(text.startswith(heads, at) for at in starts)


def joined_words(run: str, letters: Letters) -> list[str]:
    """Words that short neighbouring tokens make up in the likeliest reading of all of them."""
    tokens = run.lower().rstrip(EDGES).split()
    if not any(c.isalpha() for c in run):
        return []
    return [word for word in restore(" ".join(tokens), letters).split() if word not in tokens]


def stems(word: str) -> tuple[str, ...]:
    """A word and the beginnings by which its inflected forms are known."""
    return (word[:4], word[:5], word[:6], word) if len(word) > 6 else tuple(word[:n] for n in range(4, len(word) + 1)) or (word,)


def _count_stems(letters: Letters, explained: frozenset[str]):
    """Arrow mapper from labelled texts to the stems of each task, with their documents.

    Texts with an ``explained`` stem say nothing about their other words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        restored = lru_cache(CACHED_WORDS)(lambda word: restored_words(word, letters))
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {s for word in {*text.split(), *spaced_words(text)} for w in restored(word) for s in stems(w) if s}
                if not explained.isdisjoint(found):
                    continue
                seen.update(found)
                if label:
                    toxic.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
             pa.array([toxic[s] for s in seen], pa.int64())], ["stem", "docs", "toxic"])
    return run


def _near_copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash of each text, which most near copies share."""
    for batch in batches:
        keys = []
        for _, data, bounds in text_blocks(batch.column("text")):
            words = hash_words(data, bounds, True)
            sets = [distinct(shingles(words, i, 5)) for i in range(len(bounds) - 1)]
            keys += [int(s[0].view(np.int64)) if len(s) else 0 for s in sets]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], [*batch.schema.names, "copy_key"])


class StemWeights(dict):
    """Toxicity of words, worked out once per word while it is remembered."""

    def __init__(self, weights: dict[str, float], letters: Letters) -> None:
        super().__init__()
        self.weights, self.letters = weights, letters
        self.heads = tuple({DOUBLED.sub(r"\1", stem)[:3] for stem in weights})
        self.needed = {letter_bits(stem[:4]) for stem in weights}
        self.room = CACHED_BYTES

    def _readings(self, word: str) -> list[str]:
        """Words behind one, or behind a run of short ones; none where no known stem can be among them."""
        tokens = word.lower().split()
        if len(tokens) < 2:
            plain = word.lower().rstrip(EDGES).lstrip(OPENERS).isalpha()
            return restored_words(word, self.letters) if plain or self._possible(word) else []
        likely = begins_with(tokens, self.heads) if "".join(tokens).isalpha() else self._possible(word)
        return joined_words(word, self.letters) if likely else []

    def _possible(self, word: str) -> bool:
        """Whether the characters of a word may stand for all letters of a known stem's beginning."""
        bits = letter_bits(word.lower())
        return any(bits & need == need for need in self.needed)

    def __missing__(self, word: str) -> float:
        self.room -= len(word) + 200
        if self.room < 0:
            self.clear()
            self.room = CACHED_BYTES
        words = self._readings(word)
        value = max((self.weights.get(s, 0.0) for w in words for s in stems(w)), default=0.0)
        self[word] = value
        return value


class ToxicityModel:
    """Letter model and stem weights; small enough to travel with every task."""

    def __init__(self, letters: Letters, weights: dict[str, float], base: float) -> None:
        self.letters, self.weights, self.base = letters, weights, base

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              score_col: str = "score") -> DataFrame:
        """Add ``score_col``, the chance from 0 to 1 that a text is toxic.

        Whole texts are read. Null and empty texts get the score of a text
        without any telling word. No other column has an influence.
        """
        letters, weights, base = self.letters, self.weights, self.base

        @F.pandas_udf("double")
        def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = StemWeights(weights, letters)
            for series in texts:
                yield series.map(lambda text: text_score(text, known, base))

        return docs.withColumn(score_col, rate(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def text_score(text: str, known: StemWeights, base: float) -> float:
    """The strongest word's weight, raised a little by every further one."""
    hits = [w for w in map(known.__getitem__, {*text.split(), *SHORT_RUN.findall(text)}) if w]
    return 1 - (1 - max(hits)) * 0.9 ** (len(hits) - 1) if hits else base


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = 20_000, doubt: float = 20.0,
                 least: float = 0.3, sure: float = 0.6) -> ToxicityModel:
    """Learn the letter model from all of ``docs`` and stems from labelled texts.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1). About
    ``sample_rows`` labelled texts, drawn by a hash of the id, fit the stems;
    the letter model counts every text. Near copies count once, so that one
    mislabelled text cannot vote many times. A stem's weight is the toxic part
    of its documents, shrunk to the overall rate by ``doubt`` documents. Stems
    above ``sure`` are taken first; the others are judged by the texts that
    have none of those, and dropped below ``least``. Without any label the
    score is 0 throughout.
    """
    letters = letter_model(docs, text_col).tolist()
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")).dropDuplicates(["id"])
    part = min(1.0, sample_rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) < int(part * 1_000_000))
    texts = (id_and_text(docs, id_col, text_col).where("text IS NOT NULL").join(drawn, "id")
             .mapInArrow(_near_copy_keys, "id long, text string, toxic int, copy_key long"))
    sample = kept(texts.groupBy("copy_key").agg(F.min_by(F.struct("text", "toxic"), "id").alias("one")).select("one.*"),
                  "labelled-texts")
    size = sample.agg(F.count(F.lit(1)), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    weight = (F.col("toxic") + doubt * size[1]) / (F.col("docs") + doubt)
    weights: dict[str, float] = {}
    for bar in (max(sure, 1.5 * size[1]), max(least, 1.5 * size[1])):
        # A stem above the bar is in a fixed part of the sample at least, which bounds their number.
        rows = (sample.mapInArrow(_count_stems(letters, frozenset(weights)), "stem string, docs long, toxic long")
                .groupBy("stem").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
                .where(weight >= bar).select("stem", weight.alias("weight")).collect())
        weights |= {r.stem: r.weight for r in rows}
    return ToxicityModel(letters, weights, float(size[1]))
