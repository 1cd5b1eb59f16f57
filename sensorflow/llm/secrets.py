"""Find secrets in texts: known patterns, and strings that look random.

Candidates for the second kind are long runs of the characters that keys are written in. A
window slides over each; its Shannon entropy is kept up to date by adding the character that
enters and removing the one that leaves. Long words and names reach the entropy of keys, but are
made of common pairs of letters, so a window's pairs must be rare too. How random a key can look
depends on the characters it uses, so each character class has its own thresholds. What is found
reaches from one separator to another, so that no end of a key is left.
Strings that an allow-list matches, such as UUIDs, are passed over.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts
from sensorflow.llm.words import LOWER, characters_before, joined, runs

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

WINDOW = 20

#: Character class, what its windows consist of, and the bits per character and bits of rare pairs from which they count as random.
#: Words have as many bits per character, but common pairs. Of 20 random letters of one case about 1 in 50 lie below, of other
#: characters fewer than 1 in 100; 1 in 500 words of 20 letters or more, mostly joined ones, lies above.
CLASSES = (("hex", re.compile(rb"[0-9a-fA-F]+"), 2.7, 66), ("one case", re.compile(rb"[0-9a-z+/_=-]+|[0-9A-Z+/_=-]+"), 3.1, 91),
           ("any", re.compile(rb"[0-9A-Za-z+/_=-]+"), 3.3, 94))

#: How rare each letter is after another, in bits from 1 to 9: a row for each first letter, a digit for each second one.
#: Counted in the messages of common programs in 16 languages.
LETTER_PAIRS = """
    65548756575343859343667866 36892898369377399467398959 39683992474699289564599986 38862878387686379557578977
    66546657575443768234767676 38873489288588289465599979 37972855387574479455388958 29972998377577399674478969
    56444658775452468434858786 28962889496465479756478997 28783976395586379554487969 37852777387467379855479868
    24882989398657349867599989 38533637386775389843569958 75557657675443659344455887 28673877497487359365489978
    59998999699899898887195999 37652857386655387554567966 48583885395677458842578955 39782894397687379454487958
    45654658465443659333777877 28882999398786389667699968 29873984298795389559698948 46473697297769539872698657
    25564766565545449643576967 27762976386664469875576946
""".split()

#: A string that can hold a key: = only pads the end of one, and else stands between a name and its value.
STRING = re.compile(rb"[0-9A-Za-z+/_-]{%d,}(?:={1,2}\Z)?" % WINDOW)

#: A key can have the other separators inside, or be joined to words by them.
PIECE = re.compile(rb"[0-9A-Za-z]+")

#: A piece of this form is a word or number if its pairs have fewer bits on average. Shorter ones can as well belong to a key,
#: and longer ones have windows of their own.
WORD = re.compile(rb"[0-9]{4,19}|[A-Z]{4,19}|[A-Za-z][a-z]{3,18}")
WORD_RARITY = 5

#: Strings to pass over, each from one separator to another; names before or after them do not count.
ALLOWED = (
    rb"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    rb"[0-9A-Za-z+/]{30}EXAMPLEKEY",  # secret keys in AWS manuals
    rb"[0-9A-Za-z]*(?i:example|sample|placeholder|xxxx)[0-9A-Za-z]*",
)

SPANS = "spans array<struct<kind: string, start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_CANDIDATE = np.zeros(256, bool)
_CANDIDATE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_LEAST_RARE = min(rare for *_, rare in CLASSES)
_PLOGP = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def _pair_rarity() -> np.ndarray:
    """How rare each byte is after another, in bits, in words, names and numbers."""
    rarity = np.full((256, 256), 3, np.int64)
    digits, upper, lower = slice(0x30, 0x3A), slice(0x41, 0x5B), slice(0x61, 0x7B)
    letters = np.array([[int(x) for x in row] for row in LETTER_PAIRS])
    for case in (upper, lower):
        rarity[case, upper] = rarity[case, lower] = letters
        rarity[case, digits] = rarity[digits, case] = 7
    rarity[lower, upper] += 2
    for kind in (digits, upper, lower):  # alphabets and counts
        np.fill_diagonal(rarity[kind, kind][:, 1:], 1)
    return rarity


_RARITY = _pair_rarity()


def random_parts(text: bytes) -> list[tuple[int, int]]:
    """Where `text` has windows above their class's thresholds; touching windows are one part."""
    if len(text) < WINDOW:
        return []
    codes = np.frombuffer(text, np.uint8)
    before = np.concatenate([[0], np.cumsum(_RARITY[codes[:-1], codes[1:]])])
    rare = (before[WINDOW - 1 :] - before[: len(text) - WINDOW + 1]).tolist()
    if max(rare) < _LEAST_RARE:
        return []
    counts = Counter(text[:WINDOW])
    total = sum(_PLOGP[c] for c in counts.values())
    parts: list[tuple[int, int]] = []
    for start, rarity in enumerate(rare):
        end = start + WINDOW
        if start:
            for c, step in ((text[start - 1], -1), (text[end - 1], 1)):
                total += _PLOGP[counts[c] + step] - _PLOGP[counts[c]]
                counts[c] += step
        bits = math.log2(WINDOW) - total / WINDOW
        if rarity >= _LEAST_RARE and bits >= CLASSES[0][2]:
            window = text[start:end]
            least = next(x for _, kind, *x in CLASSES if kind.fullmatch(window))
            if bits >= least[0] and rarity >= least[1]:
                if parts and start <= parts[-1][1]:
                    start = parts.pop()[0]
                parts.append((start, end))
    return parts


def _is_word(piece: bytes) -> bool:
    codes = np.frombuffer(piece, np.uint8)
    return bool(WORD.fullmatch(piece)) and _RARITY[codes[:-1], codes[1:]].sum() < WORD_RARITY * (len(piece) - 1)


def random_keys(text: bytes) -> list[tuple[int, int]]:
    """Where `text` has whole keys: the pieces between separators that random parts touch, but for words at the ends."""
    keys: list[tuple[int, int]] = []
    for string in STRING.finditer(text):
        parts = random_parts(string[0])
        pieces = [m.span() for m in PIECE.finditer(string[0])] if parts else []
        ends = [end for _, end in pieces]
        for start, end in parts:
            first, last = bisect_right(ends, start), min(bisect_left(ends, end), len(pieces) - 1)
            while first < last and _is_word(string[0][slice(*pieces[first])]):
                first += 1
            while first < last and _is_word(string[0][slice(*pieces[last])]):
                last -= 1
            # One sign joins a word to the key; further signs belong to the key.
            start = string.start() + (pieces[first - 1][1] + 1 if first else 0)
            end = string.start() + (pieces[last + 1][0] - 1 if last < len(pieces) - 1 else len(string[0]))
            if keys and start <= keys[-1][1]:
                start = min(start, keys.pop()[0])
            keys.append((start, end))
    return keys


def _long_runs(data: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Start and text of each run of key characters that a window fits in."""
    start, end = runs(data, _CANDIDATE)
    long = end - start >= WINDOW
    for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True):
        yield a, data[a:b].tobytes()


def _spans(data: np.ndarray, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) in bytes, in order."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(LOWER[data].tobytes()) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    for a, text in _long_runs(data):
        found += [(a + m.start(), a + m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
        found += [(a + m.start(), a + m.end(), 2) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]
    left = data.copy()  # what a pattern has found is not reported twice, but its neighbours are looked at
    for a, b, _ in found:
        left[a:b] = 0x20
    for a, text in _long_runs(left):
        found += [(a + x, a + y, 3) for x, y in random_keys(allowed.sub(lambda m: b" " * len(m[0]), text))]
    return sorted(found, key=lambda x: (x[0], x[2]))


def _located(texts: pa.Array, allowed: re.Pattern) -> list[list[tuple[str, int, int]]]:
    data, offset = joined(texts)
    out: list[list[tuple]] = [[] for _ in texts]
    if spans := _spans(data, allowed):
        start, end, kind = np.array(spans).T
        text = np.searchsorted(offset, start, "right") - 1
        before = characters_before(data)
        base = before[offset[text]]
        for row, k, a, b in zip(text.tolist(), kind.tolist(), (before[start] - base).tolist(), (before[end] - base).tolist(), strict=True):
            out[row].append((KINDS[k], a, b))
    return out


def _pattern(allowed: tuple[bytes, ...]) -> re.Pattern:
    strings = b"|".join(b"(?:%s)" % x for x in allowed) or rb"(?!)"
    return re.compile(rb"(?<![0-9A-Za-z])(?:%s)(?![0-9A-Za-z])" % strings, re.DOTALL)


def find_secrets(docs: DataFrame, text: str = "text", columns: list[str] | None = None,
                 allowed: tuple[bytes, ...] = ALLOWED) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all) and `spans`: kind, start and end in characters.

    Spans are ordered by start, then kind as in KINDS. Patterns are matched from the left without
    overlap within a kind. A null text has no spans. allowed: patterns of strings to pass over, as in ALLOWED.
    """
    pattern = _pattern(allowed)
    return map_texts(docs, text, columns, SPANS, lambda texts: [pa.array(_located(texts, pattern), _SPANS_TYPE)])


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", allowed: tuple[bytes, ...] = ALLOWED) -> DataFrame:
    """The same rows and columns with `mark` in place of each secret in `text`. Null stays null."""
    pattern = _pattern(allowed)

    def redacted(texts: pa.Array) -> list[pa.Array]:
        out = texts.to_pylist()
        for row, spans in enumerate(_located(texts, pattern)):
            if spans:
                parts, done = [], 0
                for _, start, end in spans:
                    if end > done:
                        if start >= done:
                            parts += [out[row][done:start], mark]
                        done = end
                out[row] = "".join([*parts, out[row][done:]])
        return [pa.array(out, pa.string())]

    rest = [c for c in docs.columns if c != text]
    found = map_texts(docs, text, rest or None, "text string", redacted)
    return found.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
