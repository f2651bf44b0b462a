"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Keys and tokens are drawn at random, words and names are not. Long runs without blanks are searched for
the part, between joining signs such as ``/``, that is most likely drawn from one alphabet (hex, base 32,
base 36, base 62, base 64) rather than written as ordinary text. The part is then tested against uniform,
independent letters: by the counts of letters (chi-squared), by the number of runs above and below the middle
of the alphabet, and by the correlation of each letter with the next. A part rejected by this battery is ordinary.

The same three properties tell how ordinary text looks: some letters are frequent, words, numbers and signs come
in long runs, and a letter depends on the one before it. The ratio of the two likelihoods grows with every letter and
bounds the chance of ordinary text. These chances pass a weighted Benjamini-Hochberg step over all parts of
the text, which bounds the share of false finds: the weight of a part is its p-value in the battery, so that the
less random a part looks, the more evidence it needs.
"""

from __future__ import annotations

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
#: Shortest string that is tested for randomness.
LEAST = 20
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST)
DIGIT = re.compile(r"[0-9]")
DIGITS, UPPER, LOWER, SIGNS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "+/-_"
#: No alphabet of digits alone: numbers are ordinary.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", LOWER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
#: A string is ordinary if random letters would look as uneven or as dependent as its own less often than this.
BATTERY_LEVEL = 0.005
#: Percentage of each letter in English text.
LETTER_SHARES = {"a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.1, "k": 0.8, "l": 4.0,
                 "m": 2.4, "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.1, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 1.0, "w": 2.4, "x": 0.1,
                 "y": 2.0, "z": 0.1}
#: Percentage of each letter among the first letters of English words.
FIRST_SHARES = {"a": 11.7, "b": 4.4, "c": 5.2, "d": 3.2, "e": 2.8, "f": 4.0, "g": 1.6, "h": 4.2, "i": 7.3, "j": 0.5, "k": 0.9, "l": 2.4,
                "m": 3.8, "n": 2.3, "o": 7.6, "p": 4.3, "q": 0.2, "r": 2.8, "s": 6.7, "t": 16.0, "u": 1.2, "v": 0.8, "w": 5.5, "x": 0.1,
                "y": 0.8, "z": 0.1}
#: Percentage of each of the 50 most frequent pairs among the letter pairs within English words.
PAIR_SHARES = {"th": 3.56, "he": 3.07, "in": 2.43, "er": 2.05, "an": 1.99, "re": 1.85, "on": 1.76, "at": 1.49, "en": 1.45, "nd": 1.35,
               "ti": 1.34, "es": 1.34, "or": 1.28, "te": 1.20, "of": 1.17, "ed": 1.17, "is": 1.13, "it": 1.12, "al": 1.09, "ar": 1.07,
               "st": 1.05, "to": 1.04, "nt": 1.04, "ng": 0.95, "se": 0.93, "ha": 0.93, "as": 0.87, "ou": 0.87, "io": 0.83, "le": 0.83,
               "ve": 0.83, "co": 0.79, "me": 0.79, "de": 0.76, "hi": 0.76, "ri": 0.73, "ro": 0.73, "ic": 0.70, "ne": 0.69, "ea": 0.69,
               "ra": 0.69, "ce": 0.65, "li": 0.62, "ch": 0.60, "ll": 0.58, "be": 0.58, "ma": 0.57, "si": 0.55, "om": 0.55, "ur": 0.54}
VOWELS = "aeiouy"
#: Chance that a vowel comes next within a word, after a consonant and after a vowel.
AFTER_CONSONANT, AFTER_VOWEL = 0.6, 0.15
#: Least chance that a letter is followed by one with which it forms no frequent pair.
LEAST_OTHERS = 0.2
#: Chances that a lower-case letter, an upper-case letter, a digit or a sign comes next, after each of these.
NEXT_KIND = np.array([[0.84, 0.03, 0.03, 0.1], [0.45, 0.4, 0.05, 0.1], [0.07, 0.07, 0.76, 0.1], [0.55, 0.2, 0.2, 0.05]])
CODES = np.full(128, 255, dtype=np.uint8)
CODES[[ord(c) for c in LOWER + UPPER + DIGITS + SIGNS]] = np.arange(66)


def ordinary_text() -> np.ndarray:
    """``[a, b]``: log probability that ``b`` follows ``a`` in ordinary text, by codes; a run starts as after a sign."""
    share = np.array([LETTER_SHARES[c] for c in LOWER])
    vowel = np.array([c in VOWELS for c in LOWER])
    share /= np.where(vowel, share[vowel].sum(), share[~vowel].sum())
    within = np.array([np.where(vowel, p, 1 - p) * share for p in (AFTER_CONSONANT, AFTER_VOWEL)])[vowel.astype(int)]
    first = np.array([FIRST_SHARES[c] for c in LOWER]) / sum(FIRST_SHARES.values())
    for a, c in enumerate(LOWER):  # frequent pairs have their own share, the others what is left
        pairs = np.array([PAIR_SHARES.get(c + d, 0) for d in LOWER]) / LETTER_SHARES[c]
        others = np.where(pairs > 0, 0, within[a])
        within[a] = pairs + others / others.sum() * max(1 - pairs.sum(), LEAST_OTHERS)
        within[a] /= within[a].sum()
    kind = np.repeat(np.arange(4), [26, 26, 10, 4])
    out = NEXT_KIND[kind[:, None], kind[None, :]]
    for a, b in product(range(4), range(2)):  # a word goes on, or a new one starts
        out[np.ix_(kind == a, kind == b)] *= within if (a, b) in ((0, 0), (1, 0), (1, 1)) else first
    out[:, kind == 2] /= 10
    out[:, kind == 3] /= 4
    return np.log(out)


ORDINARY = ordinary_text()
#: Log probability of each code in each alphabet; a letter outside it rules the alphabet out.
UNIFORM = np.array([[-math.log(len(a)) if c in a else -1e6 for c in LOWER + UPPER + DIGITS + SIGNS] for a in ALPHABETS])


def normal_tail(z: float) -> float:
    """Probability that a standard normal value is ``z`` or more."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def battery(text: str, alphabet: str) -> float:
    """The smallest p-value of the three tests for uniform, independent letters of ``alphabet``, times three."""
    n, size = len(text), len(alphabet)
    at = np.array([alphabet.index(c) for c in text], dtype=float)
    counts = np.bincount(at.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    spread = 2 * (size - 1) * (n - 1) / n  # exact variance of the statistic for uniform letters
    p_uniform = normal_tail((chi - (size - 1)) / math.sqrt(spread))
    high = at >= size / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    p_runs = 2 * normal_tail(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    centred = at - (size - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((size * size - 1) / 12 * math.sqrt(n - 1))
    p_serial = 2 * normal_tail(abs(serial))
    return min(1.0, 3 * min(p_uniform, p_runs, p_serial))


def random_parts(run: str, least: float) -> tuple[int, list[tuple[float, int, int]]]:
    """How many parts of ``run`` begin at its start or after a sign, and ``(-weighted evidence, start, end)`` of
    the parts with the most evidence, ``least`` or more, that pass the battery.

    The evidence is the log ratio of the likelihoods as random letters and as ordinary text, and its weight
    the p-value of the battery.
    """
    codes = CODES[np.frombuffer(run.encode("ascii"), dtype=np.uint8)]
    signs = codes >= 62
    gain = UNIFORM[:, codes] - ORDINARY[np.concatenate([codes[:0], [65], codes[:-1]]), codes]
    sums = np.concatenate([np.zeros((len(ALPHABETS), 1)), np.cumsum(gain, axis=1)], axis=1)
    starts, ends = np.concatenate([[True], signs]), np.concatenate([signs, [True]])
    found, rest = [], [(0, len(run))]
    while rest:
        a, b = rest.pop()
        if b - a < LEAST:
            continue
        before = np.where(starts[a:b + 1], sums[:, a:b + 1], np.inf)
        lowest = np.minimum.accumulate(before, axis=1)[:, :b - a + 1 - LEAST]
        evidence = np.where(ends[a + LEAST:b + 1], sums[:, a + LEAST:b + 1] - lowest, -np.inf)
        k, at = np.unravel_index(int(evidence.argmax()), evidence.shape)
        if evidence[k, at] < least:
            continue
        start, end = a + int(before[k, :at + 1].argmin()), a + LEAST + int(at)
        plausible = battery(run[start:end], ALPHABETS[k])
        if plausible >= BATTERY_LEVEL:
            found.append((-float(evidence[k, at]) - math.log(plausible), start, end))
        rest += [(a, start), (end, b)]
    return int(starts[:-1].sum()), found


def random_strings(text: str, false_share: float = 0.001) -> list[tuple[int, int]]:
    """Spans of strings in ``text`` that pass the battery, with a bounded share of false finds."""
    tested, total = [], 0
    # A part passes if its chance, at most alphabets / likelihood ratio, is below its share of false finds.
    least = math.log(len(ALPHABETS) / false_share)
    for m in RUN.finditer(text):
        run = m.group().rstrip("=")
        parts, found = random_parts(run, least)
        total += parts
        tested += [(p, m.start() + a, m.end() if b == len(run) else m.start() + b) for p, a, b in found]
    tested.sort()
    passed = max((i for i, (p, _, _) in enumerate(tested, 1) if p + least <= math.log(i / total)), default=0)
    return [(a, b) for _, a, b in tested[:passed]]


def secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all spans, sorted; kinds are positions in ``KINDS``.

    Known forms stay as found, even where they overlap; random strings are added where they overlap
    none of them.
    """
    if not text:
        return []
    lower = text.lower()
    found = []
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if DIGIT.search(text) or len(text) >= 24:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(a, 3, b) for a, b in random_strings(text) if all(b <= s or e <= a for s, _, e in found)]
    return sorted(found)


SPANS = "array<struct<kind: string, start: int, end: int>>"


def secret_spans(text_column):
    """Column of the spans of secrets in whole texts, in code points with an exclusive end; a null or
    empty text has none."""
    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return run.asNondeterministic()(text_column)


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    spans = secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(text_column, mark: str = "[secret]"):
    """Column of texts with secrets replaced by ``mark``; null stays null."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t.as_py(), mark) for t in texts], pa.string())

    return run.asNondeterministic()(text_column)
