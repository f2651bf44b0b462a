"""Exact token counts of every prefix of a text, by dynamic programming over its words.

Works for vocabularies whose words end in a mark and whose white space is dropped. Within a word,
the last token of the encoding of each prefix is the only one that is compatible with the last
token of the prefix before it, so one pass over the word stores the count at every prefix. Counts
add up over words. Counts are kept at blanks first; where a budget runs out, those of the words and
letters there give the exact cut.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from .bpe import NO_RANK, PAIRS_KEPT, PIECES_KEPT, merged, read_file

#: What the vocabulary's normaliser takes for white space.
SPACE = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{SPACE}\p{{L}}\p{{N}}]+")

#: Characters with what may be composed with them: marks, and the vowels and final consonants of Korean syllables.
CLUSTERS = regex.compile(r"(?s).[\p{M}\u1160-\u11ff]*")


def normal(text: str) -> str:
    """``text`` as the vocabulary's normaliser has it, apart from white space."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
    return text.lower()


def places(text: str) -> list[int | None]:
    """Length of ``normal(text[:i])`` for every ``i``; None between characters that are composed into others."""
    if text.isascii():
        return list(range(len(text) + 1))
    out: list[int | None] = [0]
    for cluster in CLUSTERS.findall(text):
        if unicodedata.is_normalized("NFC", cluster):
            for c in cluster:
                out.append(out[-1] + len(c.lower()))
        else:
            out += [None] * (len(cluster) - 1) + [out[-1] + len(normal(cluster))]
    return out


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of texts and their prefixes for a ``tokenizers`` file with word-end merges."""

    def __init__(self, path: str):
        file = json.loads(read_file(path))
        letters = byte_letters()
        self.end = file["model"]["end_of_word_suffix"]

        def plain(token: str) -> str:
            """Bytes as Latin-1; the word end as one character above them."""
            body, closed = (token[:-len(self.end)], "Ā") if token.endswith(self.end) else (token, "")
            return "".join(chr(letters[c]) for c in body) + closed

        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        self.merges = {(plain(a), plain(b)): i for i, (a, b) in enumerate(pairs)}
        special = {t["content"] for t in file["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.inner, self.closing = ahocorasick.Automaton(), ahocorasick.Automaton()
        for token in file["model"]["vocab"]:
            if token not in special:
                text = plain(token)
                body, kind = (text[:-1], self.closing) if text[-1] == "Ā" else (text, self.inner)
                kind.add_word(body, body)
        self.longest_token = max(len(token) for kind in (self.inner, self.closing) for token in kind)
        self.inner.make_automaton()
        self.closing.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the letters of both tokens gives the two tokens again."""
        known = self.fits.get((left, right))
        if known is None:
            letters = [*left, *right]
            if right[-1] == "Ā":
                letters[-2:] = [right[-2:]]
            known = merged(letters, lambda a, b: self.merges.get((a, b), NO_RANK)) == [left, right]
            if len(self.fits) >= PAIRS_KEPT:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def open_prefixes(self, text: str, n: int) -> tuple[list[str], list[int]]:
        """The last token and the number of tokens of the first 0, 1, ... ``n`` bytes of a word that goes on."""
        last, inside = [""] * (len(text) + 1), [0] * (len(text) + 1)
        matches: list[list[str]] = [[] for _ in range(len(text) + 1)]
        for end, token in self.inner.iter(text):
            matches[end + 1].append(token)
        for end in range(1, n + 1):
            for token in matches[end]:
                start = end - len(token)
                if not start or self.compatible(last[start], token):
                    last[end], inside[end] = token, inside[start] + 1
                    break
        return last, inside

    def word_prefixes(self, word: bytes, every: bool = True) -> list[int]:
        """Token counts of the word's first 1, 2, ... bytes, each taken as a whole word.

        Without ``every`` only that of the full word, at the end of the list.
        """
        text = word.decode("latin-1")
        n = len(text)
        last, inside = self.open_prefixes(text, n if every else n - 1)
        closed = [0] * n
        for end, token in self.closing.iter(text):
            end += 1
            if (every or end == n) and not closed[end - 1]:
                start = end - len(token)
                if not start:
                    one = token + "Ā"
                    letters = [*token[:-1], one[-2:]]
                    if merged(letters, lambda a, b: self.merges.get((a, b), NO_RANK)) == [one]:
                        closed[end - 1] = 1
                elif self.compatible(last[start], token + "Ā"):
                    closed[end - 1] = inside[start] + 1
        return closed

    def word(self, word: str) -> int:
        found = self.counts.get(word)
        if found is None:
            found = self.word_prefixes(word.encode("utf-8", "surrogatepass"), every=False)[-1]
            if len(word) <= 64:
                if len(self.counts) >= PIECES_KEPT:
                    self.counts.clear()
                self.counts[word] = found
        return found

    def chunk(self, chunk: str) -> int:
        """Tokens of what lies between two blanks."""
        if not chunk:
            return 0
        chunk = normal(chunk)
        if chunk.isalpha():
            return self.word(chunk)
        counts = self.counts.get
        if chunk[-1] in ",." and chunk[:-1].isalpha():
            return (counts(chunk[:-1]) or self.word(chunk[:-1])) + self.word(chunk[-1])
        return sum([counts(x) or self.word(x) for x in WORDS.findall(chunk)])

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens up to the end of each blank-separated chunk; special strings count as one token."""
        known, chunk = self.counts.get, self.chunk
        if self.special and self.special.search(text):
            counts = [sum(map(chunk, self.special.split(x))) + len(self.special.findall(x)) for x in text.split(" ")]
        else:
            counts = [known(x) or chunk(x) for x in text.split(" ")]
        return np.cumsum(np.array(counts, dtype=np.int64))

    def letters(self, word: str) -> list[int]:
        """Tokens of the word's first 0, 1, 2, ... letters."""
        if word[0] == "'" and word[1:].isalpha():  # an ending such as 'll is two words until it is complete
            return [sum(map(self.word, WORDS.findall(word[:i]))) for i in range(len(word) + 1)]
        counts = self.word_prefixes(word.encode("utf-8", "surrogatepass"))
        ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in word])
        return [0, *(counts[end - 1] for end in ends)]

    def least(self, word: str) -> list[int]:
        """Fewest tokens that any text can have that starts with the word's first 0, 1, 2, ... letters.

        The token across the end of these letters starts at most its own length before it, so what lies before
        that place has all its tokens.
        """
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        inside = self.open_prefixes(text, len(text))[1]
        ends = np.cumsum([0, *(len(c.encode("utf-8", "surrogatepass")) for c in word)])
        padded = np.concatenate([np.zeros(self.longest_token, dtype=np.int64), inside])
        return np.lib.stride_tricks.sliding_window_view(padded, self.longest_token + 1).min(axis=1)[ends].tolist()

    def longest(self, text: str, budget: int) -> int:
        """Code points of the longest prefix within ``budget`` tokens, for a text without special strings."""
        plain, words, total = normal(text), [], 0
        for m in WORDS.finditer(plain):
            words.append((m.start(), m.group(), total))
            total += self.word(m.group())
            if total > budget:
                break
        else:
            return len(text)
        at, last, counts, least = places(text), m.end(), None, None
        whole = next(i for i, place in enumerate(at) if place is not None and place >= last)
        for i in range(whole, 0, -1):  # a longer prefix of a word may have fewer tokens, so the longest come first
            known = i
            while at[known] is None:
                known -= 1
            while len(words) > 1 and words[-1][0] >= at[known]:
                words.pop()
                counts = least = None
            start, word, before = words[-1]
            if known < i:
                if word[0] != "'":  # letters after an apostrophe may change where the word ends
                    least = least or self.least(word)
                    if before + least[max(0, min(at[known] - start, len(word)))] > budget:
                        continue
                used = before + sum(map(self.word, WORDS.findall(plain[start:at[known]] + normal(text[known:i]))))
            else:
                counts = counts or self.letters(word)
                used = before + counts[max(0, min(at[i] - start, len(word)))]
            if used <= budget:
                return i
        return 0

    def cut(self, text: str, budget: int) -> int:
        """Code points of the longest prefix within ``budget`` tokens, wherever it ends."""
        sums, chunks = self.prefixes(text), text.split(" ")
        within = int(np.searchsorted(sums, budget, side="right"))
        if within == len(chunks):
            return len(text)
        at = sum(len(x) + 1 for x in chunks[:within])
        left, chunk, start = budget - (int(sums[within - 1]) if within else 0), chunks[within], 0
        for m in self.special.finditer(chunk) if self.special else ():
            used = self.chunk(chunk[start:m.start()]) + 1
            if used > left:
                chunk = chunk[:m.end() - 1]  # without its end, a special string is text like any other
                break
            left, start = left - used, m.end()
        return at + start + self.longest(chunk[start:], left)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(text_column, budget: int = 2048, path: str | None = None):
    """Column of structs: ``n_tokens`` of the whole text and ``cut_chars``, the code points of its
    longest prefix that has at most ``budget`` tokens, wherever it ends.

    A null or empty text has no tokens. Special tokens are not added; their strings in a text count
    as one token, as the vocabulary's own library has it.
    """
    path = path or default_vocabulary()

    @F.arrow_udf("n_tokens long, cut_chars long")
    def run(texts: pa.Array) -> pa.Array:
        table = counter(path)
        totals, cuts = [], []
        for text in (t.as_py() or "" for t in texts):
            counts = table.prefixes(text)
            totals.append(int(counts[-1]))
            cuts.append(len(text) if counts[-1] <= budget else table.cut(text, budget))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(cuts, pa.int64())],
                                          names=["n_tokens", "cut_chars"])

    return run.asNondeterministic()(text_column)
