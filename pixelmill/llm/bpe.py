"""Byte-pair encoding by longest matches and compatible neighbours, in linear time.

The merges of a text give the one split into tokens in which every two neighbours, merged on their
own, stay the same two tokens. So the encoder finds all tokens at each position with an
Aho-Corasick automaton over the bytes (mapped to Latin-1), takes the longest that is compatible
with the token before it, and steps back where no token fits. Whether two tokens are compatible is
found once by merging their bytes, and remembered.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import regex
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS_KEPT = 1 << 20
PIECES_KEPT = 450_000
# the same for this module's own encoder, whose workers share an executor with those that decode
FITS_KEPT = 1 << 18
WORDS_KEPT = 150_000
#: A blank before a character that no split pattern takes for white space: a safe place to cut.
CUT = re.compile(r" (?=[^\s\x1c-\x1f\x85])")
NO_CUT = re.compile(r" (?:[\s\x1c-\x1f\x85]|$)")


def read_file(path: str) -> bytes:
    """The bytes of a small file at a local path or URI."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    fs, inner = pyarrow.fs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as f:
        return f.read()


def merged(parts: list, rank: Callable) -> list:
    """Join the neighbours of lowest rank, the leftmost first, until none has a rank."""
    parts = list(parts)
    ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
    while ranks and (low := min(ranks)) != NO_RANK:
        i = ranks.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        ranks[i:i + 1] = []
        if i < len(ranks):
            ranks[i] = rank(parts[i], parts[i + 1])
        if i:
            ranks[i - 1] = rank(parts[i - 1], parts[i])
    return parts


NO_RANK = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token of a rank file."""
    lines = (line.split() for line in read_file(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Encoder for a rank file of byte strings."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.letters = [(1, self.ranks[bytes([b])]) for b in range(256)]
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives the two tokens again."""
        known = self.fits.get((left, right))
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            parts = merged([bytes([x]) for x in a + b], lambda x, y: self.ranks.get(x + y, NO_RANK))
            known = parts == [a, b]
            if len(self.fits) >= FITS_KEPT:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode_piece(self, text: str) -> list[int]:
        """Token ids of one match of the split pattern."""
        piece = text.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        n, letters = len(piece), self.letters
        starts = [[letters[b]] for b in piece]
        for end, match in self.automaton.iter(piece.decode("latin-1")):
            starts[end + 1 - match[0]].append(match)  # shorter ones first
        out: list[int] = []
        at, last, fits = 0, -1, self.fits
        while at < n:
            options = starts[at]  # what is left of it has not been tried; each token is tried once
            while options:
                size, token = options.pop()
                if last < 0 or (fits[last, token] if (last, token) in fits else self.compatible(last, token)):
                    out.append(token)
                    at += size
                    last = token
                    break
            else:
                at -= len(self.tokens[out.pop()])
                last = out[-1] if out else -1
        return out


class ChunkEncoder:
    """Encodes whole texts, remembering a bounded number of the words seen so far."""

    def __init__(self, encode_piece: Callable[[str], list[int]], pattern: str = SPLIT_PATTERN, kept: int = PIECES_KEPT):
        self.encode_piece, self.kept = encode_piece, kept
        self.pieces = regex.compile(pattern).findall
        self.seen: dict[str, bytes] = {}

    def _encoded(self, chunk: str, whole: bool) -> bytes:
        """Packed ids of what lies between two cuts or, if ``whole``, of one match of the pattern."""
        if not whole and not (chunk[:1] == " " and chunk[1:].isalpha()):
            if chunk[-1:] in (",", ".") and chunk[0] == " " and chunk[1:-1].isalpha():
                word, sign = chunk[:-1], chunk[-1]
                return (self.seen.get(word) or self._encoded(word, True)) + (self.seen.get(sign) or self._encoded(sign, True))
            return b"".join([self.seen.get(x) or self._encoded(x, True) for x in self.pieces(chunk)])
        ids = array("i", self.encode_piece(chunk)).tobytes()
        if len(chunk) <= 64:  # long ones hardly come again
            if len(self.seen) >= self.kept:
                self.seen.clear()
            self.seen[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as packed 32-bit integers."""
        first, *rest = CUT.split(text) if NO_CUT.search(text) else text.split(" ")
        seen, encoded = self.seen.get, self._encoded
        chunks = [" " + x for x in rest]
        return encoded(first, False) + b"".join([seen(x) or encoded(x, False) for x in chunks])


@lru_cache(maxsize=2)
def _bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


@lru_cache(maxsize=2)
def tokens_by_id(path: str) -> pa.Array:
    """All that decoding needs: a worker that only decodes builds no encoder."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> ChunkEncoder:
    return ChunkEncoder(_bpe(path).encode_piece, pattern, WORDS_KEPT)


def int_lists(packed: list[bytes]) -> pa.Array:
    """Packed 32-bit integers as a column of integer arrays."""
    offsets = [0]
    for x in packed:
        offsets.append(offsets[-1] + len(x) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text_column, path: str | None = None, pattern: str = SPLIT_PATTERN):
    """Column of token ids of whole texts (``array<int>``); a null text has none.

    ``path`` names a rank file, which every worker reads once. Strings that look like special
    tokens are ordinary text.
    """
    path = path or default_ranks()

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(path, pattern)
        return int_lists([encoder.encode(t.as_py() or "") for t in texts])

    return run.asNondeterministic()(text_column)


def decode(ids_column, path: str | None = None):
    """Column of the bytes that token ids stand for; null ids give null."""
    path = path or default_ranks()

    @F.arrow_udf("binary")
    def run(ids: pa.Array) -> pa.Array:
        tokens = ids.flatten()
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens_by_id(path).take(tokens)), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    return run.asNondeterministic()(ids_column)
