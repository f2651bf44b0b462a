"""A small PNG codec on ``zlib`` and NumPy, used inside Spark tasks.

Decoding returns an 8-bit RGB ``(height, width, 3)`` array or ``None`` when the bytes are not a
complete, valid PNG (truncated data, bad CRC, unknown layout). Greyscale is copied to three
channels, alpha is dropped, palettes are expanded, 16-bit samples keep their high byte and
Adam7-interlaced images are de-interlaced. Encoding writes RGB with filter type 2, which
needs less time and space than plain rows.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}  # samples per pixel of each colour type
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# Adam7 passes: (row start, column start, row step, column step)
_ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    n = len(data)
    while True:
        if pos + 12 > n:
            return
        length = int.from_bytes(data[pos:pos + 4], "big")
        end = pos + 12 + length
        if end > n:
            return
        ctype = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        crc = int.from_bytes(data[pos + 8 + length:end], "big")
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            return
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


# rows of a band that is unfiltered together; bounds the memory of very tall images
_BAND = 1024


def _unfilter_band(deltas: np.ndarray, kinds: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Undo any mix of row filters for ``(rows, width, bytes per pixel)`` deltas below the row ``above``.

    A pixel depends on its left, upper and upper left neighbours, so all pixels of one diagonal can be
    computed at once. ``skewed[x + r + 1, r]`` holds pixel ``x`` of row ``r`` (row 0 is ``above``), which
    makes a diagonal contiguous; pixels before the first column stay zero.
    """
    n, width, bpp = deltas.shape
    skewed = np.zeros((width + n + 2, n + 1, bpp), dtype=np.int16)
    step, row, byte = skewed.strides
    pixels = np.lib.stride_tricks.as_strided(skewed[1:], (n + 1, width, bpp), (step + row, step, byte))
    pixels[0], pixels[1:] = above, deltas
    kinds = np.concatenate([[0], kinds])[:, None]
    # with the neighbours that a filter ignores set to zero, the Paeth rule also gives filters 0 to 2
    left, up, corner = (np.isin(kinds, used).astype(np.int16) for used in ((1, 3, 4), (2, 3, 4), (4,)))
    average = kinds == 3
    for t in range(2, width + n + 1):
        lo, hi = max(1, t - width), min(n, t - 1) + 1
        a = skewed[t - 1, lo:hi] * left[lo:hi]
        b = skewed[t - 1, lo - 1:hi - 1] * up[lo:hi]
        c = skewed[t - 2, lo - 1:hi - 1] * corner[lo:hi]
        da, db = b - c, a - c
        dc = np.abs(da + db)
        da, db = np.abs(da), np.abs(db)
        guess = np.where((da <= db) & (da <= dc), a, np.where(db <= dc, b, c))
        guess = np.where(average[lo:hi], (a + b) >> 1, guess)
        skewed[t, lo:hi] = (skewed[t, lo:hi] + guess) & 255
    return pixels[1:].astype(np.uint8)


def _unfilter(raw: memoryview, offset: int, rows: int, rowbytes: int, bpp: int) -> tuple[np.ndarray, int]:
    """Undo PNG row filters for ``rows`` scanlines starting at ``offset``."""
    end = offset + rows * (rowbytes + 1)
    lines = np.frombuffer(raw[offset:end], dtype=np.uint8).reshape(rows, rowbytes + 1)
    kinds, lines = lines[:, 0], lines[:, 1:]
    if kinds.max() > 4:
        raise ValueError("bad filter type")
    out = np.empty((rows, rowbytes), dtype=np.uint8)
    above = np.zeros(rowbytes, dtype=np.uint8)
    y = 0
    while y < rows:
        if kinds[y] > 2:
            band = slice(y, min(rows, y + _BAND))
            deltas = lines[band].reshape(-1, rowbytes // bpp, bpp)
            out[band] = _unfilter_band(deltas, kinds[band], above.reshape(-1, bpp)).reshape(-1, rowbytes)
            y = band.stop
        else:
            if kinds[y] == 0:
                out[y] = lines[y]
            elif kinds[y] == 1:
                out[y] = np.cumsum(lines[y].reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
            else:
                out[y] = lines[y] + above
            y += 1
        above = out[y - 1]
    return out, end


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to an integer ``(h, w, channels)`` sample array."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)[:, : width * channels * depth]
    bits = bits.reshape(h, width * channels, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    vals = (bits * weights).sum(axis=2).astype(np.uint8)
    return vals.reshape(h, width, channels)


@dataclass(frozen=True)
class _Image:
    """A checked PNG: its layout and inflated, still filtered scanlines."""

    width: int
    height: int
    depth: int
    color: int
    passes: tuple  # (row start, column start, row step, column step, height, width) of each pass
    palette: np.ndarray | None
    raw: memoryview

    def row_bytes(self, width: int) -> int:
        return (width * _CHANNELS[self.color] * self.depth + 7) // 8


def _open(data) -> _Image | None:
    """Check everything that can make decoding fail, but for palette indices; ``None`` if it would."""
    data = b"" if data is None else bytes(data)
    if data[:8] != SIGNATURE:
        return None
    parts: dict[bytes, list[bytes]] = {}
    for kind, body in _chunks(data):
        parts.setdefault(kind, []).append(body)
    header = parts.get(b"IHDR", [b""])[-1]
    if b"IEND" not in parts or b"IDAT" not in parts or len(header) != 13:
        return None
    width, height, depth, color, packing, filters, interlaced = struct.unpack(">IIBBBBB", header)
    if width == 0 or height == 0 or packing != 0 or filters != 0 or interlaced > 1 or depth not in _DEPTHS.get(color, ()):
        return None
    palette = parts.get(b"PLTE", [None])[-1]
    if color == 3 and (palette is None or len(palette) % 3):
        return None
    try:
        inflater = zlib.decompressobj()
        raw = memoryview(inflater.decompress(b"".join(parts[b"IDAT"])))
    except zlib.error:
        return None
    passes = tuple((y, x, dy, dx, -(-(height - y) // dy), -(-(width - x) // dx))
                   for y, x, dy, dx in (_ADAM7 if interlaced else ((0, 0, 1, 1),)) if height > y and width > x)
    image = _Image(width, height, depth, color, passes,
                   np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3) if color == 3 else None, raw)
    offset = 0
    for *_, rows, columns in passes:
        line = image.row_bytes(columns) + 1
        if offset + rows * line > len(raw) or max(raw[offset:offset + rows * line:line]) > 4:
            return None
        offset += rows * line
    return image if inflater.eof else None


def decode_png(data) -> np.ndarray | None:
    """Decode PNG bytes to ``uint8`` RGB ``(h, w, 3)``, or ``None`` if they do not decode."""
    image = _open(data)
    if image is None:
        return None
    channels = _CHANNELS[image.color]
    samples = np.empty((image.height, image.width, channels), dtype=np.uint8)
    offset = 0
    for y, x, dy, dx, rows, columns in image.passes:
        lines, offset = _unfilter(image.raw, offset, rows, image.row_bytes(columns), max(1, channels * image.depth // 8))
        samples[y::dy, x::dx] = _samples(lines, columns, channels, image.depth)
    if image.color == 3:
        return image.palette[samples[..., 0]] if int(samples.max()) < len(image.palette) else None
    if image.depth < 8:
        samples = (samples.astype(np.uint16) * 255 // ((1 << image.depth) - 1)).astype(np.uint8)
    if image.color in (0, 4):
        return np.repeat(samples[..., :1], 3, axis=2)
    return np.ascontiguousarray(samples[..., :3])


def png_size(data) -> tuple[int, int] | None:
    """``(height, width)`` of PNG bytes that :func:`decode_png` decodes, else ``None``; pixels are computed
    only where palette indices must be checked."""
    image = _open(data)
    if image is None or (image.color == 3 and decode_png(data) is None):
        return None
    return image.height, image.width


def encode_png(rgb: np.ndarray, level: int = 1) -> bytes:
    """Encode a ``uint8`` RGB ``(h, w, 3)`` array as PNG (8-bit, filter type 2: differences to the row above)."""
    rgb = np.ascontiguousarray(rgb, dtype=np.uint8)
    h, w, c = rgb.shape
    if c != 3:
        raise ValueError("encode_png expects three channels")
    flat = rgb.reshape(h, w * 3)
    rows = np.empty((h, 1 + w * 3), dtype=np.uint8)
    rows[:, 0] = 2
    rows[:1, 1:] = flat[:1]
    np.subtract(flat[1:], flat[:-1], out=rows[1:, 1:])

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(rows, level)) + chunk(b"IEND", b"")
