"""Image operators: decode, resize, crop, flip, normalise and size conditioning.

Sizes, offsets and flip flags are native expressions; only pixel work enters Python. A cheap
``probe`` pass (decode only) gives each row's validity and original size; the geometry that follows
is plain column arithmetic; one fused ``mapInArrow`` pass (:func:`render`) then decodes, resizes,
crops, flips and normalises, yielding Arrow batches bounded in bytes, so a task never holds more
than a few full-size tensors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, FloatType, IntegerType, StructField, StructType,
)

from pixelmill.functions.png import decode_png, encode_png, png_size
from pixelmill.functions.resample import resize, resized_size as resized_pixels
from pixelmill.functions.rng import hash48, uniform

PIXELS_TYPE = StructType([
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("channels", IntegerType()), StructField("data", BinaryType()),
])
TENSOR_TYPE = StructType([StructField("shape", ArrayType(IntegerType())), StructField("values", ArrayType(FloatType()))])

# encoded bytes to ``uint8`` RGB ``(height, width, 3)``; None or an error when they do not decode
Decoder = Callable[[bytes], "np.ndarray | None"]

# output batches are cut once they pass this many bytes: one full-size tensor, or hundreds of small ones
OUTPUT_BATCH_BYTES = 8 * 1024 * 1024

CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)


# ---- probing ----------------------------------------------------------------------------

def decoded(decode: Decoder, data) -> np.ndarray | None:
    """What ``decode`` makes of the bytes; ``None`` also when it raises what image libraries raise for bad bytes."""
    try:
        return None if data is None else decode(bytes(data))
    except (ValueError, OSError, SyntaxError):
        return None


def _probe_udf(decode: Decoder | None):
    def probe(images: pd.Series) -> pd.DataFrame:
        if decode is None:
            sizes = [png_size(b) for b in images]
        else:
            sizes = [None if img is None else img.shape[:2] for img in (decoded(decode, b) for b in images)]
        return pd.DataFrame({"ok": [s is not None for s in sizes],
                             "height": pd.array([s and s[0] for s in sizes], dtype="Int32"),
                             "width": pd.array([s and s[1] for s in sizes], dtype="Int32")})

    # marked non-deterministic so the optimiser evaluates it once and never copies it into
    # both a filter and a projection
    return F.pandas_udf(probe, "ok boolean, height int, width int").asNondeterministic()


def probe_images(df: DataFrame, col: str = "image", ok: str = "ok", size: str = "original_size",
                 decode: Decoder | None = None) -> DataFrame:
    """Add ``ok`` (the bytes decode) and ``original_size = [height, width]`` (null when not ok).

    A null image gives ``ok = null``. Without ``decode`` the images are PNG, and are checked without computing
    their pixels.
    """
    staged = df.withColumn("_pm_probe", F.when(F.col(col).isNotNull(), _probe_udf(decode)(F.col(col))))
    p = F.col("_pm_probe")
    return staged.withColumn(ok, p["ok"]).withColumn(
        size, F.when(p["ok"], F.array(p["height"].cast("bigint"), p["width"].cast("bigint")))
    ).drop("_pm_probe")


def image_reason(ok_col: str = "ok", image_col: str = "image") -> Column:
    """``null_image``, ``bad_image`` or null, from the probe result."""
    return F.when(F.col(image_col).isNull(), F.lit("null_image")).when(~F.col(ok_col), F.lit("bad_image"))


# ---- geometry (native) ------------------------------------------------------------------

def _h(size: Column) -> Column:
    return F.element_at(size, 1)


def _w(size: Column) -> Column:
    return F.element_at(size, 2)


def _idiv(a: Column, b: Column) -> Column:
    return F.floor(a.cast("double") / b.cast("double")).cast("bigint")


def resized_size(orig: Column, target: Column) -> Column:
    """Short side to ``m = min(target)``, long side ``floor(m * long / short)``; square to ``m x m``."""
    h, w = _h(orig), _w(orig)
    m = F.least(_h(target), _w(target))
    rh = F.when(h <= w, m).otherwise(_idiv(m * h, w))
    rw = F.when(h >= w, m).otherwise(_idiv(m * w, h))
    return F.array(rh.cast("bigint"), rw.cast("bigint"))


def center_offsets(resized: Column, target: Column, rounding: str = "floor") -> Column:
    """``[slack_y, slack_x]`` halved, slack ``max(0, resized - target)``; ``floor`` or ``half_even``."""
    sy = F.greatest(F.lit(0), _h(resized) - _h(target))
    sx = F.greatest(F.lit(0), _w(resized) - _w(target))
    if rounding == "floor":
        return F.array(_idiv(sy, F.lit(2)), _idiv(sx, F.lit(2)))
    if rounding == "half_even":
        return F.array(F.bround(sy / F.lit(2.0), 0).cast("bigint"), F.bround(sx / F.lit(2.0), 0).cast("bigint"))
    raise ValueError("rounding must be floor or half_even")


def random_offsets(resized: Column, target: Column, seed, epoch: int = 0, id_col: str = "sample_id") -> Column:
    """Offsets uniform over ``0 .. max(0, resized - target)`` on each axis, both ends included."""
    sy = F.greatest(F.lit(0), _h(resized) - _h(target)).cast("bigint")
    sx = F.greatest(F.lit(0), _w(resized) - _w(target)).cast("bigint")
    oy = F.pmod(hash48(seed, epoch, "crop_y", id_col), sy + F.lit(1))
    ox = F.pmod(hash48(seed, epoch, "crop_x", id_col), sx + F.lit(1))
    return F.array(oy.cast("bigint"), ox.cast("bigint"))


def flip_flag(seed, epoch: int = 0, id_col: str = "sample_id", prob: float = 0.5) -> Column:
    """True with probability ``prob``, per ``(seed, epoch, id)``."""
    return uniform(seed, epoch, "flip", id_col) < F.lit(float(prob))


def flipped_x(x: Column, resized: Column, target: Column, rule: str = "negate") -> Column:
    """The recorded x offset of a flipped crop: ``negate`` (-x), ``legacy`` (tw - x) or
    ``mirror`` (``max(0, rw - tw) - x``, the mirrored window's true offset)."""
    if rule == "negate":
        return -x
    if rule == "legacy":
        return _w(target) - x
    if rule == "mirror":
        return F.greatest(F.lit(0), _w(resized) - _w(target)) - x
    raise ValueError("rule must be negate, legacy or mirror")


def size_conditioning(orig: Column, crop: Column, target: Column) -> Column:
    """``[orig_h, orig_w, crop_y, crop_x, target_h, target_w]``."""
    return F.concat(orig.cast("array<bigint>"), crop.cast("array<bigint>"), target.cast("array<bigint>"))


# ---- pixel work (Python, fused) ---------------------------------------------------------

def _normalized(pixels: np.ndarray, mean: Sequence[float], std: Sequence[float]) -> tuple:
    levels = np.arange(256) / 255.0
    vals = np.empty((len(mean), *pixels.shape[:2]), dtype=np.float32)
    for c, (m, s) in enumerate(zip(mean, std)):
        np.take(((levels - m) / s).astype(np.float32), pixels[..., c], out=vals[c], mode="clip")
    return ("tensor", list(vals.shape), vals.reshape(-1))


def _render_one(data, spec: dict, th, tw, cy, cx, flip) -> tuple:
    img = decoded(spec["decode"], data)
    if img is None:
        return None
    h, w, _ = img.shape
    rh, rw = resized_pixels(h, w, th, tw) if spec["resize"] else (h, w)
    if spec["crop"]:
        # only the window is computed; rows and columns that the image lacks are zero
        part = resize(img, rh, rw, spec["kernel"], (cy, min(rh, cy + th), cx, min(rw, cx + tw)))
        out = np.zeros((th, tw, 3), dtype=np.uint8)
        out[: part.shape[0], : part.shape[1]] = part
    else:
        out = resize(img, rh, rw, spec["kernel"])
    if flip:
        out = out[:, ::-1]
    mode = spec["output"]
    if mode == "tensor":
        return _normalized(out, spec["mean"], spec["std"])
    out = np.ascontiguousarray(out)
    if mode == "png":
        return ("png", out.shape, encode_png(out))
    return ("pixels", out.shape, out.tobytes())


def _render_partition(batches, spec: dict, keep: Sequence[str], keep_types: dict):
    out_col = spec["out"]
    budget = spec.get("batch_bytes", OUTPUT_BATCH_BYTES)
    for rb in batches:
        cols = {name: rb.column(i) for i, name in enumerate(rb.schema.names)}
        n = rb.num_rows
        images = cols["_pm_img"].to_pylist()
        ths = cols["_pm_th"].to_pylist() if "_pm_th" in cols else [None] * n
        tws = cols["_pm_tw"].to_pylist() if "_pm_tw" in cols else [None] * n
        cys = cols["_pm_cy"].to_pylist() if "_pm_cy" in cols else [0] * n
        cxs = cols["_pm_cx"].to_pylist() if "_pm_cx" in cols else [0] * n
        flips = cols["_pm_flip"].to_pylist() if "_pm_flip" in cols else [False] * n
        start = 0
        pending = []
        size = 0
        for i in range(n):
            res = _render_one(images[i], spec, ths[i], tws[i], cys[i] or 0, cxs[i] or 0, bool(flips[i]))
            pending.append(res)
            if res is not None:
                size += res[2].nbytes if res[0] == "tensor" else len(res[2])
            if size >= budget or i == n - 1:
                yield _emit(rb.slice(start, i + 1 - start), keep, keep_types, pending, spec["output"], out_col)
                start, pending, size = i + 1, [], 0


def _emit(rb, keep, keep_types, results, mode, out_col):
    arrays = [rb.column(rb.schema.get_field_index(k)) for k in keep]
    names = list(keep)
    if mode == "tensor":
        shapes = [r[1] if r is not None else None for r in results]
        flat = [r[2] for r in results if r is not None]
        lengths = [len(r[2]) if r is not None else 0 for r in results]
        offsets = np.zeros(len(results) + 1, dtype=np.int32)
        offsets[1:] = np.cumsum(lengths)
        values = pa.array(flat[0] if len(flat) == 1 else np.concatenate([np.zeros(0, dtype=np.float32), *flat]), type=pa.float32())
        mask = pa.array([r is None for r in results])
        vals = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values, mask=mask)
        shp = pa.array(shapes, type=pa.list_(pa.int32()))
        struct = pa.StructArray.from_arrays([shp, vals], names=["shape", "values"], mask=mask)
    elif mode == "png":
        struct = pa.array([r[2] if r else None for r in results], type=pa.binary())
    else:
        hs = pa.array([r[1][0] if r else None for r in results], type=pa.int32())
        ws = pa.array([r[1][1] if r else None for r in results], type=pa.int32())
        cs = pa.array([r[1][2] if r else None for r in results], type=pa.int32())
        ds = pa.array([r[2] if r else None for r in results], type=pa.binary())
        mask = pa.array([r is None for r in results])
        struct = pa.StructArray.from_arrays([hs, ws, cs, ds], names=["height", "width", "channels", "data"], mask=mask)
    arrays.append(struct)
    names.append(out_col)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def render(df: DataFrame, image_col: str = "image", target: Column | None = None, crop: Column | None = None,
           flip: Column | None = None, output: str = "tensor", out: str = "image_out", resize_to_target: bool = True,
           mean: Sequence[float] = (0.5, 0.5, 0.5), std: Sequence[float] = (0.5, 0.5, 0.5),
           kernel: str = "lanczos", keep: Sequence[str] | None = None, then=None,
           decode: Decoder | None = None) -> DataFrame:
    """One fused pixel pass: decode, optionally resize to the target's short side, crop the
    target window at ``crop`` (zero-padded), flip, and emit a CHW float tensor normalised as
    ``(p/255 - mean)/std`` (``output="tensor"``), HWC uint8 pixels (``"pixels"``) or PNG bytes
    (``"png"``).

    ``keep`` lists the columns passed through (default: every column but the image). Columns are
    selected before the Python stage, so the scan reads only what is needed. ``then`` is a function over
    the rendered Arrow batches and the schema it gives; it runs in the same task. ``decode`` reads the stored image format; PNG without it.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != image_col]
    sel = [F.col(c) for c in keep] + [F.col(image_col).alias("_pm_img")]
    do_crop = crop is not None
    if target is not None:
        sel += [F.element_at(target, 1).cast("int").alias("_pm_th"), F.element_at(target, 2).cast("int").alias("_pm_tw")]
    if do_crop:
        sel += [F.element_at(crop, 1).cast("int").alias("_pm_cy"), F.element_at(crop, 2).cast("int").alias("_pm_cx")]
    if flip is not None:
        sel.append(flip.cast("boolean").alias("_pm_flip"))
    staged = df.select(*sel)
    keep_types = {f.name: f.dataType for f in staged.schema.fields}
    spec = {
        "decode": decode or decode_png, "kernel": kernel, "output": output, "resize": bool(resize_to_target and target is not None),
        "crop": do_crop, "mean": [float(x) for x in (mean if len(mean) == 3 else list(mean) * 3)],
        "std": [float(x) for x in (std if len(std) == 3 else list(std) * 3)], "out": out,
    }
    out_type = {"tensor": TENSOR_TYPE, "pixels": PIXELS_TYPE, "png": BinaryType()}[output]
    schema = StructType([f for f in staged.schema.fields if f.name in keep] + [StructField(out, out_type)])

    def fn(batches):
        return _render_partition(batches, spec, keep, keep_types)

    if then is None:
        return staged.mapInArrow(fn, schema)
    further, schema = then
    return staged.mapInArrow(lambda batches: further(fn(batches)), schema)


def normalize(df: DataFrame, pixels_col: str, mean: Sequence[float] = (0.5, 0.5, 0.5), std: Sequence[float] = (0.5, 0.5, 0.5)) -> DataFrame:
    """Turn a column of 8-bit pixels, as :func:`render` gives them, into CHW float tensors ``(p/255 - mean)/std``.

    A tensor takes four times the bytes of its pixels, so tables keep pixels and readers normalise.
    """
    keep = [c for c in df.columns if c != pixels_col]
    rows = df.select(*keep, pixels_col)
    keep_types = {f.name: f.dataType for f in rows.schema.fields}

    def run(batches):
        for rb in batches:
            for i in range(rb.num_rows):
                img = rb.column(len(keep))[i].as_py()
                tensor = img and _normalized(np.frombuffer(img["data"], np.uint8).reshape(img["height"], img["width"], -1), mean, std)
                yield _emit(rb.slice(i, 1), keep, keep_types, [tensor], "tensor", pixels_col)

    return rows.mapInArrow(run, StructType([*(f for f in rows.schema.fields if f.name in keep), StructField(pixels_col, TENSOR_TYPE)]))


__all__ = [
    "BooleanType", "CLIP_MEAN", "CLIP_STD", "PIXELS_TYPE", "TENSOR_TYPE", "center_offsets", "flip_flag",
    "flipped_x", "image_reason", "normalize", "probe_images", "random_offsets", "render", "resized_size", "size_conditioning",
]
