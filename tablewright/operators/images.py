"""Image-table operators: one picture per row, pixels as a row-major H x W x C byte blob.

Per-pixel work runs in NumPy over Arrow batches (``pandas_udf`` / ``mapInPandas``);
everything around it (validation, joins, statistics, splits) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.slices import sliced_udf

# Luma weights for RGB to gray.
GRAY_WEIGHTS = (0.299, 0.587, 0.114)


def is_valid(pixels: str = "pixels") -> Column:
    """A blob is valid when it holds exactly height x width x channels bytes."""
    return F.octet_length(pixels) == F.col("height") * F.col("width") * F.col("channels")


def decode(blob: bytes, h: int, w: int, c: int) -> np.ndarray:
    return np.frombuffer(blob, dtype=np.uint8).reshape(h, w, c)


# ---------------------------------------------------------------- per-image kernels

def gray_values(img: np.ndarray) -> np.ndarray:
    """Row-major gray values in [0, 1]: luma for 3 channels, the byte for 1 channel."""
    if img.shape[2] == 3:
        r, g, b = (img[:, :, i].astype(np.float64) for i in range(3))
        return ((GRAY_WEIGHTS[0] * r + GRAY_WEIGHTS[1] * g + GRAY_WEIGHTS[2] * b) / 255.0).ravel()
    return (img[:, :, 0].astype(np.float64) / 255.0).ravel()


def standardized_chw(img: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Channel-first (b / 255 - mean[ch]) / std[ch]; a channel with std 0 gives 0."""
    x = img.astype(np.float64) / 255.0
    out = np.zeros_like(x)
    for ch in range(img.shape[2]):
        if std[ch] > 0:
            out[:, :, ch] = (x[:, :, ch] - mean[ch]) / std[ch]
    return np.transpose(out, (2, 0, 1)).ravel()


def shifted(img: np.ndarray, right: int, down: int) -> np.ndarray:
    """The image moved ``right`` columns and ``down`` rows; uncovered pixels are 0."""
    h, w = img.shape[:2]
    out = np.zeros_like(img)
    src_r = slice(max(0, -down), min(h, h - down))
    dst_r = slice(max(0, down), min(h, h + down))
    src_c = slice(max(0, -right), min(w, w - right))
    dst_c = slice(max(0, right), min(w, w + right))
    if src_r.start < src_r.stop and src_c.start < src_c.stop:
        out[dst_r, dst_c] = img[src_r, src_c]
    return out


def rotated(img: np.ndarray, quarter_turns: int) -> np.ndarray:
    """The image turned counter-clockwise by ``quarter_turns`` x 90 degrees."""
    return np.rot90(img, k=quarter_turns, axes=(0, 1))


def reflect_pad_crop(img: np.ndarray, pad: int, dx: int, dy: int) -> np.ndarray:
    """Pad by ``pad`` pixels with mirrored edges, then crop the original size at offset (dx, dy)
    in the padded image (0 <= dx, dy <= 2 pad)."""
    h, w = img.shape[:2]
    padded = np.pad(img, ((pad, pad), (pad, pad), (0, 0)), mode="reflect")
    return padded[dy:dy + h, dx:dx + w]


def rotated_by(img: np.ndarray, degrees: float) -> np.ndarray:
    """The image turned about its centre: each pixel takes the bilinear value at its turned offset,
    which is first clamped to the image. Values are not rounded."""
    h, w = img.shape[:2]
    cy, cx, a = (h - 1) / 2, (w - 1) / 2, np.deg2rad(degrees)
    dy, dx = np.mgrid[:h, :w] - np.array([cy, cx])[:, None, None]
    y = np.clip(cy + dy * np.cos(a) - dx * np.sin(a), 0, h - 1)
    x = np.clip(cx + dy * np.sin(a) + dx * np.cos(a), 0, w - 1)
    top, left = np.floor(y).astype(int), np.floor(x).astype(int)
    below, right = np.minimum(top + 1, h - 1), np.minimum(left + 1, w - 1)
    fy, fx, img = (y - top)[..., None], (x - left)[..., None], img.astype(np.float64)
    upper = img[top, left] * (1 - fx) + img[top, right] * fx
    return upper * (1 - fy) + (img[below, left] * (1 - fx) + img[below, right] * fx) * fy


def crop(img: np.ndarray, x: int, y: int, w: int, h: int) -> np.ndarray:
    """Columns x..x+w-1 and rows y..y+h-1, clipped to the image."""
    H, W = img.shape[:2]
    r0, r1 = max(0, y), min(H, y + h)
    c0, c1 = max(0, x), min(W, x + w)
    return img[r0:max(r0, r1), c0:max(c0, c1)]


def lbp_histogram(gray: np.ndarray, grid: int = 4) -> np.ndarray:
    """Local binary patterns (8 neighbours, radius 1) histogrammed over a grid x grid layout,
    each cell normalised to sum 1, concatenated."""
    g = gray.astype(np.float64)
    if g.shape[0] < 3 or g.shape[1] < 3:
        return np.zeros(grid * grid * 256)
    c = g[1:-1, 1:-1]
    offsets = [(-1, -1), (-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1)]
    code = np.zeros(c.shape, dtype=np.int64)
    for bit, (dr, dc) in enumerate(offsets):
        nb = g[1 + dr:g.shape[0] - 1 + dr, 1 + dc:g.shape[1] - 1 + dc]
        code |= (nb >= c).astype(np.int64) << bit
    hists = []
    rows = np.array_split(np.arange(code.shape[0]), grid)
    cols = np.array_split(np.arange(code.shape[1]), grid)
    for rr in rows:
        for cc in cols:
            cell = code[np.ix_(rr, cc)] if len(rr) and len(cc) else np.zeros(0, dtype=np.int64)
            h = np.bincount(cell.ravel(), minlength=256).astype(np.float64)
            hists.append(h / h.sum() if h.sum() else h)
    return np.concatenate(hists)


def conv_relu_pool(img: np.ndarray, kernels: np.ndarray, pool: int = 2) -> np.ndarray:
    """Valid 2-D convolution of the gray image with each kernel, ReLU, then max-pooling."""
    g = gray_values(img).reshape(img.shape[0], img.shape[1])
    kh, kw = kernels.shape[1:]
    oh, ow = g.shape[0] - kh + 1, g.shape[1] - kw + 1
    windows = np.lib.stride_tricks.sliding_window_view(g, (kh, kw))[:oh, :ow]
    maps = np.maximum(np.einsum("ijkl,nkl->nij", windows, kernels), 0.0)
    ph, pw = oh // pool, ow // pool
    pooled = maps[:, :ph * pool, :pw * pool].reshape(len(kernels), ph, pool, pw, pool).max(axis=(2, 4))
    return pooled.ravel()


# ---------------------------------------------------------------- Arrow wrappers

def _images(pdf: pd.DataFrame) -> Iterator[np.ndarray]:
    for blob, h, w, c in zip(pdf["pixels"], pdf["height"], pdf["width"], pdf["channels"]):
        yield decode(blob, int(h), int(w), int(c))


def gray_udf() -> Column:
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        return pd.Series([gray_values(img) for img in _images(pdf)], dtype=object)
    return sliced_udf(run, "array<double>")("pixels", "height", "width", "channels")


def standardized_udf(stats: dict[str, tuple[np.ndarray, np.ndarray]]) -> Column:
    """Channel-first standardised values with per-collection (mean, std) arrays."""
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, coll: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        out = []
        for img, name in zip(_images(pdf), coll):
            mean, std = stats.get(name, (np.zeros(img.shape[2]), np.zeros(img.shape[2])))
            out.append(standardized_chw(img, mean, std))
        return pd.Series(out, dtype=object)
    return sliced_udf(run, "array<double>")("pixels", "height", "width", "channels", "collection")


def scaled_pixels_udf() -> Column:
    """All bytes / 255 as a flat row-major array (features for dense models)."""
    def run(pixels: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(b, dtype=np.uint8).astype(np.float64) / 255.0 for b in pixels], dtype=object)
    return sliced_udf(run, "array<double>")("pixels")


def augment_udf() -> Column:
    """Bytes of copy 0 (original), 1 (left-right mirror) or 2 (shifted by s, t)."""
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, copy: pd.Series,
            s: pd.Series, t: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        out = []
        for img, k, right, down in zip(_images(pdf), copy, s, t):
            if k == 1:
                img = img[:, ::-1]
            elif k == 2:
                img = shifted(img, int(right), int(down))
            out.append(np.ascontiguousarray(img).tobytes())
        return pd.Series(out, dtype=object)
    return sliced_udf(run, "binary")("pixels", "height", "width", "channels", "copy", "s", "t")


def rotate_or_crop_udf(pad: int) -> Column:
    """Values of the image turned by ``angle`` degrees or, where that is NULL, of its window at (shift_x, shift_y)
    after mirroring ``pad`` pixels on each side."""
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, angle: pd.Series, x: pd.Series,
            y: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        return pd.Series([(reflect_pad_crop(img, pad, int(dx), int(dy)) if np.isnan(a) else rotated_by(img, a))
                          .astype(np.float64).ravel() for img, a, dx, dy in zip(_images(pdf), angle, x, y)], dtype=object)
    return sliced_udf(run, "array<double>")("pixels", "height", "width", "channels", "angle", "shift_x", "shift_y")


def crop_udf() -> Column:
    """struct(pixels, crop_width, crop_height) of a clipped box."""
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, x: pd.Series, y: pd.Series,
            bw: pd.Series, bh: pd.Series) -> pd.DataFrame:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        blobs, cw, ch = [], [], []
        for img, a, b, ww, hh in zip(_images(pdf), x, y, bw, bh):
            part = crop(img, int(a), int(b), int(ww), int(hh))
            blobs.append(np.ascontiguousarray(part).tobytes())
            cw.append(part.shape[1])
            ch.append(part.shape[0])
        return pd.DataFrame({"pixels": blobs, "crop_width": cw, "crop_height": ch})
    return F.pandas_udf(run, "struct<pixels:binary,crop_width:int,crop_height:int>")(
        "pixels", "height", "width", "channels", "x", "y", "w", "h")


def lbp_udf(grid: int = 4) -> Column:
    def run(pixels: pd.Series, w: pd.Series, h: pd.Series) -> pd.Series:
        out = []
        for blob, ww, hh in zip(pixels, w, h):
            g = np.frombuffer(blob, dtype=np.uint8).reshape(int(hh), int(ww))
            out.append(lbp_histogram(g, grid))
        return pd.Series(out, dtype=object)
    return sliced_udf(run, "array<double>")("pixels", "crop_width", "crop_height")


def conv_udf(kernels: np.ndarray, pool: int = 2) -> Column:
    def run(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"pixels": pixels, "height": h, "width": w, "channels": c})
        return pd.Series([conv_relu_pool(img, kernels, pool) for img in _images(pdf)], dtype=object)
    return sliced_udf(run, "array<double>")("pixels", "height", "width", "channels")


def channel_sums(df: DataFrame) -> DataFrame:
    """Exact per-(collection, channel) count, byte sum and squared-byte sum of valid images,
    added up per partition in NumPy and then across partitions as decimals."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple[str, int], list[int]] = {}
        for pdf in batches:
            for img, coll in zip(_images(pdf), pdf["collection"]):
                flat = img.reshape(-1, img.shape[2]).astype(np.int64)
                s, ss = flat.sum(axis=0), (flat * flat).sum(axis=0)
                for ch in range(img.shape[2]):
                    a = acc.setdefault((coll, ch), [0, 0, 0])
                    a[0] += flat.shape[0]
                    a[1] += int(s[ch])
                    a[2] += int(ss[ch])
        if acc:
            keys = list(acc)
            yield pd.DataFrame({"collection": [k[0] for k in keys], "channel": [k[1] for k in keys],
                                "n": [acc[k][0] for k in keys], "s": [acc[k][1] for k in keys],
                                "ss": [acc[k][2] for k in keys]})

    parts = df.select("collection", "pixels", "height", "width", "channels").mapInPandas(
        partial, "collection string, channel int, n long, s long, ss long")
    return parts.groupBy("collection", "channel").agg(
        F.sum(F.col("n").cast("decimal(38,0)")).alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"),
        F.sum(F.col("ss").cast("decimal(38,0)")).alias("ss"))
