"""X-ray image operators: decode, normalise, resize and crop, embed, pool.

Images travel as a binary column (the ``binaryFile`` layout: ``path``,
``content``). Per-image pixel work runs in ``mapInPandas``: Spark partitions
the rows, Arrow carries the bytes to Python in batches, and NumPy does the
arithmetic. Everything about *which* images to process (joins with study
tables, stores, anti joins) stays in the DataFrame plan.

Decoding uses Pillow when it is installed and otherwise a small built-in PNG
reader (8 or 16 bits, grey, grey+alpha, RGB, RGBA or palette, not
interlaced). A file that does not decode gives ``ok = false`` and never stops
the job; a JPEG file on a worker without Pillow does, since the fault is not
the file's.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

try:
    from PIL import Image as _PILImage
except ImportError:
    _PILImage = None

EMBED_DIM = 1024
IMAGE_SIZE = 224
BATCH_SIZE = 64

_PNG_SIG = b"\x89PNG\r\n\x1a\n"
_JPEG_SIG = b"\xff\xd8\xff"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


# ---------------------------------------------------------------------------
# Per-image helpers (pure NumPy)
# ---------------------------------------------------------------------------


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG's per-scanline filters.

    None, Sub and Up are vectorised (Sub is a running sum per channel, modulo
    256); Average and Paeth depend on the pixel just reconstructed, so they
    run as a plain-integer loop over the scanline.
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    if data.size < height * (stride + 1):
        raise ValueError("image data too short")
    rows = data[: height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int64)
    for y in range(height):
        ftype, line = rows[y, 0], rows[y, 1:].astype(np.int64)
        if ftype == 0:
            cur = line
        elif ftype == 1:
            pad = (-stride) % bpp
            cells = np.concatenate([line, np.zeros(pad, dtype=np.int64)]).reshape(-1, bpp)
            cur = (np.cumsum(cells, axis=0) & 0xFF).ravel()[:stride]
        elif ftype == 2:
            cur = (line + prev) & 0xFF
        elif ftype in (3, 4):
            filt, up, rec = line.tolist(), prev.tolist(), [0] * stride
            for x in range(stride):
                left = rec[x - bpp] if x >= bpp else 0
                if ftype == 3:
                    pred = (left + up[x]) >> 1
                else:
                    up_left = up[x - bpp] if x >= bpp else 0
                    p = left + up[x] - up_left
                    pa, pb, pc = abs(p - left), abs(p - up[x]), abs(p - up_left)
                    pred = left if pa <= pb and pa <= pc else (up[x] if pb <= pc else up_left)
                rec[x] = (filt[x] + pred) & 0xFF
            cur = np.asarray(rec, dtype=np.int64)
        else:
            raise ValueError(f"bad filter type {ftype}")
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    """Decode PNG bytes to a ``(height, width, channels)`` float array in 0..255."""
    if data[:8] != _PNG_SIG:
        raise ValueError("not a PNG file")
    pos, idat, palette, header = 8, [], None, None
    ended = False
    while pos + 8 <= len(data):
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise ValueError("truncated chunk")
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended:
        raise ValueError("truncated PNG")
    width, height, depth, ctype, _, _, interlace = header
    if interlace or ctype not in _CHANNELS or depth not in (8, 16) or (ctype == 3 and depth != 8):
        raise ValueError("unsupported PNG layout")
    channels = _CHANNELS[ctype]
    bytes_per_sample = depth // 8
    bpp = channels * bytes_per_sample
    raw = zlib.decompress(b"".join(idat))
    plane = _unfilter(raw, height, width * bpp, bpp).astype(np.float64)
    if bytes_per_sample == 2:
        plane = (plane[:, 0::2] * 256 + plane[:, 1::2]) / 257.0
    pixels = plane.reshape(height, width, channels).astype(np.float64)
    if ctype == 3:
        if palette is None:
            raise ValueError("palette missing")
        pixels = palette[pixels[:, :, 0].astype(np.int64)].astype(np.float64)
    return pixels


class MissingReader(RuntimeError):
    """No library on this worker reads the format of an image; the file itself may be sound."""


def decode_image(data: bytes) -> np.ndarray:
    """Decode any supported image to ``(height, width, channels)`` floats in 0..255."""
    if _PILImage is not None:
        arr = np.asarray(_PILImage.open(io.BytesIO(data)))
        if arr.dtype == np.uint16:
            arr = arr / 257.0
        return arr.reshape(arr.shape[0], arr.shape[1], -1).astype(np.float64)
    if data[:3] == _JPEG_SIG:
        raise MissingReader("JPEG images need Pillow on every worker")
    return decode_png(data)


def to_grey_normalized(pixels: np.ndarray, max_value: float = 255.0) -> np.ndarray:
    """Mean of all channels (alpha included), mapped from 0..max to -1024..1024."""
    grey = pixels.mean(axis=2) if pixels.ndim == 3 else pixels
    return ((2.0 * grey / max_value) - 1.0) * 1024.0


def resize_shorter_side(img: np.ndarray, size: int = IMAGE_SIZE) -> np.ndarray:
    """Bilinear resize (half-pixel centres) so the shorter side is ``size``."""
    h, w = img.shape
    if h <= w:
        new_h, new_w = size, int(size * w / h)
    else:
        new_h, new_w = int(size * h / w), size

    def coords(n_out: int, n_in: int):
        x = (np.arange(n_out) + 0.5) * (n_in / n_out) - 0.5
        x = np.clip(x, 0, n_in - 1)
        lo = np.floor(x).astype(np.int64)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, x - lo

    y0, y1, fy = coords(new_h, h)
    x0, x1, fx = coords(new_w, w)
    top = img[y0][:, x0] * (1 - fx) + img[y0][:, x1] * fx
    bottom = img[y1][:, x0] * (1 - fx) + img[y1][:, x1] * fx
    return top * (1 - fy)[:, None] + bottom * fy[:, None]


def center_crop(img: np.ndarray, size: int = IMAGE_SIZE) -> np.ndarray:
    h, w = img.shape
    top = int(round((h - size) / 2.0))
    left = int(round((w - size) / 2.0))
    return img[top : top + size, left : left + size]


def _grey_square(pixels: np.ndarray, size: int) -> np.ndarray:
    return center_crop(resize_shorter_side(to_grey_normalized(pixels), size), size).astype(np.float32)


def prepare_image(data: bytes | None, size: int = IMAGE_SIZE) -> np.ndarray | None:
    """Bytes to a normalised ``size x size`` grey array, or None when decoding fails."""
    if data is None:
        return None
    try:
        return _grey_square(decode_image(bytes(data)), size)
    except MissingReader:
        raise
    except Exception:
        return None


def _whole_square(pixels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """The resized and cropped square in whole numbers, and what one of them is worth on the scale of 2048 greys.

    Between whole grey levels, bilinear values are fractions with one common
    denominator.
    """
    levels = np.rint(pixels.sum(axis=2) * 257).astype(np.int64)  # 8 and 16 bits alike
    h, w = levels.shape
    new_h, new_w = (size, int(size * w / h)) if h <= w else (int(size * h / w), size)

    def coords(n_out: int, n_in: int):
        first = int(round((n_out - size) / 2.0))
        x = np.clip((2 * np.arange(first, first + size) + 1) * n_in - n_out, 0, 2 * n_out * (n_in - 1))
        lo = x // (2 * n_out)
        return lo, np.minimum(lo + 1, n_in - 1), x - lo * 2 * n_out

    y0, y1, fy = coords(new_h, h)
    x0, x1, fx = coords(new_w, w)
    across = levels[:, x0] * (2 * new_w - fx) + levels[:, x1] * fx
    square = across[y0] * (2 * new_h - fy)[:, None] + across[y1] * fy[:, None]
    return square, 2048.0 / (4.0 * new_h * new_w * 257 * 255 * pixels.shape[2])


def _from_whole(square: np.ndarray, worth: float) -> np.ndarray:
    return (square * worth - 1024.0).astype("<f4")


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses better."""
    return np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes()


def _from_planes(data: bytes, dtype: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).reshape(-1).view(dtype)


def _sparse(values: np.ndarray) -> bytes:
    """Where values aren't zero, one bit each, and these values."""
    there = values.ravel() != 0
    return np.packbits(there).tobytes() + _planes(values.ravel()[there])


def _from_sparse(data: bytes, dtype: str, size: int) -> np.ndarray:
    bits = -(-size * size // 8)
    there = np.unpackbits(np.frombuffer(data[:bits], np.uint8), count=size * size).astype(bool)
    values = np.zeros(size * size, dtype)
    values[there] = _from_planes(data[bits:], dtype)
    return values.reshape(size, size)


def pack_square(pixels: np.ndarray, size: int = IMAGE_SIZE) -> bytes:
    """The normalised ``size x size`` square of decoded pixels, compressed without loss.

    An enlarged image is linear between its own pixels, so the second
    differences of the square are zero nearly everywhere. What they don't
    give to the last bit is kept beside them.
    """
    square = _grey_square(pixels, size).astype("<f4")
    if min(pixels.shape[:2]) >= size:
        return b"\0" + zlib.compress(_planes(square), 1)
    whole, worth = _whole_square(pixels, size)
    steps = whole
    for axis in (0, 0, 1, 1):
        steps = np.diff(steps, axis=axis, prepend=0)
    unit = max(1, int(np.gcd.reduce(steps[steps != 0])))
    worth *= unit
    rest = _sparse(square.view("<i4") - _from_whole(whole // unit, worth).view("<i4"))
    return b"\1" + struct.pack("<dI", worth, len(rest)) + zlib.compress(rest + _sparse(steps // unit))


def unpack_square(packed: bytes, size: int = IMAGE_SIZE) -> np.ndarray:
    """The ``size x size`` float32 square that ``pack_square`` compressed."""
    if packed[:1] == b"\0":
        return _from_planes(zlib.decompress(packed[1:]), "<f4").reshape(size, size)
    worth, length = struct.unpack("<dI", packed[1:13])
    data = zlib.decompress(packed[13:])
    rest, steps = _from_sparse(data[:length], "<i4", size), _from_sparse(data[length:], "<i8", size)
    for axis in (1, 1, 0, 0):
        steps = np.cumsum(steps, axis=axis)
    return (_from_whole(steps, worth).view("<i4") + rest).view("<f4")


# ---------------------------------------------------------------------------
# Models: callables from a batch (N, size, size) to (N, 1024) or (N, 1024, 7, 7)
# ---------------------------------------------------------------------------


class BlockMeanModel:
    """A deterministic stand-in image model: the mean of each 7 x 7 block of a 224 x 224 image.

    Output: 32 x 32 = 1,024 values per image. Useful for tests and for
    pipelines that need image features without a trained network.
    """

    model_id = "block-mean"

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        n = batch.shape[0]
        return batch.reshape(n, 32, 7, 32, 7).mean(axis=(2, 4)).reshape(n, EMBED_DIM)


class BlockFeatureMapModel:
    """A stand-in model that returns ``(N, 1024, 7, 7)`` feature maps.

    Channel ``c`` holds the means of the 7 x 7 grid of 32 x 32 blocks, scaled
    by ``1 + c / 1024``; pooling the maps gives one 1,024-vector per image.
    """

    model_id = "block-feature-map"

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        n = batch.shape[0]
        grid = batch.reshape(n, 7, 32, 7, 32).mean(axis=(2, 4))
        scale = (1.0 + np.arange(EMBED_DIM) / EMBED_DIM).astype(np.float32)
        return grid[:, None, :, :] * scale[None, :, None, None]


def onnx_model_factory(model_path: str, model_id: str) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Factory for an ONNX image model taking ``(N, 1, size, size)`` float input.

    ``model_id`` names the model and its version; stored vectors go by it.
    """

    def load():
        import onnxruntime as ort

        session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name

        def run(batch: np.ndarray) -> np.ndarray:
            return session.run(None, {name: batch[:, None, :, :].astype(np.float32)})[0]

        return run

    load.model_id = model_id
    return load


def model_id(factory: Callable[[], Callable]) -> str:
    """The name under which a model is kept in a worker and its vectors are stored."""
    name = getattr(factory, "model_id", None)
    if not name:
        raise ValueError("a model factory needs a model_id attribute that names the model and its version")
    return name


_MODEL_CACHE: dict[str, Callable] = {}


def _model(factory: Callable[[], Callable]) -> Callable:
    """Load each model once per Python worker."""
    key = model_id(factory)
    if key not in _MODEL_CACHE:
        _MODEL_CACHE[key] = factory()
    return _MODEL_CACHE[key]


def pool_array(out: np.ndarray) -> np.ndarray:
    """Global average pool ``(N, C, H, W)`` to ``(N, C)``; flat outputs pass through."""
    return out.reshape(out.shape[0], out.shape[1], -1).mean(axis=2) if out.ndim > 2 else out


# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def spread(df: DataFrame, key: str) -> DataFrame:
    """Image rows dealt to all cores when their table has fewer files than there are cores.

    An image table delivered as a few large files would otherwise be decoded
    by a few tasks. Larger tables stay where they are. Only file names are
    looked at; nothing runs while the plan is built.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if len(df.inputFiles()) < cores else df


def _chunks(batches: Iterator[pd.DataFrame], size: int = BATCH_SIZE) -> Iterator[pd.DataFrame]:
    """Re-cut incoming Arrow batches into chunks of at most ``size`` rows."""
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start : start + size]


def decode_grayscale(images: DataFrame, key: str = "path", content: str = "content") -> DataFrame:
    """``key, ok, height, width, pixels``: one grey channel scaled to -1024..1024, row-major."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _chunks(batches):
            ok, hs, ws, px = [], [], [], []
            for data in pdf[content]:
                try:
                    img = to_grey_normalized(decode_image(bytes(data)))
                    ok.append(True)
                    hs.append(img.shape[0])
                    ws.append(img.shape[1])
                    px.append(img.astype(np.float32).ravel())
                except MissingReader:
                    raise
                except Exception:
                    ok.append(False)
                    hs.append(None)
                    ws.append(None)
                    px.append(None)
            yield pd.DataFrame(
                {key: pdf[key].values, "ok": ok, "height": pd.array(hs, dtype="Int32"), "width": pd.array(ws, dtype="Int32"), "pixels": px}
            )

    schema = f"`{key}` {dict(images.dtypes)[key]}, ok boolean, height int, width int, pixels array<float>"
    return spread(images.select(key, content), key).mapInPandas(run, schema)


def resize_center_crop(images: DataFrame, key: str = "path", content: str = "content", size: int = IMAGE_SIZE) -> DataFrame:
    """``key, ok, height, width, pixels``: decoded, normalised, shorter side scaled to ``size``, centre square kept.

    ``pixels`` holds the ``size x size`` square without loss, but compressed:
    small images would otherwise take many times their own size. Read it with
    ``unpack_square(pixels, size)``.
    """

    def packed(data: bytes | None) -> bytes | None:
        try:
            return pack_square(decode_image(bytes(data)), size)
        except MissingReader:
            raise
        except Exception:
            return None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _chunks(batches):
            squares = [packed(d) for d in pdf[content]]
            ok = [p is not None for p in squares]
            side = pd.array([size if o else None for o in ok], dtype="Int32")
            yield pd.DataFrame({key: pdf[key].values, "ok": ok, "height": side, "width": side, "pixels": squares})

    schema = f"`{key}` {dict(images.dtypes)[key]}, ok boolean, height int, width int, pixels binary"
    return spread(images.select(key, content), key).mapInPandas(run, schema)


def embed_images(
    images: DataFrame,
    model_factory: Callable[[], Callable[[np.ndarray], np.ndarray]] = BlockMeanModel,
    key: str = "study_id",
    content: str = "content",
    batch_size: int = BATCH_SIZE,
    dim: int = EMBED_DIM,
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """``key, ok, image_embedding``: one vector per input row, in batches of ``batch_size``.

    The model is built once per worker by ``model_factory``. A missing or
    undecodable image, or a batch whose inference fails, gets a zero vector
    and ``ok = false``; the other rows are unaffected. Feature maps are
    average-pooled to ``dim`` values.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_factory)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                prepared = [prepare_image(d, size) for d in part[content]]
                vectors = [np.zeros(dim, dtype=np.float32) for _ in prepared]
                ok = [p is not None for p in prepared]
                idx = [i for i, good in enumerate(ok) if good]
                if idx:
                    try:
                        out = pool_array(np.asarray(model(np.stack([prepared[i] for i in idx]))))
                        for j, i in enumerate(idx):
                            vectors[i] = out[j].astype(np.float32)
                    except Exception:
                        ok = [False] * len(ok)
                yield pd.DataFrame({key: part[key].values, "ok": ok, "image_embedding": vectors})

    schema = f"`{key}` {dict(images.dtypes)[key]}, ok boolean, image_embedding array<float>"
    return spread(images.select(key, content), key).mapInPandas(run, schema)


def feature_maps(images: DataFrame, model_factory: Callable = BlockFeatureMapModel, key: str = "path", content: str = "content", size: int = IMAGE_SIZE) -> DataFrame:
    """``key, ok, maps``: the model's raw ``(C, H, W)`` output flattened channel-major."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_factory)
        for pdf in _chunks(batches):
            prepared = [prepare_image(d, size) for d in pdf[content]]
            ok = [p is not None for p in prepared]
            maps = [None] * len(prepared)
            idx = [i for i, good in enumerate(ok) if good]
            if idx:
                out = np.asarray(model(np.stack([prepared[i] for i in idx])))
                for j, i in enumerate(idx):
                    maps[i] = out[j].astype(np.float32).ravel()
            yield pd.DataFrame({key: pdf[key].values, "ok": ok, "maps": maps})

    schema = f"`{key}` {dict(images.dtypes)[key]}, ok boolean, maps array<float>"
    return spread(images.select(key, content), key).mapInPandas(run, schema)


def pool_features(df: DataFrame, col: str = "maps", channels: int = EMBED_DIM, out: str = "image_embedding") -> DataFrame:
    """Average each channel's spatial values: ``channels * k`` floats to ``channels``, JVM-side.

    A column already holding ``channels`` values passes through.
    """
    arr = F.col(col)
    per = (F.size(arr) / F.lit(channels)).cast("int")
    pooled = F.transform(
        F.sequence(F.lit(0), F.lit(channels - 1)),
        lambda c: (F.aggregate(F.slice(arr, c * per + 1, per), F.lit(0.0), lambda acc, x: acc + x) / per).cast("float"),
    )
    return df.withColumn(out, F.when(F.size(arr) == channels, arr).otherwise(pooled))


def zero_vector(dim: int = EMBED_DIM):
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def attach_embeddings(df: DataFrame, store: DataFrame, key: str = "study_id", col: str = "image_embedding", dim: int = EMBED_DIM, one_per_key: bool = False) -> DataFrame:
    """Left lookup of each row's vector by ``key``; a miss gives ``dim`` zeros.

    The store is reduced to one row per key first, so a repeated store row
    never repeats an output row. That sorts the vectors, so say
    ``one_per_key`` when the store has one row per key anyway.
    """
    one = store.select(key, col)
    if not one_per_key:
        one = one.dropDuplicates([key])
    # Rows are small beside vectors: they are hashed, and the vectors stream past them unsorted.
    joined = df.hint("shuffle_hash").join(one, key, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), zero_vector(dim))).select(*df.columns, col)
