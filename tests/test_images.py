import struct
import zlib

import numpy as np
import pytest

from cohortlab.operators.images import (
    BlockFeatureMapModel,
    BlockMeanModel,
    center_crop,
    decode_grayscale,
    embed_images,
    feature_maps,
    pool_features,
    resize_shorter_side,
)


def png(pixels: np.ndarray, color_type: int) -> bytes:
    """Encode a small 8-bit PNG (filter 0) for the tests."""
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_decode_normalizes_all_channels(spark):
    grey0 = png(np.zeros((3, 4)), 0)
    grey255 = png(np.full((3, 4), 255), 0)
    rgba = png(np.tile(np.array([0, 0, 0, 255]), (2, 2, 1)), 6)
    rgb = png(np.tile(np.array([255, 0, 0]), (2, 2, 1)), 2)
    broken = grey0[:40]  # a deliberately truncated file
    rows = [("a", grey0), ("b", grey255), ("c", rgba), ("d", rgb), ("e", broken), ("f", b"not an image")]
    out = {r.path: r for r in decode_grayscale(spark.createDataFrame(rows, "path string, content binary")).collect()}
    assert out["a"].ok and (out["a"].height, out["a"].width) == (3, 4) and set(out["a"].pixels) == {-1024.0}
    assert set(out["b"].pixels) == {1024.0}
    assert set(out["c"].pixels) == {-512.0}
    assert np.allclose(out["d"].pixels, (2 * 85 / 255 - 1) * 1024)
    for k in ("e", "f"):
        assert out[k].ok is False and out[k].pixels is None and out[k].height is None


def test_resize_and_crop_shapes():
    img = np.arange(448 * 672, dtype=np.float64).reshape(448, 672)
    resized = resize_shorter_side(img, 224)
    assert resized.shape == (224, 336)
    cropped = center_crop(resized, 224)
    assert cropped.shape == (224, 224)
    assert np.allclose(cropped, resized[:, 56:280])
    assert resize_shorter_side(np.ones((20, 10)), 224).shape == (448, 224)


def test_embed_failures_get_zero_vectors(spark):
    good = png(np.full((16, 16), 200), 0)
    rows = [(1, good), (2, good[:30]), (3, None)]
    df = spark.createDataFrame(rows, "study_id bigint, content binary")
    out = {r.study_id: r for r in embed_images(df, BlockMeanModel, batch_size=2).collect()}
    assert out[1].ok and len(out[1].image_embedding) == 1024 and np.allclose(out[1].image_embedding, (2 * 200 / 255 - 1) * 1024, atol=1e-3)
    for k in (2, 3):
        assert out[k].ok is False and out[k].image_embedding == [0.0] * 1024


def test_pooling_feature_maps_equals_numpy(spark):
    good = png((np.arange(24 * 30) % 251).reshape(24, 30), 0)
    df = spark.createDataFrame([("x", good)], "path string, content binary")
    maps = feature_maps(df, BlockFeatureMapModel)
    r = pool_features(maps, "maps").first()
    arr = np.asarray(maps.first().maps).reshape(1024, 49)
    assert np.allclose(r.image_embedding, arr.mean(axis=1), rtol=1e-5, atol=1e-3)


def filtered_png(pix: np.ndarray, color_type: int) -> bytes:
    """Encode an 8-bit PNG cycling through all five scanline filters."""
    h = pix.shape[0]
    bpp = 1 if pix.ndim == 2 else pix.shape[2]
    flat = pix.reshape(h, -1).astype(np.int64)
    raw, prev = b"", np.zeros(flat.shape[1], dtype=np.int64)
    for y in range(h):
        f, cur = y % 5, flat[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int64), cur[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, dtype=np.int64), prev[:-bpp]])
        p = left + prev - up_left
        paeth = np.where((abs(p - left) <= abs(p - prev)) & (abs(p - left) <= abs(p - up_left)), left, np.where(abs(p - prev) <= abs(p - up_left), prev, up_left))
        pred = [0, left, prev, (left + prev) >> 1, paeth][f]
        raw += bytes([f]) + ((cur - pred) & 0xFF).astype(np.uint8).tobytes()
        prev = cur

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    w = pix.shape[1]
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_png_reader_undoes_every_filter():
    from cohortlab.operators.images import decode_png

    rng = np.random.default_rng(1)
    for shape, color_type in [((17, 23), 0), ((9, 11, 3), 2), ((13, 7, 4), 6), ((5, 6, 2), 4)]:
        pix = rng.integers(0, 256, size=shape)
        assert np.array_equal(decode_png(filtered_png(pix, color_type)).reshape(pix.shape), pix)


def test_resize_center_crop_bytes_hold_the_square(spark):
    from cohortlab.operators.images import prepare_image, resize_center_crop, unpack_square

    data = png((np.arange(20 * 30) % 256).reshape(20, 30), 0)
    df = spark.createDataFrame([("x", data), ("y", data[:25])], "path string, content binary")
    out = {r.path: r for r in resize_center_crop(df).collect()}
    square = unpack_square(out["x"].pixels)
    assert out["x"].ok and np.array_equal(square, prepare_image(data))
    assert out["y"].ok is False and out["y"].pixels is None


def test_packed_squares_are_small_and_lose_nothing():
    from cohortlab.operators.images import _grey_square, pack_square, unpack_square

    rng = np.random.default_rng(2)
    for shape in [(12, 31, 1), (32, 17, 3), (1, 1, 4), (223, 230, 1), (224, 224, 1), (300, 500, 3)]:
        pixels = rng.integers(0, 256, size=shape).astype(float)
        for p in (pixels, pixels / 257.0 * 3, rng.random(shape) * 255):  # 8 bits, 16 bits, and between whole levels
            assert np.array_equal(unpack_square(pack_square(p)), _grey_square(p, 224))
        if max(shape) <= 32:
            assert len(pack_square(pixels)) < 224 * 224 * 4 / 10


def test_jpeg_without_a_reader_is_an_error(monkeypatch):
    from cohortlab.operators import images

    monkeypatch.setattr(images, "_PILImage", None)
    with pytest.raises(images.MissingReader):
        images.prepare_image(b"\xff\xd8\xff\xe0 made up for this test: only the first bytes count")


def test_two_models_keep_their_own_vectors(spark, scratch_dir):
    from cohortlab.operators.images import onnx_model_factory
    from cohortlab.plans.image_jobs import default_store

    one, two = onnx_model_factory("a.onnx", "first-v1"), onnx_model_factory("b.onnx", "second-v1")
    assert default_store(spark, scratch_dir, one).path != default_store(spark, scratch_dir, two).path
    with pytest.raises(ValueError, match="model_id"):
        default_store(spark, scratch_dir, lambda: None)


def test_a_loaded_model_is_found_by_its_id():
    from cohortlab.operators.images import _model

    def factory(name, value):
        load = lambda: value
        load.model_id = name
        return load

    assert [_model(factory("test-a", 1)), _model(factory("test-b", 2)), _model(factory("test-a", 3))] == [1, 2, 1]
