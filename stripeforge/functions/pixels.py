"""Pixel kernels on ``(height, width, channels)`` NumPy arrays, uint8 for images.

Pixel ``(x, y)`` is column ``x`` from the left and row ``y`` from the top,
counting from 0. All kernels are pure functions of one image; Spark runs
them inside Arrow-batched Python tasks (:mod:`stripeforge.operators.images`).
"""

from __future__ import annotations

import math

import numpy as np

GRAY, BGR, BGRA = 1, 3, 4


def from_bytes(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Gray, BGR or BGRA to RGB; alpha is dropped, gray repeated."""
    channels = img.shape[2]
    if channels == GRAY:
        return np.repeat(img, 3, axis=2)
    if channels == BGR:
        return img[:, :, ::-1]
    if channels == BGRA:
        return img[:, :, 2::-1]
    raise ValueError(f"unsupported channel count {channels}")


def to_landscape(img: np.ndarray) -> np.ndarray:
    """A portrait image turned a quarter counter-clockwise; others unchanged.

    ``out(x', y') = in(width - 1 - y', x')``.
    """
    if img.shape[0] > img.shape[1]:
        return np.rot90(img, 1)
    return img


def _paste(canvas: np.ndarray, img: np.ndarray, ox: int, oy: int) -> np.ndarray:
    """Copy ``img`` onto ``canvas`` at offset ``(ox, oy)``, clipped to the canvas."""
    ch, cw = canvas.shape[:2]
    h, w = img.shape[:2]
    x0, y0 = max(0, ox), max(0, oy)
    x1, y1 = min(cw, ox + w), min(ch, oy + h)
    if x1 > x0 and y1 > y0:
        canvas[y0:y1, x0:x1] = img[y0 - oy:y1 - oy, x0 - ox:x1 - ox]
    return canvas


def pad_small(img: np.ndarray, stripe_h: int) -> np.ndarray:
    """An image shorter than ``stripe_h`` centred on a black square canvas of that size."""
    h, w = img.shape[:2]
    if h >= stripe_h:
        return img
    canvas = np.zeros((stripe_h, stripe_h, img.shape[2]), dtype=img.dtype)
    return _paste(canvas, img, (stripe_h - w) // 2, (stripe_h - h) // 2)


def shrink_large(img: np.ndarray, stripe_h: int) -> np.ndarray:
    """An image taller than ``stripe_h`` shrunk to that height by nearest neighbour.

    New width ``floor(w / (h / H))``; ``out(x, y) = in(floor((x + 0.5) * w / w'),
    floor((y + 0.5) * h / H))``, all in doubles in that order.
    """
    h, w = img.shape[:2]
    if h <= stripe_h:
        return img
    new_w = int(math.floor(w / (h / stripe_h)))
    xs = np.floor((np.arange(new_w) + 0.5) * w / new_w).astype(np.int64)
    ys = np.floor((np.arange(stripe_h) + 0.5) * h / stripe_h).astype(np.int64)
    return img[ys[:, None], xs[None, :]]


def prepare(img: np.ndarray, stripe_h: int) -> np.ndarray:
    """Landscape, then padded when shorter than the stripe or shrunk when taller."""
    img = to_landscape(img)
    if img.shape[0] < stripe_h:
        return pad_small(img, stripe_h)
    return shrink_large(img, stripe_h)


def _rotated_sample(img: np.ndarray, angle: float, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Pixels at output coordinates ``xs`` x ``ys`` of ``img`` rotated by ``angle``.

    The source of output pixel ``(x, y)`` is found by turning its centre
    about the image centre; coordinates are rounded to 9 decimals and then
    floored. Sources outside the image are black.
    """
    h, w = img.shape[:2]
    a = math.radians(angle)
    cos_a, sin_a = math.cos(a), math.sin(a)
    dx = (xs + 0.5 - w / 2.0)[None, :]
    dy = (ys + 0.5 - h / 2.0)[:, None]
    sx = np.floor(np.round(w / 2.0 + dx * cos_a - dy * sin_a, 9)).astype(np.int64)
    sy = np.floor(np.round(h / 2.0 + dx * sin_a + dy * cos_a, 9)).astype(np.int64)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.zeros((len(ys), len(xs), img.shape[2]), dtype=img.dtype)
    out[inside] = img[sy[inside], sx[inside]]
    return out


def rotate(img: np.ndarray, angle: float) -> np.ndarray:
    """Counter-clockwise rotation about the centre on the same canvas, black fill."""
    if angle == 0:
        return img
    h, w = img.shape[:2]
    return _rotated_sample(img, angle, np.arange(w, dtype=np.float64), np.arange(h, dtype=np.float64))


def crop_box(width: int, height: int, stripe_w: int, stripe_h: int) -> tuple[int, int, int, int]:
    return ((width - stripe_w) // 2, (height - stripe_h) // 2,
            (width + stripe_w) // 2, (height + stripe_h) // 2)


def center_crop(img: np.ndarray, stripe_w: int, stripe_h: int) -> np.ndarray:
    """The central ``stripe_w`` x ``stripe_h`` box; black where it leaves the image."""
    h, w = img.shape[:2]
    left, top, right, bottom = crop_box(w, h, stripe_w, stripe_h)
    canvas = np.zeros((bottom - top, right - left, img.shape[2]), dtype=img.dtype)
    return _paste(canvas, img, -left, -top)


def rotate_crop(img: np.ndarray, angle: float, stripe_w: int, stripe_h: int) -> np.ndarray:
    """``center_crop(rotate(img, angle))``, sampling only the crop window."""
    if angle == 0:
        return center_crop(img, stripe_w, stripe_h)
    h, w = img.shape[:2]
    left, top, right, bottom = crop_box(w, h, stripe_w, stripe_h)
    xs = np.arange(left, right, dtype=np.float64)
    ys = np.arange(top, bottom, dtype=np.float64)
    out = _rotated_sample(img, angle, xs, ys)
    outside_x = (xs < 0) | (xs >= w)
    outside_y = (ys < 0) | (ys >= h)
    out[:, outside_x] = 0
    out[outside_y, :] = 0
    return out


class SamplingIndex:
    """Where each pixel of a stripe comes from, for images of one size and angle.

    Cutting a stripe moves pixels and never mixes them, so the numbered pixels of an image, cut once, tell how to cut
    all images of that size. Indices are kept, the latest used ones up to ``most_bytes``.
    """

    def __init__(self, stripe_w: int, stripe_h: int, most_bytes: int = 64 << 20):
        self.stripe, self.most_bytes, self.held, self.known = (stripe_w, stripe_h), most_bytes, 0, {}

    def of(self, height: int, width: int, angle: float) -> np.ndarray:
        """For each pixel of the stripe, its pixel in the image counted from 1 row by row; 0 for canvas."""
        key = height, width, angle
        index = self.known.pop(key, None)
        if index is None:
            numbered = np.arange(1, height * width + 1, dtype=np.int32 if height * width < 2**31 - 1 else np.int64)
            index = rotate_crop(prepare(numbered.reshape(height, width, 1), self.stripe[1]), angle, *self.stripe)[:, :, 0]
            self.held += index.nbytes
            while self.known and self.held > self.most_bytes:
                self.held -= self.known.pop(next(iter(self.known))).nbytes
        self.known[key] = index
        return index

    def cut(self, img: np.ndarray, angle: float) -> np.ndarray:
        """The RGB stripe of a decoded image: ``rotate_crop(prepare(to_rgb(img)))``."""
        index = self.of(*img.shape[:2], angle)
        stripe = img.reshape(-1, img.shape[2])[np.maximum(index, 1) - 1]
        stripe[index == 0] = 0
        return to_rgb(stripe)


def mirror_lr(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1]


def mirror_tb(img: np.ndarray) -> np.ndarray:
    return img[::-1, :]


# The flip variants: f1 mirrors left-right, f2 both ways, f3 top-bottom.
FLIPS = {
    "f0": lambda img: img,
    "f1": mirror_lr,
    "f2": lambda img: img[::-1, ::-1],
    "f3": mirror_tb,
}


def flip(img: np.ndarray, name: str) -> np.ndarray:
    return FLIPS[name](img)
