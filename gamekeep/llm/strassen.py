"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

_LEAF = 16


def _product(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,kj->ij", a, b)
    m, d, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :d], a[:m, d:], a[m:, :d], a[m:, d:]
    b11, b12, b21, b22 = b[:d, :n], b[:d, n:], b[d:, :n], b[d:, n:]
    levels -= 1
    out = np.empty((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    c11[:] = c22[:] = _product(a11 + a22, b11 + b22, levels)
    part = _product(a21 + a22, b11, levels)
    c21[:] = part
    c22 -= part
    part = _product(a11, b12 - b22, levels)
    c12[:] = part
    c22 += part
    part = _product(a22, b21 - b11, levels)
    c11 += part
    c21 += part
    part = _product(a11 + a12, b22, levels)
    c11 -= part
    c12 += part
    c22 += _product(a21 - a11, b11 + b12, levels)
    c11 += _product(a12 - a22, b21 + b22, levels)
    return out


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape.

    Seven products of half-sized blocks take the place of eight until the
    smallest side has about 16 rows. Sides are padded with zeros so that they
    can be halved that often. Sums wrap around beyond 64 bits, as any int64
    sum does, so intermediate values can't spoil a result that fits.
    """
    levels = max(0, (min(*a.shape, b.shape[1]) // _LEAF).bit_length() - 1)
    a_pad, b_pad = ([(0, -side % (1 << levels)) for side in x.shape] for x in (a, b))
    return _product(np.pad(a, a_pad), np.pad(b, b_pad), levels)[: a.shape[0], : b.shape[1]]
