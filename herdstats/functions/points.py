"""Fixed points for integrating over normal distributions inside a task. They follow from hashes, in mirrored pairs."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
from numpy.polynomial.polynomial import polyval

from herdstats.functions.densities import (
    LOG_SQRT_2PI,
    QUANTILE_GUESS,
    TAIL_NODES,
    TAIL_POLE,
    TAIL_WEIGHTS,
)

_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def hashed(*keys: np.ndarray) -> np.ndarray:
    """The XXH64 hashes of arrays of 32-bit or 64-bit integers, equal to ``xxhash64`` of such columns."""
    first, second, third, fourth, fifth = _PRIMES
    state = np.full(1, 42, np.uint64)
    for key in keys:
        value = key.view(f"u{key.itemsize}").astype(np.uint64)
        if key.itemsize == 4:
            state = (
                _rotate_left((state + (fifth + 4)) ^ (value * first), 23) * second
                + third
            )
        else:
            state = (
                _rotate_left(
                    (state + (fifth + 8)) ^ (_rotate_left(value * second, 31) * first),
                    27,
                )
                * first
                + fourth
            )
        state = (state ^ state >> 33) * second
        state = (state ^ state >> 29) * third
        state ^= state >> 32
    return state


def _first_halves(seeds: np.ndarray, axes: Sequence[str]) -> np.ndarray:
    codes = np.array([zlib.crc32(axis.encode()) for axis in axes], np.int64)
    bits = np.empty((len(axes), seeds.size), np.uint64)
    is_short = codes < 2**31
    for chosen, kind in ((is_short, np.int32), (~is_short, np.int64)):
        if chosen.any():
            bits[chosen] = hashed(seeds.ravel(), codes[chosen, None].astype(kind)) >> 12
    return (bits.view(np.int64).reshape(-1, *seeds.shape) + 0.5) * 2.0**-52


def uniform(seeds: np.ndarray, axes: Sequence[str]) -> np.ndarray:
    """Coordinates in (0, 1) on each named axis. The last axis has the seeds' points, then their mirror images."""
    levels = _first_halves(seeds, axes)
    return np.concatenate([levels, 1 - levels], axis=-1)


def normal(seeds: np.ndarray, axes: Sequence[str]) -> np.ndarray:
    """Standard normal coordinates in the same layout, by the Box-Muller transform."""
    radii = np.sqrt(
        -2
        * np.log(
            np.abs(2 * _first_halves(seeds, [f"{axis} radius" for axis in axes]) - 1)
        )
    )
    scores = radii * np.sin(2 * math.pi * _first_halves(seeds, axes))
    return np.concatenate([scores, -scores], axis=-1)


def _tail(z: np.ndarray) -> np.ndarray:
    """``P(Z > z)`` of a standard normal for z >= 0."""
    square = z * z
    series = z * sum(
        weight / (square + node) for weight, node in zip(TAIL_WEIGHTS, TAIL_NODES)
    )
    return series * np.exp(-square / 2) + (z < TAIL_POLE) / (
        1 + np.exp(TAIL_POLE * np.minimum(z, TAIL_POLE))
    )


def truncated_normal(
    seeds: np.ndarray, axes: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Standard normal coordinates within each point's limit either side of 0, by the quantile function."""
    levels = 0.5 + (1 - 2 * _tail(limits)) * (uniform(seeds, axes) - 0.5)
    tail = np.minimum(levels, 1 - levels)
    root = np.sqrt(-2 * np.log(tail))
    guess = np.abs(
        root - polyval(root, QUANTILE_GUESS[0]) / polyval(root, QUANTILE_GUESS[1])
    )
    step = (_tail(guess) - tail) * np.exp(guess * guess / 2 + LOG_SQRT_2PI)
    return np.sign(levels - 0.5) * (
        guess + step * (1 + step * (guess / 2 + step * (1 + 2 * guess * guess) / 6))
    )
