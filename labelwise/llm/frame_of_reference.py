"""Patched frame-of-reference coding of integer sequences.

A payload holds blocks of ``block`` values.  Each block stores its minimum and
the differences from it in as many bits as a chosen percentile of them needs.
Larger differences go to an exception list.  An index of block starts lets a reader
decode any range without the blocks before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
PERCENTILE = 90

_HEAD = np.dtype([("values", "<u8"), ("blocks", "<u4"), ("block", "<u4")])
_INDEX = np.dtype([("minimum", "<u4"), ("width", "u1"), ("start", "<u8"), ("first_exception", "<u4")])
_EXCEPTION = np.dtype([("position", "<u2"), ("difference", "<u4")])


def _bits(x: np.ndarray) -> np.ndarray:
    """Bits that each value needs; doubles hold 32-bit integers exactly."""
    return np.frexp(x.astype(np.float64))[1]


def pack(values: np.ndarray, block: int = BLOCK, percentile: float = PERCENTILE) -> bytes:
    """The payload for unsigned 32-bit ``values``; ``block`` is a multiple of 8 up to 65,536."""
    n = len(values)
    blocks = -(-n // block)
    rows = np.concatenate([values, np.repeat(values[-1:], blocks * block - n)]).astype(np.uint32)
    rows = rows.reshape(blocks, block)
    index = np.zeros(blocks, _INDEX)
    if n:
        index["minimum"] = rows.min(axis=1)
        rows = rows - index["minimum"][:, None]
        cut = min(block - 1, int(block * percentile / 100))
        index["width"] = _bits(np.partition(rows, cut, axis=1)[:, cut])
    width = index["width"].astype(np.int64)
    sizes = width * (block // 8)
    index["start"] = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    for bits in np.unique(width[width > 0]):
        which = np.flatnonzero(width == bits)
        planes = [np.packbits((rows[which] >> np.uint32(b)).astype(np.uint8) & 1, axis=1) for b in range(bits)]
        place = index["start"][which].astype(np.int64)[:, None] + np.arange(bits * (block // 8))
        body[place] = np.concatenate(planes, axis=1)
    where, position = np.nonzero(_bits(rows) > width[:, None])
    exceptions = np.zeros(len(where), _EXCEPTION)
    exceptions["position"], exceptions["difference"] = position, rows[where, position]
    index["first_exception"] = np.searchsorted(where, np.arange(blocks))
    head = np.array([(n, blocks, block)], _HEAD)
    return head.tobytes() + index.tobytes() + exceptions.tobytes() + body.tobytes()


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Values ``start`` to ``stop`` of a payload, decoding only the blocks that hold them."""
    head = np.frombuffer(payload, _HEAD, 1)[0]
    n, blocks, block = int(head["values"]), int(head["blocks"]), int(head["block"])
    start, stop = max(0, start), n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(payload, _INDEX, blocks, _HEAD.itemsize)
    at = _HEAD.itemsize + index.nbytes
    width = index["width"].astype(np.int64)
    body_bytes = int(index["start"][-1]) + int(width[-1]) * (block // 8)
    exceptions = np.frombuffer(payload[at:len(payload) - body_bytes], _EXCEPTION)
    body = np.frombuffer(payload, np.uint8, body_bytes, len(payload) - body_bytes)
    first, last = start // block, -(-stop // block)
    out = np.zeros((last - first, block), np.uint32)
    for bits in np.unique(width[first:last][width[first:last] > 0]):
        which = np.flatnonzero(width[first:last] == bits)
        place = index["start"][first:last][which].astype(np.int64)[:, None] + np.arange(bits * (block // 8))
        planes = body[place].reshape(len(which), bits, block // 8)
        rows = np.zeros((len(which), block), np.uint32)
        for b in range(bits):
            rows |= np.unpackbits(planes[:, b], axis=1).astype(np.uint32) << np.uint32(b)
        out[which] = rows
    bounds = np.append(index["first_exception"], len(exceptions)).astype(np.int64)
    own = exceptions[bounds[first]:bounds[last]]
    out[np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1])), own["position"]] = own["difference"]
    out += index["minimum"][first:last, None]
    return out.reshape(-1)[start - first * block:stop - first * block]
