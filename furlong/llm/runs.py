"""Sorted runs of counted keys: compressed frames that tasks write and one heap merges."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

#: Keys in one frame of a sorted run.
FRAME = 4096
#: Keys that the merge settles at a time.
BATCH = 1 << 19

FRAMES = "part int, frame int, first long, keys binary, documents binary"
FRAME_TYPE = pa.struct([("part", pa.int32()), ("frame", pa.int32()), ("first", pa.int64()),
                        ("keys", pa.binary()), ("documents", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Compressed integers; equal bytes of neighbours lie together."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all runs that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def sorted_frames(keys: np.ndarray, part: np.ndarray, documents: np.ndarray) -> list[dict]:
    """Frames of keys that are sorted by part and then value, with the documents that hold each."""
    frames = []
    edges = np.flatnonzero(np.diff(part, prepend=-1)) if len(keys) else np.empty(0, np.int64)
    for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)]):
        for at in range(start, end, FRAME):
            piece = slice(at, min(at + FRAME, end))
            frames.append({"part": int(part[at]), "frame": len(frames), "first": int(keys[at]),
                           "keys": pack(np.diff(keys[piece], prepend=0)),
                           "documents": pack(documents[piece].astype(np.uint32))})
    return frames


def merge_frames(frames: Iterator[dict], note: Callable | None = None) -> Iterator[dict]:
    """Adds up the documents of equal keys and answers each frame with its sums.

    Frames arrive by part, then first key. The heap holds those that have keys
    left, by their next one; keys below the first one of the frame to come are
    complete. ``note`` is called with runs of complete keys and their sums."""
    heap: list[tuple[int, int, dict]] = []
    waiting, part, number = 0, None, 0

    def settle(bound: int | None) -> Iterator[dict]:
        nonlocal waiting
        pieces = []
        while heap and (bound is None or heap[0][0] < bound):
            _, n, frame = heapq.heappop(heap)
            start, keys = frame["next"], frame["keys"]
            end = len(keys) if bound is None else int(np.searchsorted(keys, bound))
            pieces.append((frame, start, end))
            frame["next"] = end
            if end < len(keys):
                heapq.heappush(heap, (int(keys[end]), n, frame))
        if not pieces:
            return
        keys, where = np.unique(np.concatenate([f["keys"][s:e] for f, s, e in pieces]), return_inverse=True)
        total = np.bincount(where, np.concatenate([f["documents"][s:e] for f, s, e in pieces])).astype(np.int64)
        if note:
            note(keys, total)
        total, at = total[where], 0
        for frame, start, end in pieces:
            frame["counts"][start:end] = total[at:at + end - start]
            at += end - start
            if end == len(frame["keys"]):
                yield {"run": frame["run"], "frame": frame["frame"], "counts": pack(frame["counts"])}
        waiting -= at

    for frame in frames:
        if frame["part"] != part:
            yield from settle(None)
            part = frame["part"]
        elif waiting > BATCH:
            yield from settle(frame["first"])
        keys = np.cumsum(unpack(frame.pop("keys"), np.int64))
        frame |= {"keys": keys, "documents": unpack(frame["documents"], np.uint32), "next": 0,
                  "counts": np.zeros(len(keys), np.int64)}
        heapq.heappush(heap, (frame["first"], number, frame))
        waiting, number = waiting + len(keys), number + 1
    yield from settle(None)
