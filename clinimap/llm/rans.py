"""Static range asymmetric numeral system (rANS) for token ids.

A frequency table gives each id a share of ``2**scale`` slots.  A block's ids
are dealt to parallel lanes (id ``i`` goes to lane ``i % lanes``), each with a
64-bit state; all lanes' 32-bit output words interleave in one stream.  Every
``CHECK_STEPS`` steps a checkpoint keeps the lanes' states and the place in the
stream, so that decoding can start there, and a checksum of the ids up to the
next checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
WORD = np.uint64(32)
LANES = 2048
CHECK_STEPS = 256
HEAD = struct.Struct("<QIIII")  # ids, lanes, words, checkpoints, frequency table's checksum


@dataclass
class FrequencyTable:
    """Slots of each id that occurs: ``ids`` ascending, ``slots`` summing to ``2**scale``."""

    ids: np.ndarray
    slots: np.ndarray
    scale: int

    def __post_init__(self) -> None:
        self.starts = np.concatenate([[0], np.cumsum(self.slots)[:-1]]).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.slots.astype(np.int64))
        self.slots = self.slots.astype(np.uint64)
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """Shares in proportion to counts, at least one slot each; the commonest id gets the rest."""
        every = np.bincount(ids)
        found = np.flatnonzero(every)
        counts = every[found]
        scale = max(16, int(len(found) - 1).bit_length() + 2)
        slots = 1 + counts * ((1 << scale) - len(found)) // max(1, len(ids))
        if len(found):
            slots[np.argmax(slots)] += (1 << scale) - slots.sum()
        return cls(found.astype(np.uint32), slots.astype(np.uint32), scale)

    def to_bytes(self) -> bytes:
        packed = zlib.compress(np.diff(self.ids.astype(np.int64), prepend=0).astype("<u4").tobytes()
                               + self.slots.astype("<u4").tobytes())
        return struct.pack("<III", self.scale, len(self.ids), len(packed)) + packed

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        scale, count, size = struct.unpack_from("<III", data)
        both = np.frombuffer(zlib.decompress(data[12:12 + size]), dtype="<u4")
        return cls(np.cumsum(both[:count], dtype=np.int64).astype(np.uint32), both[count:].copy(), scale)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One self-contained block; any number of ids, all of which ``table`` must have."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    symbols = np.searchsorted(table.ids, ids)
    scale = np.uint64(table.scale)
    state, words, count, checks = np.full(lanes, LOW), [], 0, []
    for step in range(steps - 1, -1, -1):
        symbol = symbols[step * lanes:(step + 1) * lanes]
        slots, live = table.slots[symbol], state[:len(symbol)]
        full = live >= slots << (np.uint64(63) - scale)
        if full.any():
            words.append(live[full].astype(np.uint32))
            count += len(words[-1])
            live = np.where(full, live >> WORD, live)
        whole = live // slots
        state[:len(symbol)] = (whole << scale) + (live - whole * slots) + table.starts[symbol]
        if step % CHECK_STEPS == 0:
            part = np.ascontiguousarray(ids[step * lanes:(step + CHECK_STEPS) * lanes], dtype="<u4")
            checks.append(struct.pack("<II", count, zlib.crc32(part)) + state.astype("<u8").tobytes())
    stream = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
    return HEAD.pack(len(ids), lanes, count, len(checks), table.checksum) + b"".join(checks[::-1]) + stream


def decode_block(data: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the block, or only those from checkpoint ``first`` to before checkpoint ``last``.

    A wrong table or a checksum that doesn't match raises an error.
    """
    total, lanes, count, checks, checksum = HEAD.unpack_from(data)
    if checksum != table.checksum:
        raise ValueError("the block belongs to another frequency table")
    size, begin = 8 + 8 * lanes, HEAD.size
    stream = np.frombuffer(data, dtype="<u4", count=count, offset=begin + checks * size)
    scale, low_bits = np.uint64(table.scale), np.uint64((1 << table.scale) - 1)
    out = []
    for check in range(first, checks if last is None else min(last, checks)):
        left, expected = struct.unpack_from("<II", data, begin + check * size)
        state = np.frombuffer(data, dtype="<u8", count=lanes, offset=begin + check * size + 8).astype(np.uint64)
        at, found = count - left, []
        start = check * CHECK_STEPS * lanes
        for done in range(start, min(total, start + CHECK_STEPS * lanes), lanes):
            live = state[:min(lanes, total - done)]
            slot = live & low_bits
            symbol = table.owner[slot]
            live = table.slots[symbol] * (live >> scale) + slot - table.starts[symbol]
            empty = np.flatnonzero(live < LOW)
            live[empty] = (live[empty] << WORD) | stream[at:at + len(empty)]
            at += len(empty)
            state[:len(live)] = live
            found.append(table.ids[symbol])
        part = np.concatenate(found).astype("<u4")
        if zlib.crc32(part) != expected:
            raise ValueError(f"checksum of checkpoint {check} doesn't match")
        out.append(part)
    return np.concatenate(out) if out else np.zeros(0, dtype="<u4")
