"""CRC-32 of many spans of a byte array at once."""

from __future__ import annotations

import zlib

import numpy as np

#: Bytes that are taken together; longer spans are folded from blocks of this size.
BLOCK = 64


def _table() -> np.ndarray:
    """For each number of bytes that follow, what each byte value adds to the register."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = first >> np.uint32(1) ^ np.where(first & 1, np.uint32(0xEDB88320), np.uint32(0))
    table = [first]
    for _ in range(BLOCK - 1):
        table.append(first[table[-1] & 255] ^ table[-1] >> np.uint32(8))
    return np.array(table)


TABLE = _table()
FLAT = TABLE.ravel()
FULL = np.uint32(0xFFFFFFFF)
#: What the register's first value has become after so many bytes.
LEAD = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32) ^ FULL


def _pass_block(register: np.ndarray) -> np.ndarray:
    """Registers after a block of zeros: their four bytes add what bytes at its beginning would."""
    parts = [TABLE[BLOCK - 1 - k][register >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each of the spans, which hold a byte or more and may overlap.

    A CRC is the exclusive or of what each byte adds, which depends on its value
    and its distance from the end, and of a constant for the length.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    until = np.cumsum(sizes)
    # distance of each byte from its span's end, and the byte's place in data
    distance = np.repeat(until, sizes) - np.arange(1, until[-1] + 1)
    byte = data[np.repeat(ends, sizes) - 1 - distance]
    blocks = -(-sizes // BLOCK)
    cuts = until - sizes
    if (blocks > 1).any():
        inner = np.flatnonzero(distance % BLOCK == BLOCK - 1)
        cuts = np.union1d(cuts, inner)
        distance %= BLOCK
    parts = np.bitwise_xor.reduceat(FLAT[distance * 256 + byte], cuts)
    block = np.cumsum(blocks) - blocks
    register = parts[block] ^ LEAD[sizes - (blocks - 1) * BLOCK]
    left = np.flatnonzero(blocks > 1)
    turn = 1
    while len(left):
        register[left] = _pass_block(register[left]) ^ parts[block[left] + turn]
        turn += 1
        left = left[blocks[left] > turn]
    return register ^ FULL
