"""A static range asymmetric numeral system over many interleaved lanes.

Token ``i`` belongs to lane ``i % lanes``. Every lane keeps a 64-bit state in
``[2**31, 2**63)`` and moves 32 bits at a time to or from one shared stream of words, so a
step codes one token of each lane with a few array operations. All blocks of an array share
one frequency table. Every ``BLOCK_STEPS`` steps the lane states are kept as a checkpoint
that starts a block: its states, words and checksum decode without the other blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
BLOCK_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class CorruptBlock(ValueError):
    """A block's checksum does not match its bytes."""


@dataclass(frozen=True)
class Block:
    tokens: int
    lanes: int
    states: bytes
    words: bytes
    checksum: int


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to a power of two, at least 1 for every counted token."""
    counts = np.asarray(counts, np.int64)
    used = int((counts > 0).sum())
    if not used:
        return np.zeros(len(counts), np.int64)
    total = 1 << max(12, int(used - 1).bit_length() + 3)
    scaled = np.where(counts > 0, np.maximum(1, (counts * (total / counts.sum())).astype(np.int64)), 0)
    order = np.argsort(-scaled, kind="stable")
    while (rest := total - int(scaled.sum())) != 0:
        if rest > 0:
            scaled[order[0]] += rest
        else:
            for token in order:  # rounding up rare tokens took too much: give it back from frequent ones
                take = min(-rest, int(scaled[token]) // 2)
                scaled[token] -= take
                rest += take
                if not rest:
                    break
    return scaled


class RangeCoder:
    """Encodes and decodes arrays of token ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = np.asarray(frequencies, np.uint64)
        total = int(self.frequency.sum())
        self.bits = np.uint64(max(total, 1).bit_length() - 1)
        if total and total != 1 << int(self.bits):
            raise ValueError("frequencies must sum to a power of two")
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        self.filler = int(np.argmax(self.frequency)) if total else 0

    def encode(self, ids: np.ndarray) -> list[Block]:
        """Blocks of ``ids`` in order. A token the table does not know is an error."""
        if not len(ids):
            return []
        if int(ids.max()) >= len(self.frequency) or not self.frequency[ids].all():
            raise ValueError("a token has no frequency in the table")
        lanes = min(LANES, -(-len(ids) // 64))
        steps = -(-len(ids) // lanes)
        grid = np.full(steps * lanes, self.filler, np.uint32)
        grid[:len(ids)] = ids
        grid = grid.reshape(steps, lanes)
        states = np.full(lanes, _LOW, np.uint64)
        blocks, words = [], []
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[grid[step]]
            full = states >= frequency << (np.uint64(63) - self.bits)
            words.append(states[full].astype("<u4"))
            states = np.where(full, states >> _WORD, states)
            whole, part = np.divmod(states, frequency)
            states = (whole << self.bits) + part + self.start[grid[step]]
            if step % BLOCK_STEPS == 0:
                kept, stream = states.astype("<u8").tobytes(), np.concatenate(words[::-1]).tobytes()
                tokens = min(len(ids), (step + BLOCK_STEPS) * lanes) - step * lanes
                blocks.append(Block(tokens, lanes, kept, stream, zlib.crc32(stream, zlib.crc32(kept))))
                words = []
        return blocks[::-1]

    def decode(self, block: Block) -> np.ndarray:
        """The token ids of one block."""
        if zlib.crc32(block.words, zlib.crc32(block.states)) != block.checksum:
            raise CorruptBlock("checksum mismatch")
        states = np.frombuffer(block.states, "<u8").astype(np.uint64)
        words = np.frombuffer(block.words, "<u4").astype(np.uint64)
        steps, at = -(-block.tokens // block.lanes), 0
        out = np.empty((steps, block.lanes), np.uint32)
        mask = np.uint64((1 << int(self.bits)) - 1)
        for step in range(steps):
            slot = states & mask
            tokens = out[step] = self.token_at[slot]
            states = self.frequency[tokens] * (states >> self.bits) + slot - self.start[tokens]
            low = np.flatnonzero(states < _LOW)
            states[low] = (states[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[:block.tokens]
