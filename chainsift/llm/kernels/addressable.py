"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each integer is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of those that have one, and so on. A continuation bitmap marks
values with more chunks, and a value's rank (the number of preceding set bits) is its index in the
next level. A rank directory gives the rank in constant time, allowing random access without
decoding adjacent values.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chainsift.llm.kernels.arrays import lengths_to_offsets

_WORD = np.dtype("<i8")
_WORDS_PER_BLOCK = 4

# Per-value continuation overhead: one bitmap bit plus the amortised cost of the rank directory.
_CONTINUATION_BITS = 1 + 8 / 64 + 32 / (64 * _WORDS_PER_BLOCK)


class Level(NamedTuple):
    """One serialised level, little-endian. The last level has no bitmap or rank directory.

    ``chunks`` packs as many ``width``-bit chunks as fit into each 64-bit word. ``block_ranks``
    holds 32-bit counts of the set bits in the continuation bitmap ``more`` before each four-word
    block. ``word_ranks`` holds 8-bit counts from the start of the block to each word.
    """

    width: int
    chunks: bytes
    more: bytes = b""
    block_ranks: bytes = b""
    word_ranks: bytes = b""


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size of ``values``."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_offset = {bits: (0.0, [])}
    for low in reversed(range(bits)):
        num_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_offset[low] = min(
            (
                num_values
                * (64 / (64 // (high - low)) + _CONTINUATION_BITS * (high < bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_offset.items()
        )
    return best_by_offset[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    per_word = 64 // width
    slots = np.zeros((-(-len(chunks) // per_word), per_word), np.int64)
    slots.ravel()[: len(chunks)] = chunks
    return (slots @ (1 << width * np.arange(per_word))).astype(_WORD).tobytes()


def _build_rank_bitmap(flags: np.ndarray) -> tuple[bytes, bytes, bytes]:
    bitmap = np.packbits(flags, bitorder="little").tobytes()
    bitmap += bytes(-len(bitmap) % 8)
    ranks = lengths_to_offsets(np.bitwise_count(np.frombuffer(bitmap, np.uint64)))[:-1]
    block_ranks = ranks[::_WORDS_PER_BLOCK]
    word_ranks = ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(ranks)]
    return (
        bitmap,
        block_ranks.astype("<u4").tobytes(),
        word_ranks.astype(np.uint8).tobytes(),
    )


def encode_levels(values: np.ndarray) -> list[Level]:
    """Encode unsigned integers of up to 32 bits into levels."""
    *inner_widths, last_width = find_optimal_widths(values)
    levels = []
    for width in inner_widths:
        high_bits = values >> width
        has_more = high_bits > 0
        chunks = _pack_chunks(values & ((1 << width) - 1), width)
        levels.append(Level(width, chunks, *_build_rank_bitmap(has_more)))
        values = high_bits.compress(has_more)
    return [*levels, Level(last_width, _pack_chunks(values, last_width))]


def read_levels(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, which need not be sorted."""
    level, *remaining_levels = levels
    per_word = 64 // level.width
    word = indices // per_word
    shifts = (indices - word * per_word) * level.width
    values = (np.frombuffer(level.chunks, _WORD)[word] >> shifts) & (
        (1 << level.width) - 1
    )
    if remaining_levels:
        # Shift each value's continuation bit into the sign bit, discarding the bits after it.
        word = indices >> 6
        bits = np.frombuffer(level.more, _WORD)[word] << (~indices & 63)
        continued = np.flatnonzero(bits < 0)
        word = word[continued]
        ranks = np.frombuffer(level.block_ranks, "<u4")[
            word // _WORDS_PER_BLOCK
        ].astype(np.int64)
        ranks += np.frombuffer(level.word_ranks, np.uint8)[word]
        ranks += np.bitwise_count(bits[continued].view(np.uint64)) - 1
        values[continued] |= read_levels(remaining_levels, ranks) << level.width
    return values
