"""Non-cryptographic 64-bit hashes of words and sequences, deterministic across machines."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import Ragged, overlapping, ragged_ranges

# SplitMix64 constants (all odd): the increment and the two multipliers.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, multiplier in ((30, MIX_1), (27, MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the ASCII characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def lower_case(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return texts.holding(
        texts.values | in_range(texts.values, "A", "Z").view(np.uint8) * np.uint8(32)
    )


def word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    return texts.holding(~is_space(texts.values)).runs()


def word_hashes(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Hash the words of each text, reading them in 8-byte blocks."""
    blocks = overlapping(texts.values, "<u8")
    lengths = ends - starts
    hashes = mix(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    block_indices = ragged_ranges(1, (lengths[long_words] - 1) // 8)
    offsets = block_indices.spread(starts[long_words]) + 8 * block_indices.values
    tail_blocks = (
        blocks[offsets]
        & LOW_BYTE_MASKS[
            np.minimum(block_indices.spread(ends[long_words]) - offsets, 8)
        ]
    )
    hashes[long_words] += block_indices.holding(
        mix(tail_blocks ^ mix(block_indices.values))
    ).sums()
    return Ragged(mix(hashes), np.searchsorted(starts, texts.offsets))


def sequence_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: np.uint64 = GOLDEN,
) -> np.ndarray:
    """Compute polynomial rolling hashes of slices of `hashes` with an odd `base`. Cost is independent of slice length."""
    powers = np.cumprod(np.full(len(hashes) + 1, base))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    # Scale every slice to the same power of the base, so its hash does not depend on its start offset.
    scale = powers[len(hashes) - starts] * np.uint64(
        pow(int(base), -len(hashes), 1 << 64)
    )
    return mix((prefix_sums[starts + lengths] - prefix_sums[starts]) * scale)
