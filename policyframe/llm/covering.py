"""Anchor points for 64-bit fingerprints, based on Afrati et al., "Fuzzy joins using MapReduce", 2012.

Anchors are the codewords of a covering code. Every fingerprint has a home anchor within the covering radius, so
any neighbor within a Hamming distance threshold of the fingerprint is within radius + threshold of that anchor.

A single code over all 64 bits would replicate each fingerprint on the order of 100,000 times. The bits are
therefore split into blocks, each with its own code and threshold. The sum of (threshold + 1) over all blocks exceeds
the maximum distance, so any two fingerprints within that distance are within the threshold in at least one block.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1

# Shuffling and sorting one copy of a fingerprint takes about as long as this many comparisons.
_COMPARISONS_PER_COPY = 100


@dataclass(frozen=True)
class Block:
    """A range of ``width`` bits starting at bit ``shift``, in which pairs may differ by up to ``threshold`` bits.

    The block uses the longest Hamming code that fits its low bits and leaves the remaining bits unconstrained.
    """

    shift: int
    width: int
    threshold: int

    @property
    def parity_bits(self) -> int:
        """The number of parity bits. The code has one anchor per ``2 ** parity_bits`` block values."""
        return (self.width + 1).bit_length() - 1

    @property
    def reach(self) -> int:
        """The maximum Hamming distance between a fingerprint and the anchors it is replicated to."""
        return COVERING_RADIUS + self.threshold

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, given ``num_fingerprints`` random fingerprints."""
        ball_size = sum(
            math.comb(self.width, distance) for distance in range(self.reach + 1)
        )
        return (
            ball_size / 2**self.parity_bits * _COMPARISONS_PER_COPY
            + ball_size / 2**self.width * num_fingerprints
        )

    def bits(self, fingerprint: Column) -> Column:
        """Extract this block's bits from a fingerprint."""
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def flip_to_home(self, fingerprint: Column) -> Column:
        """Return the XOR mask from ``bits`` to the nearest anchor. The Hamming syndrome identifies the bit to flip."""
        return F.shiftright(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), self._syndrome(fingerprint)
            ),
            1,
        )

    def flips_to_anchors(self, fingerprint: Column) -> Column:
        """Return the XOR masks from ``bits`` to each anchor within ``reach``, i.e. those with the same syndrome."""
        masks: list[list[str]] = [[] for _ in range(2**self.parity_bits)]
        for distance in range(self.reach + 1):
            for positions in combinations(range(self.width), distance):
                masks[reduce(xor, map(self._checks, positions), 0)].append(
                    f"{sum(1 << pos for pos in positions)}L"
                )
        return F.array(*(F.expr(f"array({', '.join(row)})") for row in masks))[
            self._syndrome(fingerprint)
        ]

    def _checks(self, pos: int) -> int:
        """Return a mask of the parity checks that cover the bit at ``pos``."""
        return pos + 1 if pos + 1 < 2**self.parity_bits else 0

    def _syndrome(self, fingerprint: Column) -> Column:
        bits, syndrome = self.bits(fingerprint), F.lit(0)
        for check in range(self.parity_bits):
            parity_mask = sum(
                1 << pos for pos in range(self.width) if self._checks(pos) >> check & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(bits.bitwiseAND(parity_mask)) % 2, check
            )
        return syndrome


def split_into_blocks(max_distance: int, num_blocks: int) -> list[Block]:
    """Split the fingerprint into ``num_blocks`` blocks (at least two) that cover every pair within ``max_distance``."""
    if num_blocks < 2 or max_distance < 0:
        raise ValueError(
            f"Need two or more blocks and a distance of zero or more, not {num_blocks} and {max_distance}."
        )
    blocks, shift = [], 0
    for remaining in reversed(range(num_blocks)):
        width = (FINGERPRINT_BITS + remaining) // num_blocks
        budget = (max_distance + 1 + remaining) // num_blocks
        if budget:
            blocks.append(Block(shift, width, budget - 1))
        shift += width
    return blocks


def choose_optimal_blocks(max_distance: int, num_fingerprints: int) -> list[Block]:
    """Return the lowest-cost split. Wider blocks need more replication but yield fewer false positives per anchor."""
    splits = (
        split_into_blocks(max_distance, num_blocks)
        for num_blocks in range(2, max(2, max_distance // 2 + 1) + 1)
    )
    return min(
        splits, key=lambda blocks: sum(block.cost(num_fingerprints) for block in blocks)
    )
