"""Feature vector layout: maps each slot (vector index) to an attribute, level or feature cross."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.kernels.expansion import LayoutArrays
from oddsmith.operators.levels import LevelDictionary
from oddsmith.sources.descriptor import Field, category_names

# Feature names look like "age", "sex--F:M" (column, baseline, level) and "age___sex--F:M".
INDICATOR_NAME = "%s--%s:%s"
CROSS_SEPARATOR = "___"


class Block(NamedTuple):
    """The contiguous slots for the attribute at index ``left``, or for its cross with ``right``.

    Each row has at most one non-zero slot in a block, at ``left_slot * stride + right_slot``.
    """

    left: int
    right: int | None
    stride: int
    width: int
    first_slot: int


def all_attribute_pairs(num_attributes: int) -> tuple[tuple[int, int], ...]:
    """Return all index pairs, ordered so that adding an attribute only appends new pairs.

    The order is (0,1), (0,2), (1,2), (0,3) and so on.
    """
    return tuple(
        (left, right) for right in range(num_attributes) for left in range(right)
    )


def attribute_width(attribute: Field, num_levels: int) -> int:
    """Return an attribute's slot count: one if numeric, otherwise one per non-baseline level."""
    return 1 if attribute.continuous else max(num_levels - 1, 0)


def build_blocks(
    widths: Sequence[int], pairs: Iterable[tuple[int, int]]
) -> list[Block]:
    """Build contiguous blocks: one per attribute, followed by one per crossed pair."""
    blocks, first_slot = [], 0
    for left, right in [*((i, None) for i in range(len(widths))), *pairs]:
        stride = 1 if right is None else widths[right]
        blocks.append(Block(left, right, stride, widths[left] * stride, first_slot))
        first_slot += blocks[-1].width
    return blocks


@dataclass(frozen=True)
class Layout:
    """The attributes, levels and crossed pairs that define a feature vector.

    Encoding, naming and scoring all share this object, which keeps slots and names consistent.
    """

    attributes: Sequence[Field]
    dictionary: LevelDictionary
    pairs: Sequence[tuple[int, int]] = ()

    @classmethod
    def discover(cls, df: DataFrame, attributes: Sequence[Field]) -> Layout:
        """Build a layout without crosses from the levels found in ``df``."""
        return cls(attributes, LevelDictionary.discover(df, category_names(attributes)))

    def crossed(self, named_pairs: Sequence[Sequence[str]] | None = None) -> Layout:
        """Return a copy of this layout that crosses the named attribute pairs (default: all)."""
        if named_pairs is None:
            return replace(self, pairs=all_attribute_pairs(len(self.attributes)))
        idx_by_name = {attribute.name: i for i, attribute in enumerate(self.attributes)}
        for pair in named_pairs:
            if len(pair) != 2 or not set(pair) <= set(idx_by_name):
                raise ValueError(
                    f"A pair must name two of the attributes {list(idx_by_name)}: {pair}"
                )
        return replace(
            self,
            pairs=tuple(
                (idx_by_name[left], idx_by_name[right]) for left, right in named_pairs
            ),
        )

    @cached_property
    def blocks(self) -> list[Block]:
        cardinalities = self.dictionary.sizes
        widths = [
            attribute_width(field, cardinalities.get(field.name, 0))
            for field in self.attributes
        ]
        return build_blocks(widths, self.pairs)

    @property
    def plain_blocks(self) -> list[Block]:
        return self.blocks[: len(self.attributes)]

    @property
    def cross_blocks(self) -> list[Block]:
        return self.blocks[len(self.attributes) :]

    @property
    def width(self) -> int:
        return sum(block.width for block in self.blocks)

    def block_name(self, block: Block) -> str:
        attr_indices = (
            [block.left] if block.right is None else [block.left, block.right]
        )
        return CROSS_SEPARATOR.join(self.attributes[i].name for i in attr_indices)

    def factors(self, block: Block) -> tuple[int, int]:
        """Return the indices of the two factors whose product is the block's value.

        An uncrossed block's second factor is a constant 1 stored after the last attribute.
        """
        return block.left, len(self.attributes) if block.right is None else block.right

    @cached_property
    def geometry(self) -> LayoutArrays:
        """The layout arrays needed by executor tasks. Their size is independent of cardinality."""
        nonempty_blocks = [
            (*self.factors(b), b.stride, b.first_slot) for b in self.blocks if b.width
        ]
        is_continuous = np.array(
            [field.continuous for field in self.attributes], dtype=bool
        )
        return LayoutArrays(
            is_continuous,
            *np.array(nonempty_blocks, dtype=np.int64).reshape(-1, 4).T,
            self.width,
        )
