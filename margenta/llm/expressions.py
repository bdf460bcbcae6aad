"""Helpers for operators implemented purely as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    inline,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appending to an array copies it, so running sums are built in blocks of this many elements.
_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def range_array(stop: Column, step: int = 1) -> Column:
    """Build an array like ``range(0, stop, step)``: empty, not descending, if ``stop <= 0``."""
    numbers = sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, numbers).otherwise(array().cast("array<int>"))


def _running_sums_from(initial: Column, numbers: Column) -> Column:
    def append_sum(sums: Column, number: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + number)

    return aggregate(numbers, array(initial), append_sum)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array."""

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(_running_sums_from(lit(0), totals), 1, size(blocks))
        return flatten(
            zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    _running_sums_from(offset, block), 2, _BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(values: Column) -> Column:
        return transform(
            range_array(size(values), _BLOCK_SIZE),
            lambda start: F.slice(values, start + 1, _BLOCK_SIZE),
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not recompute it."""
    return inline(array(struct))
