"""Positions of regular expression matches and pieces of long texts, with Spark SQL expressions only.

A substring is found by reading a text from its start, and an array is copied to
grow it or to take a slice, so all of this is done here in blocks: the time grows with
the text, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sizes of the first and the final blocks into which long arrays and texts are cut.
FIRST_VALUES, VALUES, FIRST_CHARS, CHARS = 1 << 14, 256, 1 << 18, 2048


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(whole: Column, size: Callable[[Column], Column], take: Callable[..., Column], first: int, block: int) -> Column:
    """whole in blocks of a length, cut from larger first ones; a single block where it is empty."""

    def cut(part: Column, length: int) -> Column:
        last = F.greatest(size(part) - 1, F.lit(0)).bitwiseAND(F.lit(-length))
        return F.transform(F.sequence(F.lit(0), last, F.lit(length)), lambda at: take(part, at + 1, F.lit(length)))

    return F.flatten(F.transform(cut(whole, first), lambda part: cut(part, block)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of some whole numbers from 0, all before it combined; 0 for the first. combine adds or takes the greater."""

    def following(so_far: Column, value: Column) -> Column:
        return F.concat(so_far, F.array(combine(F.element_at(so_far, -1), value)))

    blocks = _in_blocks(values, F.size, F.slice, FIRST_VALUES, VALUES)
    inner = F.transform(blocks, lambda block: F.aggregate(block, F.array(F.lit(0)), following))

    def joined(parts: Column) -> Column:
        before = F.aggregate(parts, F.array(F.lit(0)), lambda a, part: following(a, F.element_at(part, -1)))
        return bound(before, lambda b: F.flatten(F.transform(parts, lambda part, i: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda x: combine(b[i], x)))))

    return bound(inner, joined)


def text_blocks(text: Column) -> Column:
    """A text cut into pieces of CHARS characters, for piece."""
    return _in_blocks(text, F.length, F.substring, FIRST_CHARS, CHARS)


def piece(blocks: Column, start: Column, end: Column) -> Column:
    """Characters start to end (from 0, exclusive) of a text cut by text_blocks."""
    first, last = F.floor(start / CHARS).cast("int"), F.floor(end / CHARS).cast("int")
    near = F.when(first == last, F.get(blocks, first)).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
    return F.coalesce(F.substring(near, start - first * CHARS + 1, F.greatest(end - start, F.lit(0))), F.lit(""))


def located(text: Column, matches: Column, pattern: str) -> Column:
    """Adds its start, in code points from 0, to each match that regexp_extract_all found for pattern in text.

    The text between the matches gives the positions: a match starts after all gaps
    and matches before it.
    """

    def with_starts(gaps: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
        return bound(running(sizes, lambda a, b: a + b), lambda before: F.transform(matches, lambda m, i: F.struct(m.alias("match"), (before[i] + F.length(gaps[i])).alias("start"))))

    return bound(F.split(text, pattern, -1), with_starts)
