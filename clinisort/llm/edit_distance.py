"""Bounded edit distance between two string columns, using only built-in Spark functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * MAX_EDITS + 1 cells, plus a carry bit, must fit in a long.
MAX_EDITS = 30


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``.

    The common prefix and suffix are trimmed first. Only matrix diagonals within ``max_edits`` of the main diagonal
    are evaluated, using a bit-parallel algorithm that updates a whole column of the band in a single long
    (Hyyro, 2003).
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    pair = F.array(left, right)
    trimmed = _let(
        _let(pair, lambda texts: _trim_common_affix(texts, F.left, F.right)),
        lambda texts: _trim_common_affix(texts, F.right, F.left),
    )
    code_points = F.transform(
        trimmed,
        lambda text: F.transform(F.array_remove(F.split(text, ""), ""), F.ascii),
    )
    return _let(
        code_points, lambda arrays: _sweep_band(arrays[0], arrays[1], max_edits)
    )


def pair_parities(text: Column) -> Column:
    """Hash character bigrams into 64 buckets and return a bitmask of the buckets with an odd count.

    An edit removes at most two bigrams and adds at most two, so it flips at most four bits.
    """

    def compute_parities(utf32_bytes: Column) -> Column:
        def flip_bit(acc: Column, pos: Column) -> Column:
            bit = F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(F.substring(utf32_bytes, pos, 8)).bitwiseAND(63),
            )
            return acc.bitwiseXOR(bit)

        return F.aggregate(
            F.sequence(F.lit(1), F.length(utf32_bytes) - 7, F.lit(4)),
            F.lit(0).cast("long"),
            flip_bit,
        )

    return _let(
        F.encode(F.concat(F.lit("\n"), F.make_valid_utf8(text), F.lit("\n")), "UTF-32"),
        compute_parities,
    )


def may_be_within(
    left_parities: Column, right_parities: Column, max_edits: int
) -> Column:
    """Prefilter on ``pair_parities``: return false only if the strings are more than ``max_edits`` edits apart."""
    return F.bit_count(left_parities.bitwiseXOR(right_parities)) <= 4 * max_edits


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return F.transform(F.array(value), body)[0]


def _trim_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix from both strings, finding its length by binary search."""

    def find_affix_length(max_length: Column) -> Column:
        def extend(length: Column, step: Column) -> Column:
            is_match = (step <= max_length - length) & (
                take_affix(pair[0], length + step) == take_affix(pair[1], length + step)
            )
            return F.when(is_match, length + step).otherwise(length)

        return F.aggregate(
            F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), extend
        )

    affix_length = _let(
        F.least(F.length(pair[0]), F.length(pair[1])), find_affix_length
    )
    return _let(
        affix_length,
        lambda length: F.transform(
            pair, lambda text: take_remainder(text, F.length(text) - length)
        ),
    )


def _sweep_band(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the banded edit distance between code point arrays ``pattern`` (matrix rows) and ``text`` (columns).

    Bit r represents row ``col_idx - max_edits + r``. ``vp`` and ``vn`` (state fields ``up`` and ``down``) mark vertical
    deltas of +1 and -1, ``hp`` and ``hn`` mark the horizontal equivalents, and ``d0`` marks zero diagonal deltas.
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    zero = F.lit(0).cast("long")
    length_diff = F.size(pattern) - F.size(text)

    def build_match_mask(col_idx: Column) -> Column:
        bits = [
            F.when(
                F.get(pattern, col_idx + (bit - max_edits)) == text[col_idx],
                zero + 2**bit,
            ).otherwise(zero)
            for bit in range(band_width)
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(vp.alias("up"), vn.alias("down"), distance.alias("distance"))

    def advance_column(state: Column, col_idx: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def compute_d0(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(match_mask)
                .bitwiseOR(vn)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            hn = d0.bitwiseAND(vp)
            d0_shifted = F.shiftright(d0, 1)
            final_diagonal_bit = F.getbit(d0, length_diff + max_edits)
            next_vp = hn.bitwiseOR(F.bitwise_not(d0_shifted.bitwiseOR(hp))).bitwiseAND(
                band_mask
            )
            return build_state(
                next_vp,
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - final_diagonal_bit,
            )

        next_state = _let(
            _let(build_match_mask(col_idx), compute_d0), compute_next_state
        )
        return F.when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = build_state(
        zero + (band_mask - (2**max_edits - 1)), zero, F.greatest(length_diff, F.lit(0))
    )
    distance = F.aggregate(
        F.transform(text, lambda _, col_idx: col_idx), initial_state, advance_column
    )["distance"]
    return F.when(F.abs(length_diff) <= max_edits, distance).otherwise(max_edits + 1)
