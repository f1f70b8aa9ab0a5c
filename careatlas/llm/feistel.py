"""A keyed, format-preserving permutation implemented with built-in Spark functions.

Uses an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies, 2010) over mixed-radix
numbers. Each digit has its own range, so any such format maps onto itself without cycle walking.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.llm.documents import let

STEPS = 10

# Inclusive lower and upper bounds of a digit.
Range = tuple[int, int]


def build_range_table(ranges: Sequence[Range]) -> Column:
    """Build an array literal of ranges in the format that ``FeistelCipher.permute`` expects."""
    structs = (
        f"named_struct('low', {low}L, 'size', {high - low + 1}L)"
        for low, high in ranges
    )
    return F.expr(f"array({', '.join(structs)})")


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by a ``secret`` and a value ``domain``. Set ``backwards`` to apply its inverse."""

    secret: str = field(repr=False)
    domain: str
    backwards: bool = False

    def permute(self, digits: Column, ranges: Column) -> Column:
        """Map an array of integers to another, keeping each element within its range.

        The even- and odd-indexed digits form the two halves. Each round shifts one half by a keyed hash of the other.
        """
        key = F.lit(hashlib.sha256(f"{self.domain}:{self.secret}".encode()).hexdigest())

        def apply_network(lower_bounds: Column, radices: Column) -> Column:
            def apply_round(state: Column, round_no: Column) -> Column:
                def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                    digest = F.sha2(
                        F.concat_ws("|", key, seed, index.cast("string")), 256
                    )
                    shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast(
                        "bigint"
                    ) * (-1 if self.backwards else 1)
                    return F.when(
                        index % 2 == round_no % 2, F.pmod(digit + shift, radices[index])
                    ).otherwise(digit)

                other_half = F.filter(state, lambda _, index: index % 2 != round_no % 2)
                seed = F.sha2(
                    F.concat(
                        key, F.struct(round_no, radices, other_half).cast("string")
                    ),
                    256,
                )
                return let(
                    seed,
                    lambda seed: F.transform(
                        state, lambda digit, index: shift_digit(digit, index, seed)
                    ),
                )

            rounds = F.sequence(F.lit(0), F.lit(STEPS - 1))
            zero_based = F.zip_with(
                digits, lower_bounds, lambda digit, low: digit - low
            )
            permuted = F.aggregate(
                F.reverse(rounds) if self.backwards else rounds, zero_based, apply_round
            )
            return F.zip_with(permuted, lower_bounds, lambda digit, low: digit + low)

        return let(
            ranges,
            lambda ranges: let(
                ranges["size"], lambda radices: apply_network(ranges["low"], radices)
            ),
        )

    def permute_below(self, value: Column, size: Column) -> Column:
        """Permute an integer within [0, ``size``), even if ``size`` doesn't factor into two digit ranges.

        The largest square-sized subrange is permuted twice, once from each end of the range, which covers all values.
        """
        radix = F.floor(F.sqrt(size))
        ranges = F.array_repeat(
            F.struct(F.lit(0).cast("bigint").alias("low"), radix.alias("size")), 2
        )

        def permute_and_reflect(acc: Column, _: Column) -> Column:
            permuted = let(
                self.permute(F.array(F.floor(acc / radix), acc % radix), ranges),
                lambda digits: digits[0] * radix + digits[1],
            )
            return size - 1 - F.when(acc < radix * radix, permuted).otherwise(acc)

        return (
            size
            - 1
            - F.aggregate(F.lit([1, 2]), value.cast("bigint"), permute_and_reflect)
        )

    def permute_within(self, values: Column, ranges: Sequence[Range]) -> Column:
        """Map an array of integers to another, keeping each element within whichever of ``ranges`` contains it."""

        def find_range(value: Column) -> Column:
            return F.get(
                F.filter(
                    build_range_table(ranges),
                    lambda r: (value - r.low).between(0, r["size"] - 1),
                ),
                0,
            )

        return self.permute(values, F.transform(values, find_range))
