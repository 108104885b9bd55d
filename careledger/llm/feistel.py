"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network. Each round adds a keyed hash of the digits at even positions to those at
odd positions, or vice versa, modulo each position's radix. Rounds are invertible for any hash function, so
distinct inputs never collide. This is not a certified cipher such as FF1.
"""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.llm.columns import lazy_case_when, let, extract_matches

PASSES = 10

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutations keyed by ``secret``. Set ``backwards`` to apply the inverse.

    Query plans expose a key derived from the secret, so treat event logs as equally sensitive.
    """

    secret: str = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if not self.secret:
            raise ValueError("Pseudonyms need a secret")

    def of_digits(self, digits: Column, radices: Column, domain: str) -> Column:
        """Map a digit array to another with the same ``radices``. Each ``domain`` uses a separate permutation."""
        key = hashlib.sha256(f"{domain}:{self.secret}".encode()).hexdigest()
        sign = -1 if self.backwards else 1

        def apply_round(state: Column, round_idx: Column) -> Column:
            def shift_digits(digest: Column) -> Column:
                def shift_digit(digit: Column, pos: Column) -> Column:
                    shifted = F.pmod(
                        digit + sign * F.pmod(F.xxhash64(digest, pos), radices[pos]),
                        radices[pos],
                    )
                    return F.when(pos % 2 == round_idx % 2, shifted).otherwise(digit)

                return F.transform(state, shift_digit)

            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_idx % 2).cast(
                "array<string>"
            )
            return let(
                F.sha2(
                    F.concat_ws(",", F.lit(key), round_idx, F.size(state), fixed_half),
                    256,
                ),
                shift_digits,
            )

        return F.aggregate(
            F.lit(list(range(PASSES))[::sign]), digits.cast("array<long>"), apply_round
        )

    def of_characters(self, value: Column, domain: str) -> Column:
        """Apply a format-preserving permutation: ASCII digits map to digits and letters to letters of the same case."""

        def get_alphabet(char: Column) -> Column:
            cases = [
                (char.between(alphabet[0], alphabet[-1]), F.lit(alphabet))
                for alphabet in _ALPHABETS
            ]
            return lazy_case_when(cases, "string").otherwise(char)

        def permute_chars(chars: Column) -> Column:
            digits = F.transform(
                chars, lambda char: F.position(char, get_alphabet(char)) - 1
            )
            radices = F.transform(chars, lambda char: F.length(get_alphabet(char)))
            permuted = let(
                radices, lambda bound: self.of_digits(digits, bound, domain)
            ).cast("array<int>")
            return F.zip_with(
                chars,
                permuted,
                lambda char, digit: F.substring(get_alphabet(char), digit + 1, 1),
            )

        return F.array_join(let(extract_matches(value, "."), permute_chars), "")
