"""Keyed permutations of small domains as column expressions: alternating Feistel networks (Bellare et al., 2009).

The round function is SHA-256 over the key, a tweak identifying the domain, the round number and the unchanged half.
A Feistel network is a bijection for any round function, so distinct values never map to the same pseudonym.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
# Cycle walking takes at most WALK_STRIDE ** 2 steps. If 1 in 50 values is valid, it fails with probability 1e-20.
WALK_STRIDE = 48


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving permutations for one key. Set ``backward`` to apply their inverses."""

    key: str = field(repr=False)
    backward: bool = False

    def permute_number(
        self, number: Column, high_size: Column, low_size: Column, tweak: Column
    ) -> Column:
        """Permute integers in ``[0, high_size * low_size)``, split into two halves. The product must fit a bigint."""

        def mix(half: Column, size: Column, digest: Column) -> Column:
            return F.pmod(half + self._shift(digest), size)

        halves = self._run(
            F.call_function("div", number, low_size),
            number % low_size,
            lambda high, low, round_num: mix(
                high, high_size, self._noise(tweak, round_num, low)
            ),
            lambda high, low, round_num: mix(
                low, low_size, self._noise(tweak, round_num, high)
            ),
        )
        return bind(halves, lambda result: result["high"] * low_size + result["low"])

    def permute_among(
        self,
        number: Column,
        high_size: Column,
        low_size: Column,
        tweak: Column,
        is_valid: Callable[[Column], Column],
    ) -> Column:
        """Permute within the subset of the domain that satisfies ``is_valid``. ``number`` must be in that subset.

        Uses cycle walking (Black and Rogaway, 2002): :meth:`permute_number` is repeated until the result is valid.
        """

        def make_state(value: Column, done: Column) -> Column:
            return F.struct(value.alias("at"), done.alias("arrived"))

        def step(acc: Column) -> Column:
            return bind(
                self.permute_number(acc["at"], high_size, low_size, tweak),
                lambda x: make_state(x, is_valid(x)),
            )

        def repeat(step_fn: Callable[[Column], Column]) -> Callable[[Column], Column]:
            def step_unless_done(acc: Column, _: Column) -> Column:
                return F.when(acc["arrived"], acc).otherwise(step_fn(acc))

            return lambda initial: F.aggregate(
                F.sequence(F.lit(1), F.lit(WALK_STRIDE)), initial, step_unless_done
            )

        # F.aggregate cannot exit early, but nesting two loops lets a short walk skip most iterations.
        return repeat(repeat(step))(make_state(number, F.lit(False)))["at"]

    def permute_text(self, text: Column, tweak: Column, letters: int = 26) -> Column:
        """Encrypt ``text``, preserving each character's class: digit, lowercase or uppercase. Others are unchanged.

        Only the first ``letters`` letters of the alphabet count as letters, so ``letters=6`` preserves hexadecimal.
        """

        def shift_char(character: Column, digest: Column) -> Column:
            def rotate(first: str, size: int) -> Column:
                return F.char(
                    ord(first)
                    + F.pmod(
                        F.ascii(character) - ord(first) + self._shift(digest), size
                    )
                )

            return (
                F.when(character.between("0", "9"), rotate("0", 10))
                .when(
                    character.between("a", ascii_lowercase[letters - 1]),
                    rotate("a", letters),
                )
                .when(
                    character.between("A", ascii_uppercase[letters - 1]),
                    rotate("A", letters),
                )
                .otherwise(character)
            )

        def mix(half: Column, digest: Column) -> Column:
            def shift_chars(seed: Column) -> Column:
                return F.transform(
                    split_chars(half),
                    lambda char, pos: shift_char(
                        char, F.sha2(F.concat_ws("|", seed, pos), 256)
                    ),
                )

            return F.array_join(bind(digest, shift_chars), "")

        middle = F.shiftright(F.length(text), 1)
        halves = self._run(
            F.left(text, middle),
            F.substr(text, middle + 1),
            lambda high, low, round_num: mix(high, self._noise(tweak, round_num, low)),
            lambda high, low, round_num: mix(low, self._noise(tweak, round_num, high)),
        )
        return bind(halves, lambda result: F.concat(result["high"], result["low"]))

    def _run(
        self, high: Column, low: Column, update_high: Callable, update_low: Callable
    ) -> Column:
        """Run the Feistel rounds. Even rounds update the high half from the low half; odd rounds do the reverse."""

        def pack(high: Column, low: Column) -> Column:
            return F.struct(high.alias("high"), low.alias("low"))

        def apply_round(halves: Column, round_num: Column) -> Column:
            high, low = halves["high"], halves["low"]
            even_result = pack(update_high(high, low, round_num), low)
            return F.when(round_num % 2 == 0, even_result).otherwise(
                pack(high, update_low(high, low, round_num))
            )

        first, last = (ROUNDS - 1, 0) if self.backward else (0, ROUNDS - 1)
        return F.aggregate(
            F.sequence(F.lit(first), F.lit(last)), pack(high, low), apply_round
        )

    def _noise(self, tweak: Column, round_num: Column, half: Column) -> Column:
        return F.sha2(
            F.concat_ws(
                "|",
                F.lit(hashlib.sha256(self.key.encode()).hexdigest()),
                tweak,
                round_num,
                half,
            ),
            256,
        )

    def _shift(self, digest: Column) -> Column:
        """Return the round's additive offset: the first 60 bits of ``digest``, negated for the inverse."""
        offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return -offset if self.backward else offset
