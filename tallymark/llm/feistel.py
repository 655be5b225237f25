"""A keyed permutation of mixed-radix digit sequences, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies 2010). The
two halves are the digits at even and odd indices. Each round hashes the key and one half with
SHA-256 to derive the offsets added to the other half.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tallymark.llm.expressions import let

_STEPS = 10


def permute(
    digits: Column, bases: Column, key: str, tweak: str, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of ``digits``, each less than its entry in ``bases``.

    Each ``tweak`` selects an independent permutation under the same ``key``.
    """
    rounds = list(range(_STEPS))

    def apply_round(state: Column, round_idx: Column, radices: Column) -> Column:
        def shift_digit(digest: Column, digit: Column, idx: Column) -> Column:
            offset = pmod(xxhash64(digest, idx), radices[idx])
            shifted = pmod(digit - offset if inverse else digit + offset, radices[idx])
            return when(idx % 2 == round_idx % 2, shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
        message = concat_ws(
            ":",
            lit(f"{key}:{tweak}"),
            round_idx,
            size(state),
            fixed_half.cast("array<string>"),
        )
        return let(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda digit, idx: shift_digit(digest, digit, idx)
            ),
        )

    return let(
        bases,
        lambda radices: aggregate(
            lit(rounds[::-1] if inverse else rounds),
            digits.cast("array<long>"),
            lambda state, round_idx: apply_round(state, round_idx, radices),
        ),
    )
