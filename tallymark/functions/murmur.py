"""Seeded MurmurHash3 (x86, 32-bit) of UTF-8 text, computed inside Spark's generated code.

Spark's built-in ``hash`` uses the same block loop, but hardcodes seed 42 and mixes the last one
to three bytes in a non-standard way. Both differences can be worked around:

* A four-byte prefix moves the hash state from 42 to the requested seed.
* The key's final partial block is zero-padded. Spark then processes it as a full block, which is
  equivalent to the standard tail step followed by one extra state-mixing step.

Every step is a bijection on 32 bits, so inverting Spark's finalizer and the extra mixing step
recovers the standard state, which is then finalized with the unpadded length. This adds a fixed
number of integer operations per key, regardless of length, and needs no Python worker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    rpad,
    shiftleft,
    shiftright,
)

HASH_BITS = 32
HASH_RANGE = 2**HASH_BITS

# Standard MurmurHash3 constants for block mixing, state mixing and finalization.
BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
BLOCK_ROTATION = 15
STIR_ROTATION = 13
STIR_FACTOR = 5
STIR_OFFSET = 0xE6546B64
FINAL_SHIFTS = (16, 13, 16)
FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)

_MASK = HASH_RANGE - 1
_SPARK_SEED = 42

Seed = int | str


def parse_seed(seed: Seed) -> int:
    """Parse a seed from an integer, decimal string or ``0x`` hex string, modulo 2^32."""
    if isinstance(seed, str):
        seed = int(seed, 16 if "x" in seed.lower() else 10)
    return seed % HASH_RANGE


def check_size(m: int) -> int:
    """Validate and return the bucket count ``m``, which must be a power of two from 1 to 2^32."""
    if not 1 <= m <= HASH_RANGE or m.bit_count() != 1:
        raise ValueError(f"m must be a power of two from 1 to 2^32, not {m}")
    return m


def hex32(value: Column | str) -> Column:
    """Format an unsigned 32-bit value as ``0x`` followed by eight lowercase hex digits."""
    return concat(lit("0x"), lpad(lower(F.hex(value)), 8, "0"))


def with_hashes(df: DataFrame, key: str, seeds: Sequence[Seed]) -> DataFrame:
    """Emit each row once per distinct seed, adding ``seed`` and the key's unsigned ``hash_value``.

    Null keys hash to null.
    """
    prefixes = {seed: _seed_prefix(seed) for seed in map(parse_seed, seeds)}
    if not prefixes:
        raise ValueError("at least one seed is needed")
    structs_sql = ", ".join(
        f"({seed}L, X'{prefix.hex()}')" for seed, prefix in prefixes.items()
    )
    seeded_df = df.select(
        "*", expr(f"inline(array({structs_sql}))").alias("seed", "_prefix")
    )

    length = octet_length(key)
    padded_length = length - length % 4 + 8
    padded = rpad(concat("_prefix", col(key).cast("binary")), padded_length, lit(b"\0"))

    h = col("hash_value")
    steps = [
        F.hash(padded).cast("long").bitwiseAND(_MASK),
        *_inverse_finalizer_steps(h),
        (h.bitwiseXOR(padded_length) - STIR_OFFSET).bitwiseAND(_MASK),
        _multiply_mod32(h, _modular_inverse(STIR_FACTOR)),
        _rotate_right(h, STIR_ROTATION).bitwiseXOR(length),
        *_finalizer_steps(h),
    ]
    # Use one projection per step; nesting them would double the expression tree at each step.
    for step in steps:
        seeded_df = seeded_df.withColumn("hash_value", step)
    return seeded_df.drop("_prefix")


def _seed_prefix(seed: int) -> bytes:
    """Return the four-byte block that moves the hash state from Spark's fixed seed to ``seed``."""

    def invert_rotate_multiply(value: int, factor: int, rotation: int) -> int:
        value = value * _modular_inverse(factor) & _MASK
        return (value << HASH_BITS | value) >> rotation & _MASK

    mixed_block = (
        invert_rotate_multiply(seed - STIR_OFFSET, STIR_FACTOR, STIR_ROTATION)
        ^ _SPARK_SEED
    )
    block = invert_rotate_multiply(
        mixed_block, BLOCK_FACTORS[1], BLOCK_ROTATION
    ) * _modular_inverse(BLOCK_FACTORS[0])
    return (block & _MASK).to_bytes(4, "little")


def _finalizer_steps(h: Column) -> list[Column]:
    xorshifts = [h.bitwiseXOR(shiftright(h, shift)) for shift in FINAL_SHIFTS]
    return [*map(_multiply_mod32, xorshifts, FINAL_FACTORS), xorshifts[-1]]


def _inverse_finalizer_steps(h: Column) -> list[Column]:
    inverses = [_invert_xorshift(h, shift) for shift in reversed(FINAL_SHIFTS)]
    return [
        *map(_multiply_mod32, inverses, map(_modular_inverse, reversed(FINAL_FACTORS))),
        inverses[-1],
    ]


def _invert_xorshift(h: Column, shift: int) -> Column:
    """Return ``x`` such that ``x ^ (x >> shift)`` equals ``h``."""
    x = h
    for total_shift in range(shift, HASH_BITS, shift):
        x = x.bitwiseXOR(shiftright(h, total_shift))
    return x


def _rotate_right(h: Column, bits: int) -> Column:
    return (
        shiftright(h, bits).bitwiseOR(shiftleft(h, HASH_BITS - bits)).bitwiseAND(_MASK)
    )


def _multiply_mod32(h: Column, factor: int) -> Column:
    """Multiply modulo 2^32, using a signed factor so the product cannot overflow a long."""
    signed_factor = factor - HASH_RANGE if factor > _MASK // 2 else factor
    return (h * signed_factor).bitwiseAND(_MASK)


def _modular_inverse(factor: int) -> int:
    return pow(factor, -1, HASH_RANGE)
