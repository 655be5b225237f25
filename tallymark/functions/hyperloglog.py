"""Column expressions for 32-bit HyperLogLog (Flajolet, Fusy, Gandouet and Meunier, 2007)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, log, log1p, when

from tallymark.functions.murmur import HASH_BITS, HASH_RANGE

# Constants from the paper: bias correction by sketch size, range thresholds and standard error.
SMALL_SKETCH_ALPHA = {16: 0.673, 32: 0.697, 64: 0.709}
ALPHA_LIMIT, ALPHA_SIZE_TERM = 0.7213, 1.079
SMALL_RANGE_PER_REGISTER = 2.5
LARGE_RANGE = HASH_RANGE / 30
STANDARD_ERROR_FACTOR = 1.04


def bucket(hash_value: Column, m: Column | int) -> Column:
    """Return the bucket or register index: the hash modulo ``m``, which must be a power of two."""
    return hash_value.bitwiseAND(m - 1)


def rank(hash_value: Column, m: Column | int = 1) -> Column:
    """Return the 1-based position of the first set bit from the left, ignoring register index bits.

    Returns 0 if no such bit is set. With ``m`` = 1, all 32 bits are used.
    """
    return when(hash_value >= m, HASH_BITS + 1 - length(F.bin(hash_value))).otherwise(0)


def raw_estimate(m: Column, inverse_power_sum: Column) -> Column:
    """Compute the bias-corrected harmonic mean estimate from the sum of 2^-r over ``m`` registers."""
    alpha_cases = (when(m == size, alpha) for size, alpha in SMALL_SKETCH_ALPHA.items())
    alpha = coalesce(*alpha_cases, ALPHA_LIMIT / (1 + ALPHA_SIZE_TERM / m))
    return alpha * m * m / inverse_power_sum


def correction_type(raw: Column, m: Column, zero_registers: Column) -> Column:
    """Return the range correction to apply to a raw estimate: ``small``, ``large`` or ``none``."""
    return (
        when((raw <= SMALL_RANGE_PER_REGISTER * m) & (zero_registers > 0), "small")
        .when(raw > LARGE_RANGE, "large")
        .otherwise("none")
    )


def corrected_estimate(raw: Column, m: Column, zero_registers: Column) -> Column:
    """Return the range-corrected estimate, or null if ``raw`` >= 2^32 (hash space saturated)."""
    correction = correction_type(raw, m, zero_registers)
    return (
        when(correction == "small", m * log(m / zero_registers))
        .when(correction == "large", -HASH_RANGE * log1p(-raw / HASH_RANGE))
        .otherwise(raw)
    )
