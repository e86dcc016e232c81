"""Column expressions: balance checks, keyed randomness and tag cleaning.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from txnrisk import config as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype=DoubleType()) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = _col(c)
    if isinstance(dtype, DoubleType) or dtype is None:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_money(c) -> Column:
    """The value with NaN turned into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def balance_deltas(orig_old=C.ORIG_OLD, orig_new=C.ORIG_NEW, dest_old=C.DEST_OLD, dest_new=C.DEST_NEW):
    """New minus old balance for sender and recipient; null when an operand is null or NaN."""
    return {
        "balance_change_orig": clean_money(_col(orig_new) - _col(orig_old)),
        "balance_change_dest": clean_money(_col(dest_new) - _col(dest_old)),
    }


def _balance_error(types, checked, old, new, amount, sign: float, tolerance: float) -> Column:
    operands = [_col(old), _col(new), _col(amount)]
    missing = F.lit(False)
    for c in operands:
        missing = missing | is_missing(c)
    delta = _col(new) - _col(old)
    expected = _col(amount) * F.lit(sign)
    if tolerance > 0:
        differs = F.abs(delta - expected) > F.lit(tolerance)
    else:
        differs = delta != expected
    return (
        F.when(_col(types).isin(list(checked)) & (missing | differs), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def orig_balance_error(
    type_col=C.TYPE,
    checked=tuple(C.ORIG_CHECKED_TYPES),
    old=C.ORIG_OLD,
    new=C.ORIG_NEW,
    amount=C.AMOUNT,
    tolerance: float = 0.0,
) -> Column:
    """1 when a checked type's sender balance did not fall by exactly the amount.

    Missing operands count as a mismatch; unchecked or null types give 0. Type
    strings match exactly, so spelling variants are not checked.
    """
    return _balance_error(type_col, checked, old, new, amount, -1.0, tolerance)


def dest_balance_error(
    type_col=C.TYPE,
    checked=tuple(C.DEST_CHECKED_TYPES),
    old=C.DEST_OLD,
    new=C.DEST_NEW,
    amount=C.AMOUNT,
    tolerance: float = 0.0,
) -> Column:
    """1 when a checked type's recipient balance did not rise by exactly the amount."""
    return _balance_error(type_col, checked, old, new, amount, 1.0, tolerance)


def fixed_score(orig_error="orig_balance_error", dest_error="dest_balance_error", amount=C.AMOUNT) -> Column:
    """A transparent rule score used where a model-free fraud score is wanted.

    (300 * sender error + 400 * recipient error + min(floor(amount / 2000), 300)) / 1000,
    where a null, NaN or negative amount counts as 0. Scores are multiples of 0.001.
    """
    a = _col(amount)
    a = F.when(is_missing(a) | (a < 0), F.lit(0.0)).otherwise(a)
    units = F.least(F.floor(a / F.lit(2000.0)), F.lit(300)).cast("long")
    numerator = F.lit(300) * _col(orig_error).cast("long") + F.lit(400) * _col(dest_error).cast("long") + units
    return numerator.cast("double") / F.lit(1000.0)


def normalised_tag(c) -> Column:
    """A split tag trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


_TWO_POW_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A reproducible uniform draw in [0, 1) keyed by ``(seed, purpose, keys)``.

    The value depends only on its key, never on partitioning or row order, so a
    job re-run after an executor loss draws the same numbers.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(purpose)), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
