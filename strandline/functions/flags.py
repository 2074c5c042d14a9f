"""SAM flag bits and tests on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM FLAG bits, as defined by the SAM format specification.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

ALL_BITS = [1 << i for i in range(12)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_flag(flag, bit: int) -> Column:
    """True when ``bit`` is set in ``flag``."""
    return _col(flag).bitwiseAND(F.lit(bit)) != 0


def is_primary_mapped(flag="flag") -> Column:
    """Mapped, neither secondary nor supplementary."""
    return _col(flag).bitwiseAND(F.lit(UNMAPPED | SECONDARY | SUPPLEMENTARY)) == 0
