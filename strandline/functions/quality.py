"""Base-quality decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType

# Printable quality characters from '!' (code 33) to '~' (code 126). Phred+64
# text shifted down by 31 maps each character onto the Phred+33 character of
# the same score; characters below '@' (code 64) have no Phred+33 image.
_PHRED64_FROM = "".join(chr(c) for c in range(64, 127))
_PHRED64_TO = "".join(chr(c - 31) for c in range(64, 127))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phred(qual) -> Column:
    """Decode a Phred+33 quality string into an array of integer scores."""
    return F.transform(F.split(_col(qual), ""), lambda ch: F.ascii(ch) - 33)


def _codes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all strings, one after the other, and where each string
    begins. There must be no null or empty string."""
    lengths = pc.utf8_length(strings).to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(strings.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum(lengths) - lengths


@arrow_udf(IntegerType())
def _max_codes(qual: pa.Array) -> pa.Array:
    filled = pc.fill_null(pc.greater(pc.binary_length(qual), 0), False)
    out = np.zeros(len(qual), np.int32)
    keep = filled.to_numpy(zero_copy_only=False)
    if keep.any():
        out[keep] = np.maximum.reduceat(*_codes(qual.filter(filled)))
    return pa.array(out, mask=~keep)


def max_code(qual) -> Column:
    """Largest character code in the string (null for null or empty)."""
    return _max_codes(_col(qual))


def min_code(qual) -> Column:
    """Smallest character code in the string (null for null or empty)."""
    return F.array_min(F.transform(F.split(_col(qual), ""), lambda ch: F.ascii(ch)))


def has_char_below(qual, code: int) -> Column:
    """True when some character of ``qual`` has a code below ``code``."""
    lo = chr(33)
    hi = chr(code - 1)
    return _col(qual).rlike(f"[{_escape(lo)}-{_escape(hi)}]")


def _escape(ch: str) -> str:
    return "\\" + ch if ch in "\\^]-[" else ch


def shift_phred64(qual) -> Column:
    """Phred+64 text to Phred+33 text (code - 31), character by character."""
    return F.translate(_col(qual), _PHRED64_FROM, _PHRED64_TO)


@arrow_udf(LongType())
def _score_sums(qual: pa.Array, minimum: pa.Array) -> pa.Array:
    """Per string: sum of (code - 33) over characters whose score is at least
    the batch's minimum; one vectorised pass over the batch's characters."""
    filled = pc.fill_null(pc.greater(pc.binary_length(qual), 0), False)
    out = np.zeros(len(qual), np.int64)
    keep = filled.to_numpy(zero_copy_only=False)
    if keep.any():
        codes, starts = _codes(qual.filter(filled))
        scores = codes.astype(np.int64) - 33
        scores[scores < minimum[0].as_py()] = 0
        out[keep] = np.add.reduceat(scores, starts)
    return pa.array(out)


def score_sum(qual, minimum: int) -> Column:
    """Sum of decoded Phred+33 scores that are at least ``minimum`` (null
    quality strings give null). Runs as a vectorised Arrow UDF: a lambda
    over every base would be interpreted per character."""
    q = _col(qual)
    return F.when(q.isNotNull(), _score_sums(q, F.lit(minimum)))
