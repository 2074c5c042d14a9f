"""Column expressions over SAM-style records.

All functions return native :class:`pyspark.sql.Column` expressions, so they
run inside whole-stage code generation (or, for the few that walk a CIGAR,
inside Spark's interpreted higher-order functions) and never call Python per
row.
"""

from strandline.functions.cigar import (
    aligned_blocks,
    alignment_end,
    five_prime,
    leading_clip,
    query_length,
    reference_length,
    trailing_clip,
)
from strandline.functions.flags import (
    DUPLICATE,
    FIRST_MATE,
    MATE_REVERSE,
    MATE_UNMAPPED,
    PAIRED,
    PROPER_PAIR,
    QC_FAIL,
    REVERSE,
    SECOND_MATE,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    has_flag,
    is_primary_mapped,
)
from strandline.functions.intervals import format_interval, locus_key
from strandline.functions.quality import phred, shift_phred64

__all__ = [
    "DUPLICATE", "FIRST_MATE", "MATE_REVERSE", "MATE_UNMAPPED", "PAIRED",
    "PROPER_PAIR", "QC_FAIL", "REVERSE", "SECOND_MATE", "SECONDARY",
    "SUPPLEMENTARY", "UNMAPPED", "aligned_blocks", "alignment_end",
    "five_prime", "format_interval", "has_flag",
    "is_primary_mapped", "leading_clip", "locus_key",
    "phred", "query_length", "reference_length", "shift_phred64",
    "trailing_clip",
]
