"""CIGAR arithmetic as Spark expressions.

A CIGAR is a run of ``<length><op>`` items. Reference-consuming operations
are M, D, N, = and X; query-consuming ones are M, I, S, = and X; S and H are
clips at the ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum_lengths(cigar, ops: str) -> Column:
    """Sum of the lengths of all items whose operation is in ``ops`` (0 for
    a missing CIGAR, which describes no operation)."""
    c = _col(cigar)
    lengths = F.regexp_extract_all(c, F.lit(rf"(\d+)[{ops}]"), 1)
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
    # Most alignments are one run of M, whose length needs no search.
    run = F.when(c.endswith("M"), F.substring(c, F.lit(1), F.length(c) - 1).try_cast("long"))
    return F.coalesce(F.when(run >= 0, run), total, F.lit(0).cast("long"))


def reference_length(cigar) -> Column:
    """Bases of the reference covered by the alignment (M, D, N, =, X)."""
    return _sum_lengths(cigar, "MDN=X")


def query_length(cigar) -> Column:
    """Read bases described by the CIGAR (M, I, S, =, X)."""
    return _sum_lengths(cigar, "MIS=X")


def alignment_end(pos, cigar) -> Column:
    """Last reference base of the alignment, 1-based and closed."""
    return _col(pos) + reference_length(cigar) - 1


def _num(pattern: str, cigar) -> Column:
    v = F.regexp_extract(_col(cigar), pattern, 1)
    return F.when(v == "", F.lit(0).cast("long")).otherwise(v.cast("long"))


def _clip(cigar, searched: Column) -> Column:
    """``searched``, which is only computed for a CIGAR that has a clip."""
    return F.when(~_col(cigar).contains("S") & ~_col(cigar).contains("H"), F.lit(0).cast("long")).otherwise(searched)


def leading_clip(cigar) -> Column:
    """Soft plus hard clipped bases before the first aligned base."""
    return _clip(cigar, _num(r"^(\d+)H", cigar) + _num(r"^(?:\d+H)?(\d+)S", cigar))


def trailing_clip(cigar) -> Column:
    """Soft plus hard clipped bases after the last aligned base."""
    return _clip(cigar, _num(r"(\d+)H$", cigar) + _num(r"(\d+)S(?:\d+H)?$", cigar))


def five_prime(pos, cigar, flag) -> Column:
    """Unclipped 5' position: the unclipped start on the forward strand, the
    unclipped end on the reverse strand (bit 16)."""
    reverse = _col(flag).bitwiseAND(F.lit(16)) != 0
    return F.when(reverse, alignment_end(pos, cigar) + trailing_clip(cigar)).otherwise(
        _col(pos) - leading_clip(cigar)
    )


def aligned_blocks(pos, cigar) -> Column:
    """Array of ``struct(start, end)`` reference blocks of the alignment.

    M, = and X runs are aligned bases; a D extends the current block and an N
    (intron) closes it. Clips and insertions consume no reference.
    """
    items = F.regexp_extract_all(_col(cigar), F.lit(r"(\d+[MIDNSHP=X])"), 1)
    init = F.struct(
        _col(pos).cast("long").alias("ref"),
        F.lit(None).cast("long").alias("open"),
        F.array().cast("array<struct<start:long,end:long>>").alias("blocks"),
    )

    def step(acc, item):
        n = F.substring(item, 1, F.length(item) - 1).cast("long")
        op = F.substring(item, -1, 1)
        aligned = op.isin("M", "=", "X")
        deletion = op == "D"
        intron = op == "N"
        opened = F.coalesce(acc["open"], acc["ref"])
        closed_blocks = F.when(
            acc["open"].isNotNull(),
            F.concat(
                acc["blocks"],
                F.array(F.struct(acc["open"].alias("start"), (acc["ref"] - 1).alias("end"))),
            ),
        ).otherwise(acc["blocks"])
        return (
            F.when(aligned, F.struct((acc["ref"] + n).alias("ref"), opened.alias("open"), acc["blocks"].alias("blocks")))
            .when(
                deletion,
                F.struct((acc["ref"] + n).alias("ref"), acc["open"].alias("open"), acc["blocks"].alias("blocks")),
            )
            .when(
                intron,
                F.struct(
                    (acc["ref"] + n).alias("ref"),
                    F.lit(None).cast("long").alias("open"),
                    closed_blocks.alias("blocks"),
                ),
            )
            .otherwise(acc)
        )

    def finish(acc):
        return F.when(
            acc["open"].isNotNull(),
            F.concat(
                acc["blocks"],
                F.array(F.struct(acc["open"].alias("start"), (acc["ref"] - 1).alias("end"))),
            ),
        ).otherwise(acc["blocks"])

    return F.aggregate(items, init, step, finish)


def clip_to_length(pos, cigar, limit_end) -> Column:
    """Rewrite ``cigar`` so the aligned part ends at ``limit_end``.

    Bases that would align past ``limit_end`` become soft clips, merged into
    one S item together with any trailing S; a trailing H stays outermost;
    deletions and skips that reach past the end are dropped.
    """
    items = F.regexp_extract_all(_col(cigar), F.lit(r"(\d+[MIDNSHP=X])"), 1)
    room = _col(limit_end) - _col(pos) + 1
    init = F.struct(
        F.lit(0).cast("long").alias("r"),
        F.array().cast("array<string>").alias("out"),
        F.lit(0).cast("long").alias("clip"),
        F.lit("").alias("hard"),
        F.lit(False).alias("started"),
    )

    def state(r, out, clip, hard, started):
        return F.struct(
            r.alias("r"), out.alias("out"), clip.alias("clip"), hard.alias("hard"), started.alias("started")
        )

    def step(acc, item):
        n = F.substring(item, 1, F.length(item) - 1).cast("long")
        op = F.substring(item, -1, 1)
        r, out, clip, hard, started = acc["r"], acc["out"], acc["clip"], acc["hard"], acc["started"]
        keep = F.greatest(room - r, F.lit(0).cast("long"))

        def app(s):
            return F.concat(out, F.array(s))

        return (
            F.when((op == "H") & ~started & (F.size(out) == 0), state(r, app(item), clip, hard, started))
            .when(op == "H", state(r, out, clip, item, started))
            .when((op == "S") & ~started, state(r, app(item), clip, hard, started))
            .when(op == "S", state(r, out, clip + n, hard, started))
            .when(
                op.isin("M", "=", "X"),
                F.when(r >= room, state(r, out, clip + n, hard, F.lit(True)))
                .when(r + n <= room, state(r + n, app(item), clip, hard, F.lit(True)))
                .otherwise(
                    state(room, app(F.concat(keep.cast("string"), op)), clip + n - keep, hard, F.lit(True))
                ),
            )
            .when(
                op.isin("D", "N"),
                F.when(r + n < room, state(r + n, app(item), clip, hard, F.lit(True))).otherwise(
                    state(F.greatest(r, room), out, clip, hard, F.lit(True))
                ),
            )
            .when(
                op == "I",
                F.when(r >= room, state(r, out, clip + n, hard, F.lit(True))).otherwise(
                    state(r, app(item), clip, hard, F.lit(True))
                ),
            )
            .otherwise(state(r, out, clip, hard, started))
        )

    def finish(acc):
        return F.concat(
            F.array_join(acc["out"], ""),
            F.when(acc["clip"] > 0, F.concat(acc["clip"].cast("string"), F.lit("S"))).otherwise(F.lit("")),
            acc["hard"],
        )

    return F.aggregate(items, init, step, finish)
