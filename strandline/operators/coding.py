"""What variant calls do to proteins.

Each transcript's coding sequence is kept as pieces no longer than the genome's,
each with the two coding bases before and after it. A codon that spans an intron
therefore lies whole in one piece, and no task needs a whole transcript's sequence
to judge a call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.sequence import reverse_complement
from strandline.operators.range_join import overlap_join

# Standard genetic code: the amino acids of TTT, TTC, TTA, TTG, TCT ... GGG.
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"

TRANSCRIPT = ["contig", "strand", "gene_id", "transcript_id"]


def amino_acid(codon: F.Column) -> F.Column:
    """One-letter amino acid of an upper-case codon, ``*`` for a stop; null unless
    it has three bases, all of them A, C, G or T."""
    digits = [F.instr(F.lit(BASES), F.substring(codon, i, 1)) - 1 for i in (1, 2, 3)]
    at = digits[0] * 16 + digits[1] * 4 + digits[2] + 1
    return F.when(codon.rlike("^[ACGT]{3}$"), F.substring(F.lit(AMINO_ACIDS), at, F.lit(1)))


def coding_blocks(lines: DataFrame) -> DataFrame:
    """Disjoint stretches ``first .. last`` that the coding lines of each transcript
    cover together."""
    by_start = Window.partitionBy(*TRANSCRIPT).orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    numbered = lines.where("start <= end").withColumn("opens", opens).withColumn("block", F.sum("opens").over(by_start))
    return numbered.groupBy(*TRANSCRIPT, "block").agg(F.min("start").alias("first"), F.max("end").alias("last")).drop("block")


def coding_pieces(lines: DataFrame, genome: DataFrame) -> DataFrame:
    """Coding sequence of every transcript, cut where blocks and genome pieces end.

    Takes ``contig, strand, gene_id, transcript_id, line_no, start, end, frame`` and
    returns, per piece, the transcript, its span ``first .. last``, ``offset`` (coding
    bases before it in reading direction), ``around`` (its bases with up to two coding
    bases on either side), ``lead`` (how many of these come before it) and ``frame``
    (bases before the transcript's first codon). Bases that the genome lacks are left
    out."""
    back = F.col("strand") == "-"
    order = F.struct(F.when(back, -F.col("end")).otherwise(F.col("start")), "line_no", F.coalesce("frame", F.lit(0)).alias("frame"))
    frames = lines.groupBy(*TRANSCRIPT).agg(F.min(order)["frame"].alias("frame"))

    sequence = genome.where("length(seq) > 0").select("contig", F.col("start").alias("g_first"), (F.col("start") + F.length("seq") - 1).alias("g_last"), "seq")
    met = overlap_join(coding_blocks(lines), sequence.dropDuplicates(["contig", "g_first"]), ["contig"], ("first", "last"), ("g_first", "g_last"), broadcast_right=False)
    first, last = F.greatest("first", "g_first"), F.least("last", "g_last")
    forward = F.upper(F.substring("seq", (first - F.col("g_first") + 1).cast("int"), (last - first + 1).cast("int")))
    bases = F.when(back, reverse_complement(forward)).otherwise(forward)
    pieces = met.select(*TRANSCRIPT, first.alias("first"), last.alias("last"), bases.alias("bases"))

    reading = Window.partitionBy(*TRANSCRIPT).orderBy(F.when(back, -F.col("last")).otherwise(F.col("first")))
    # A piece may be a single base, so two neighbours are needed for two bases.
    near = lambda move: [F.coalesce(move("bases", i).over(reading), F.lit("")) for i in (2, 1)]
    head = F.right(F.concat(*near(F.lag)), F.lit(2))
    tail = F.left(F.concat(*reversed(near(F.lead))), F.lit(2))
    offset = F.sum(F.length("bases")).over(reading.rowsBetween(Window.unboundedPreceding, -1))
    placed = pieces.select(*TRANSCRIPT, "first", "last", F.coalesce(offset, F.lit(0)).alias("offset"), F.concat(head, "bases", tail).alias("around"), F.length(head).alias("lead"))
    return placed.join(frames, TRANSCRIPT)


def coding_effects(calls: DataFrame, lines: DataFrame, genome: DataFrame) -> DataFrame:
    """Effect of each alternative allele on each transcript whose coding sequence
    shares a base with the call's REF.

    ``calls`` are ``contig, pos, ref, alt`` with one row per place; ``lines`` the coding
    lines of :func:`strandline.sources.gene_models.load_coding_lines`. An exchange of
    one base gives both amino acids and ``synonymous``, ``missense``, ``stop_gained`` or
    ``stop_lost``; other alleles give ``frameshift`` or ``inframe`` by their change in
    length. Letters other than ACGT, and single bases outside whole codons, give
    ``unknown``. Calls outside all coding sequences have no row."""
    alleles = F.array_distinct(F.transform("alt", F.upper))
    spans = calls.where("length(ref) > 0").select("contig", "pos", (F.col("pos") + F.length("ref") - 1).alias("ref_last"), "ref", F.explode(alleles).alias("alt"))
    met = overlap_join(spans, coding_pieces(lines, genome), ["contig"], ("pos", "ref_last"), ("first", "last"))

    back = F.col("strand") == "-"
    at = F.col("offset") + F.when(back, F.col("last") - F.col("pos")).otherwise(F.col("pos") - F.col("first"))
    in_codon = F.pmod(at - F.col("frame"), F.lit(3))
    begin = (at - in_codon - F.col("offset") + F.col("lead") + 1).cast("int")
    codon = F.when(at >= F.col("frame"), F.substring("around", begin, F.lit(3)))
    new = F.when(back, reverse_complement("alt")).otherwise(F.col("alt"))
    changed = F.concat(F.left("codon", F.col("in_codon")), new, F.right("codon", 2 - F.col("in_codon")))

    single = (F.length("ref") == 1) & (F.length("alt") == 1)
    clean = F.upper("ref").rlike("^[ACGT]+$") & F.col("alt").rlike("^[ACGT]+$")
    judged = met.withColumn("codon", F.when(single & clean, codon)).withColumn("in_codon", in_codon.cast("int"))
    judged = judged.withColumn("ref_aa", amino_acid(F.col("codon"))).withColumn("alt_aa", F.when(F.col("ref_aa").isNotNull(), amino_acid(changed)))
    effect = (
        F.when(~clean | (single & F.col("ref_aa").isNull()), "unknown")
        .when(~single, F.when((F.length("alt") - F.length("ref")) % 3 != 0, "frameshift").otherwise("inframe"))
        .when(F.col("ref_aa") == F.col("alt_aa"), "synonymous")
        .when(F.col("alt_aa") == "*", "stop_gained")
        .when(F.col("ref_aa") == "*", "stop_lost")
        .otherwise("missense")
    )
    # A longer REF may touch several pieces of one transcript.
    return judged.select("contig", "pos", "ref", "alt", "gene_id", "transcript_id", "strand", "ref_aa", "alt_aa", effect.alias("effect")).distinct()
