"""Small hand-built inputs for operator tests. All rows are made up for the
tests: read names, sequences and qualities are invented."""

ALN_SCHEMA = (
    "name string, flag int, contig string, pos long, mapq int, cigar string, mate_contig string, "
    "mate_pos long, tlen long, seq string, qual string, read_group string, "
    "tags array<struct<tag:string,type:string,value:string>>"
)

ALN_FIELDS = ["name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual", "read_group", "tags"]


def aln(spark, records):
    rows = []
    for r in records:
        d = {"mapq": 60, "tlen": 0, "tags": [], "mate_contig": None, "mate_pos": None, "read_group": "rg1"}
        d.update(r)
        if "seq" not in d:
            n = 100
            d["seq"] = "A" * n
        if "qual" not in d:
            d["qual"] = "I" * len(d["seq"]) if d["seq"] is not None else None
        rows.append(tuple(d.get(f) for f in ALN_FIELDS))
    return spark.createDataFrame(rows, ALN_SCHEMA)


def contigs(spark, pairs):
    return spark.createDataFrame(
        [(i, name, length) for i, (name, length) in enumerate(pairs)], "contig_idx int, contig string, length long"
    )


def plan(spark, rows):
    return spark.createDataFrame(rows, "region_id int, contig string, start long, end long")
