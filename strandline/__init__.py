"""strandline: sequencing-read preparation as Spark DataFrame jobs.

The package turns raw reads, aligned records, region plans, variant calls,
gene models and count tables into typed DataFrames and prepares them the way
a DNA/RNA resequencing pipeline does: align, drop unmapped reads, route each
record to genome regions, fix base-quality encodings, clean records that run
past a contig, mark PCR duplicates and write one sorted output per region.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; jobs in :mod:`strandline.plans` read tables from a
folder and return (or write) their results.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans"]
