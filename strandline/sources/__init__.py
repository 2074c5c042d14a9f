"""Typed loaders for the pipeline's inputs.

Each loader takes the raw rows of a file format (as Spark reads them: one row
per line or record, with file name and line number) and returns a typed,
validated DataFrame. Loaders that resolve contig names take the sequence
dictionary from :func:`strandline.sources.dictionary.load_contig_dictionary`.
"""
