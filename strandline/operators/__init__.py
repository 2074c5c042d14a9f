"""DataFrame operators of the read-preparation pipeline.

Each operator takes and returns DataFrames and composes with
``DataFrame.transform``. None collects record-sized data to the driver;
side tables (dictionary, region plan, read groups) are broadcast only after
a bounded size check.
"""
