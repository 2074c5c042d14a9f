"""From raw documents to packed training sequences.

Five stages, each over all that the one before has kept: documents that repeat
themselves go, one document of each group of near copies stays, passages that an
earlier document holds are cut, documents with benchmark passages go, and the
rest is packed into token sequences. Each result is written as Parquet and read
again, so a lost executor never costs more than one stage.

Ids may be missing or repeated. The first stage gives every document a number of
its own, in the order of the ids, and the later ones tell documents apart by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import fresh_output, load
from strandline.llm import contamination, near_duplicates, packing, repeats, repetition
from strandline.llm.queries import tokenizer_file


NUMBER = "document_number"


def number_documents(docs: DataFrame) -> DataFrame:
    """Add a unique number in the order of doc_id, null last. Documents with the
    same id follow the hash of their text."""
    rows = docs.count()
    order = [F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64("text"), F.col(NUMBER)]
    # The place in the input spreads documents with equal ids and texts over tasks.
    placed = docs.withColumn(NUMBER, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark's number holds the task above 33 bits; a smaller one takes less room in later shuffles.
    return placed.withColumn(NUMBER, F.monotonically_increasing_id()).withColumn(NUMBER, F.shiftright(NUMBER, 33) * rows + F.col(NUMBER).bitwiseAND(F.lit((1 << 33) - 1)))


def _numbered(docs: DataFrame) -> DataFrame:
    """Number and text, for operators that tell documents apart by doc_id."""
    return docs.select(F.col(NUMBER).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(F.col("doc_id").alias(NUMBER)), NUMBER, "left_anti").select(docs.columns)


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number the documents; drop very short ones and those that repeat
    themselves."""
    return repetition.keep_varied(number_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its
    five-word shingles."""
    return _without(docs, near_duplicates.near_duplicates(_numbered(docs)).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; drop
    documents of which nothing is left."""
    own = {"doc_id": "_own_id", NUMBER: "doc_id"}
    numbered = docs.select(*(F.col(f"`{c}`").alias(own.get(c, c)) for c in docs.columns), F.col("text").isNull().alias("_no_text"))
    # The text itself comes back from the operator, so it isn't carried along.
    carried = [c for c in numbered.columns if c not in ("doc_id", "text")]
    found = repeats.remove_repeats(numbered, as_text=True, carry=carried).where("n_removed = 0 or trim(kept) != ''")
    cut = F.col("n_removed") > 0
    changed = {
        "doc_id": F.col("rest._own_id"),
        NUMBER: F.col("doc_id"),
        "text": F.when(~F.col("rest._no_text"), F.col("kept")),
        "n_chars": F.when(cut, F.char_length("kept")).otherwise(F.col("rest.n_chars") if "n_chars" in docs.columns else None),
    }
    return found.select(*(changed.get(c, F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item, or that
    consist mostly of shorter items. A short item alone, such as "Yes", proves
    nothing."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    benchmark = load(spark, folder, "benchmark").select(F.when(words >= contamination.WINDOW, "long").otherwise("short").alias("item_id"), "text")
    found = contamination.find_benchmark_text(_numbered(docs), benchmark)
    n_hit = F.aggregate(F.zip_with("hit_from", "hit_to", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return _without(docs, found.where(F.array_contains("items", "long") | (2 * n_hit > F.col("n_words"))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_output(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
