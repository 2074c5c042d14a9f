"""Stages of the corpus pipeline on documents made up here, with missing and
repeated ids."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"w{i}" for i in range(4000)]


def made_up_text(seed, n=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def written(spark, folder, name, rows):
    """Documents with their numbers, as the first stage leaves them."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)
    path = f"{folder}/{name}"
    corpus_pipeline.drop_repetitive(spark, docs, str(folder)).write.parquet(path)
    return spark.read.parquet(path)


def found(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def rows_of(*pairs):
    return [(i, t, len(t)) for i, t in pairs]


def test_numbers_are_unique_and_follow_the_ids(spark, tmp_path):
    ids = [7, None, 3, 3, None, -2, 9, 1]
    docs = written(spark, tmp_path, "numbered", rows_of(*((i, made_up_text(k)) for k, i in enumerate(ids))))
    rows = sorted(docs.collect(), key=lambda r: r[corpus_pipeline.NUMBER])
    assert [r.doc_id for r in rows] == [-2, 1, 3, 3, 7, 9, None, None]
    assert len({r[corpus_pipeline.NUMBER] for r in rows}) == len(ids)


@pytest.mark.parametrize("shared", [None, 5])
def test_near_copy_takes_no_other_document_of_its_id(spark, tmp_path, shared):
    text = made_up_text(1)
    others = [(shared, made_up_text(k)) for k in (2, 3)]
    docs = written(spark, tmp_path, "near", rows_of((1, text), (shared, text + " more"), *others))
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))) == sorted([(1, text), *others], key=repr)


@pytest.mark.parametrize("shared", [None, 5])
def test_benchmark_text_takes_no_other_document_of_its_id(spark, tmp_path, shared):
    item = made_up_text(4, 15)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    others = [(shared, made_up_text(k)) for k in (5, 6)]
    docs = written(spark, tmp_path, "leaks", rows_of((shared, f"{made_up_text(7)} {item}"), *others))
    assert found(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == sorted(others, key=repr)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages])
def test_one_of_each_group_of_equal_rows_stays(spark, tmp_path, stage):
    loaded_twice, without_id, other = (5, made_up_text(8)), (None, made_up_text(9)), (5, made_up_text(10))
    docs = written(spark, tmp_path, "copies", rows_of(*[loaded_twice] * 3, *[without_id] * 3, other))
    left = stage(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert found(left) == sorted([loaded_twice, without_id, other], key=repr)
    assert left.exceptAll(docs).isEmpty()


def test_short_benchmark_items_only_take_documents_made_of_them(spark, tmp_path):
    passage = made_up_text(11, 10)
    items = [(1, "Yes"), (2, " ".join(WORDS[:9])), (3, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    plain, short = made_up_text(12), " ".join(WORDS[:9])
    rows = [(1, f"{plain} yes"), (2, f"{plain} {short}"), (3, f"{plain} {passage}"), (4, f"{short} {' '.join(WORDS[20:28])} yes yes yes")]
    docs = written(spark, tmp_path, "short", rows_of(*rows))
    assert docs.count() == 4
    assert [i for i, _ in found(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)))] == [1, 2]
