"""Stages of the corpus pipeline by value. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline


def _prose(seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark):
    from tunestar.session import new_work_dir
    folder = new_work_dir(spark, "pipeline-test")
    item = _prose(500, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    good, bad = [_prose(i, 120) for i in range(0, 40, 2)], ["$$ !! " * 60 + str(i) for i in range(1, 40, 2)]
    rows = [(2 * i + k, (good, bad)[k][i], "en", "web") for i in range(20) for k in (0, 1)]
    rows += [(None, _prose(900, 120), None, None), (None, _prose(900, 120), None, None), (None, bad[0], None, None),
             (60, good[1] + " more", "en", "web"), (0, good[0], "en", "web"),
             (None, f"{_prose(901, 40)} {_prose(500, 30)} {_prose(902, 40)}", None, "web")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def _texts(df):
    return sorted(row.text for row in df.collect())


def test_rows_without_or_with_equal_ids_are_judged_alone(spark, docs, folder):
    kept = corpus_pipeline.filter_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted(row.text for row in docs.collect() if "$$" not in row.text)

    single = corpus_pipeline.drop_near_duplicates(spark, kept, folder)
    found = _texts(single)
    assert len(found) == len(set(found)) == 20 + 2 and _prose(900, 120) in found

    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, folder)
    assert _texts(clean) == [text for text in found if _prose(500, 30) not in text]


def test_shards_hold_the_texts(spark, docs, folder):
    placed = corpus_pipeline.assign_shards(spark, docs, folder).collect()
    assert sorted(map(repr, (row[:4] for row in placed))) == sorted(repr(tuple(row)) for row in docs.collect())
    assert len({(row.shard, row.slot) for row in placed}) == len(placed)
