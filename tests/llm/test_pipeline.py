"""Every stage of the corpus pipeline on made-up documents with odd and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from aqflow.llm.tables import written

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the and of to in that is was for on are with they have from this one had word but".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def text(words, length=80):
        return " ".join(rng.choice(words) + rng.choice(["", "s", "en", "ly"]) for _ in range(length))

    made = [(at, text(ENGLISH if at % 2 else GERMAN), "en" if at % 2 else "de", f"s{at % 3}") for at in range(60)]
    made += [(None, text(ENGLISH), "en", "s0"), (None, text(GERMAN), "de", None)]  # no id
    made += [(7, text(ENGLISH), "en", "s1")]                                        # another text under a used id
    made += [made[3]] * 2 + [(100, made[4][1], "de", "s2"), (101, made[4][1] + " ende", "de", "s2")]
    made += [(102, None, "en", "s1"), (103, "", None, None)]
    return [(*row, len(row[1] or "")) for row in made]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, rows[10][1])], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_judge_every_row_by_itself(spark, folder, rows):
    docs, kept = corpus_pipeline.read(spark, folder, "documents"), Counter(r[:2] for r in rows)
    for name, stage in corpus_pipeline.STAGES:
        result = written(stage(spark, docs, folder), "test-stage")
        left = Counter((r["doc_id"], r["text"]) for r in result.collect())
        if name == "languages":
            assert left == Counter({row: n for row, n in kept.items() if row[1]})
        elif name == "near_copies":
            # One of three equal rows, one of three near copies; both texts of id 7 and both without id.
            assert sum(left.values()) == 63 and max(left.values()) == 1
            assert sum(doc == 7 for doc, _ in left) == 2 and sum(doc is None for doc, _ in left) == 2
        elif name == "decontamination":
            assert kept - left == Counter([(10, rows[10][1])]) and not left - kept
        elif name == "mixing":
            assert set(left) <= set(kept) and max(left.values()) == 2
            assert sum(left.values()) > sum(kept.values())
        else:
            assert left == kept and len({(r["shard"], r["slot"]) for r in result.collect()}) == sum(left.values())
        if name != "sharding":
            assert result.columns == docs.columns
        docs, kept = result, left


def test_stages_write_no_second_copy_of_the_texts(spark, folder, monkeypatch):
    columns = []

    def kept(frame, name):
        columns.extend(frame.columns)
        return written(frame, name)

    monkeypatch.setattr(corpus_pipeline, "written", kept)
    docs = corpus_pipeline.read(spark, folder, "documents")
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() > 60
    assert columns and "text" not in columns


def test_mixing_takes_repeated_rows_twice_at_most(spark, folder, rows):
    left = corpus_pipeline.mix_by_source(spark, corpus_pipeline.read(spark, folder, "documents"), folder)
    assert left.where("doc_id = 3").count() <= 2 * sum(row[0] == 3 for row in rows)


def test_stages_pass_an_empty_table(spark, folder):
    empty = written(spark.createDataFrame([], SCHEMA), "no-documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
