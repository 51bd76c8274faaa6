"""The corpus pipeline stage by stage, over made-up documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from storepulse.llm.shards import stored

SCHEMA = "doc_id long, text string, lang string, source string, copy string"
GOOD = [f"{a}{b}" for a in "bdfgklmn" for b in ("alu", "emo", "iri", "ona")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    path = f"file://{tmp_path_factory.mktemp('corpus')}"
    question = " ".join(f"q{i}" for i in range(30))
    rows = [(i, " ".join(draw.choices(GOOD, k=60)) if i % 3 else "$$ !! " * 30 + str(i), "en", f"s{i % 2}", "mine") for i in range(900)]
    rows += [(2000, rows[1][1], "en", "s1", "mine"), (2001, rows[1][1] + " alu", "en", "s1", "mine")]
    rows += [(2002, question + " " + " ".join(draw.choices(GOOD, k=60)), "en", "s1", "mine"), (2003, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", question)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        kept[name] = [row.doc_id for row in docs.collect()]
        if name != "tokens":
            assert docs.columns == columns
            assert {row.copy for row in docs.collect()} <= {"mine", None}
    good = {i for i in range(900) if i % 3} | {2000, 2001, 2002}
    assert len(good ^ (set(kept["quality"]) - {2003})) <= 9
    assert {2000, 2001} & set(kept["near_duplicates"]) == set() and 1 in kept["near_duplicates"]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {2002}
    assert set(kept["mixing"]) <= set(kept["decontamination"])
    assert Counter(kept["tokens"]) == Counter(kept["mixing"])


def test_copies_lie_apart_in_the_token_files(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 900")
    mixed = stored(corpus_pipeline.mix(spark, docs, folder), "mixed")
    written = corpus_pipeline.write_tokens(spark, mixed, folder).orderBy("start").collect()
    ids = [row.doc_id for row in written]
    assert ids == [row.doc_id for row in mixed.collect()]
    repeated = len(ids) - len(set(ids))
    assert repeated > 100 and sum(a == b for a, b in zip(ids, ids[1:], strict=False)) < repeated / 10
