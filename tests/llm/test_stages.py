"""The pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from chronomart.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: copies, a shared passage, a leaked benchmark item, junk, nulls and repeated rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    prose = lambda seed, n: " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 977}" for i in range(n))
    item = " ".join(f"q{i}" for i in range(14))
    rows = [(i, prose(i, 60)) for i in range(40)] + [(100 + i, (prose(100 + i, 20)).upper().replace(" ", "!! ")) for i in range(40)]
    rows += [(200, prose(3, 60)), (201, prose(201, 40) + " " + item), (202, None), (203, ""), (5, prose(5, 60)), (None, prose(77, 30))]
    rows += [(300 + i, f"{prose(300 + i, 30)} {prose(888, 70)} {prose(400 + i, 30)}") for i in range(3)]
    docs = [(i, t, "en", None, None if t is None else len(t), 0.5) for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(not 100 <= i < 200), 0) for i, _ in rows if i is not None and i != 5], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_decides_on_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = stages.drop_low_quality(spark, docs, folder)
    assert set(range(40)) | {200, 201, 300, 301, 302} <= ids(good) and not ids(good) & set(range(100, 140))
    single = stages.keep_one_of_near_duplicates(spark, good, folder)
    assert 3 in ids(single) and 200 not in ids(single) and None in ids(single)
    cut = stages.cut_repeated_passages(spark, single, folder)
    texts = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and ids(cut) == ids(single)
    before = {r.doc_id: r.text for r in single.collect()}
    assert texts[7].text == before[7] and all(len(before[i]) - len(texts[i].text) > 250 and texts[i].n_chars == len(texts[i].text) for i in (300, 301, 302))
    clean = stages.drop_contaminated(spark, cut, folder)
    assert ids(cut) - ids(clean) == {201}


def test_pipeline_runs_through_and_takes_empty_tables(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "piece_ids", "n_pieces"] and result.where("n_pieces > 0").count() > 40
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
