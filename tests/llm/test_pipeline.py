import random

import corpus_pipeline
from tests.llm.rows import documents


def clean(rng):
    return " ".join("".join(rng.choices(["ka", "to", "ri", "mo", "es"], k=rng.randint(1, 4))) for _ in range(150))


def test_each_stage_takes_effect(spark, tmp_path):
    """Junk with marks stuck to its words is made up for the test."""
    rng = random.Random(9)
    good = [clean(rng) for _ in range(60)]
    junk = [" ".join(w + "$$$" for w in clean(rng).split()) for _ in range(60)]
    texts = [*good, *junk, good[0] + " ", good[1].upper(), None, ""]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    frame = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        frame = stage(spark, frame, str(tmp_path)).cache()
        assert frame.columns == docs.columns
        kept[name] = {r.doc_id for r in frame.select("doc_id").collect()}
    assert set(range(60)) <= kept["quality"] and not kept["quality"] & set(range(60, 120))
    assert len(kept["exact_dedup"] & {0, 120}) == 1
    assert len(kept["near_dedup"] & {1, 121}) == 1
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == ["doc_id", "n_tokens", "ids"]
    assert {r.doc_id for r in final.collect()} <= kept["near_dedup"]


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
