"""The columns that jobs add to their operators' results, against plain Python
on small tables made up for the tests."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

from clickpulse.llm import jobs
from tests.llm.rows import by_id, documents

SHARED = " ".join(f"shared{i}" for i in range(30))
TEXTS = [None, "", "one", "A b c d", f"start {SHARED} end", f"{SHARED} other end", "a B c d", *(f"text number {i} with words {i * i}" for i in range(40))]
WORD = r"[^\x20\x09-\x0D]+"


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS, lang=["en"] * len(TEXTS)).write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 2), 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=4).tolist(), 1) for i in range(250)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


@pytest.mark.parametrize("job, parts, part", [(jobs.quality_scores, 4, 2), (jobs.document_languages, 3, 1), (jobs.text_likelihood, 5, 1)])
def test_held_out_documents(spark, root, job, parts, part):
    found = by_id(job(spark, root))
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % parts == part for i in range(len(TEXTS))}
    if "predicted" in next(iter(found.values())):
        assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in found.values())


def test_fingerprints(spark, root):
    found = by_id(jobs.near_duplicate_groups(spark, root))
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, (text or "").lower())
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint == f"{bits:016x}", i
    assert found[0].component_id == found[1].component_id == 0 and found[6].component_id == 3


def test_removed_passages_and_strings(spark, root):
    passages, strings = by_id(jobs.passage_dedup(spark, root)), by_id(jobs.shared_string_dedup(spark, root))
    assert (passages[5].n_words, passages[5].n_removed, passages[5].kept_sha256) == (32, 30, sha("other end"))
    assert (passages[4].n_removed, passages[4].kept_sha256) == (0, sha(TEXTS[4]))
    # The strings end with the blank and the letter that both texts go on with, if any.
    shared = len(SHARED) + 1
    assert (strings[5].n_bytes, strings[5].n_removed, strings[5].n_spans) == (len(TEXTS[5]), shared, 1)
    assert strings[5].kept_sha256 == sha(TEXTS[5][shared:]) and strings[0].kept_sha256 == sha("")


def test_equal_texts(spark, root):
    found = by_id(jobs.exact_dedup(spark, root))
    assert (found[1].keep_id, found[1].group_size, found[1].kept, found[1].text_sha256) == (0, 2, False, sha(""))
    assert (found[3].keep_id, found[3].group_size, found[3].kept, found[3].text_sha256) == (3, 1, True, sha("Abcd"))


def test_every_hundredth_vector_is_searched(spark, root):
    rows = jobs.vector_neighbours(spark, root).collect()
    assert sorted((r.query_id, r["rank"]) for r in rows) == [(q, n) for q in (0, 100, 200) for n in range(1, 11)]
