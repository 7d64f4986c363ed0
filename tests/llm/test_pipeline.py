"""All pipeline stages on small documents made up for the test, with odd rows and columns."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "water rice field gas plant night river stone tree cloud house people morning".split()


def _text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.mark.parametrize("empty", [False, True])
def test_stages(spark, tmp_path, empty):
    # A credential made up for the test.
    secret = 'password = "q7Zp2LxV9mKd4TbR"'
    rows = [(i, _text(i), "en", None, i, "x") for i in range(20)]
    rows += [(30, _text(3) + " more", "en", "s", 1, None), (31, None, "en", "s", 1, "x"), (32, "", None, None, None, None)]
    rows += [(33, _text(40) + " " + _text(99, 12) + " " + _text(41), "en", "s", 1, "x"), (34, f"{_text(50)} {secret}", None, "s", 1, "x")]
    rows += [(5, _text(5), "en", None, 5, "x"), (None, _text(60), "en", "s", 1, "x"), (35, "² ½ 42", "en", "s", 1, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row string"
    docs = spark.createDataFrame([] if empty else rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([] if empty else [(1, _text(99, 12))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    found = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    expected = [] if empty else [*range(20), 34, None]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and set(texts) == set(expected)
    if not empty:
        assert texts[34] == f"{_text(50)} [SECRET]\"" and texts[5] == _text(5)
