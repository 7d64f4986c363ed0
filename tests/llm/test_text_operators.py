"""Text operators against plain Python versions, on small and odd rows made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chamberflow.llm import (
    decontamination,
    near_duplicates,
    repeated_bytes,
    secrets,
    sentencepieces,
    sharding,
    url_filter,
)
from chamberflow.llm.shingles import shingle_sets

WORDS = "the of and chamber rice field water gas flux soil plant night river stone tree cloud".split()


def _text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist() + [f"w{seed}"])


@pytest.fixture(scope="module")
def docs(spark):
    long = _text(1, 300)
    rows = [
        (1, long, "a"),
        (2, long, "b"),
        (3, long.replace("w1", "other"), None),
        (4, _text(2, 200), "a"),
        (5, None, "a"),
        (6, "", "a"),
        (7, "two words", "a"),
        (7, "two words", "a"),
        (None, "x" * 250 + " ▁ 日本 \x00", "a"),
        (9, _text(3, 400) + " " + _text(4, 30) + " " + _text(5, 9000), "a"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, sketch string")


def test_near_duplicates(docs):
    found = near_duplicates.first_of_groups(docs.drop("sketch"), words=3, percent=85)
    groups = {(r.doc_id, r.text): r.component_id for r in found.collect()}
    by_id = {k: v for (k, _), v in groups.items()}
    assert [by_id[i] for i in (1, 2, 3, 4, 5, 6, 7, 9)] == [1, 1, 1, 4, 5, 6, 7, 9]
    assert found.count() == docs.count()
    assert near_duplicates.first_of_groups(docs.limit(0)).count() == 0


def _components(texts, words, percent):
    """Least index reachable over similar pairs, from comparing all pairs."""
    split = [t.split() for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(len(w) - words + 1)} for w in split]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[a] != least[b]:
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = [new if x == old else x for x in least]
    return least


def test_near_duplicates_among_many_versions_of_one_page(spark):
    """Versions differ enough for many small groups within the long lists that they share."""
    random = np.random.default_rng(3)
    page = _text(1, 150).split()
    texts = []
    for _ in range(150):
        words = list(page)
        for at in random.choice(len(page), random.integers(2, 9), replace=False):
            words[at] = f"changed{random.integers(6)}"
        texts.append(" ".join(words))
    want = _components(texts, 3, 85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.first_of_groups(rows, words=3, percent=85).collect()}
    assert len(set(want)) > 5
    assert found == dict(enumerate(want))


def test_shortened_and_extended_pages_are_compared(spark):
    """Pairs at just 85 % where one text is the other with its end cut off."""
    pages = [[f"page{i}word{j}" for j in range(402)] for i in range(500)]
    texts = {f"{kind}{i}": " ".join(p[:n]) for i, p in enumerate(pages) for kind, n in (("long", 402), ("short", 342))}
    hashes = [s.view(np.int64).tolist() for s in shingle_sets(list(texts.values()), 3)]
    sets = spark.createDataFrame(list(zip(texts, hashes)), "key string, shingles array<long>")
    lists = spark.createDataFrame([(i, f"{kind}{i}") for i in range(500) for kind in ("long", "short")], "value long, key string")
    groups = spark.createDataFrame([], "node string, component string")
    found = {(r.a, r.b) for r in near_duplicates._left_pairs(lists, sets, groups, 85).collect()}
    assert len(found) == 500


def test_repeated_bytes(docs):
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    seen, expected = {}, {}
    for number, row in enumerate(rows):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (number, i)) != (number, i):
                gone[i : i + 100] = True
        expected[row.doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    # Further columns come back as they are, whatever their names.
    clashing = docs.withColumns({c: F.lit(c) for c in ("spans", "_key", "_done", "_row", "id", "text_hash", "runs")})
    rows = repeated_bytes.remove_repeated(clashing).collect()
    assert {r.doc_id: bytes(r.kept_bytes) for r in rows} == expected
    assert {(r.spans, r["_key"], r["_done"], r["_row"], r.id, r.text_hash, r.runs) for r in rows} == {
        ("spans", "_key", "_done", "_row", "id", "text_hash", "runs")
    }


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    file = sentencepieces.default_model_file()
    model = SentencePieceProcessor(model_file=file)
    for row in sentencepieces.encode_texts(docs, file).collect():
        text = row.text or ""
        assert row.piece_ids == model.encode(text, add_eos=True)
        assert row.decoded == model.decode(row.piece_ids)
        parts = [text.encode()[a:b] for a, b in zip(row.piece_starts, row.piece_ends)]
        assert b"".join(parts) == text.encode()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalisation_equals_the_library(rule):
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library, model = SentencePieceNormalizer(rule_name=rule), ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    own = sentencepieces.Normalizer(model.normalizer_spec)
    for text in ["ｶﾞ ①  x", " a  ", "ﬁ  Ⅳ　ÅÅ ", "", "  ", "日本ABC½"]:
        assert own(text)[0] == library.normalize(text)


def test_secrets(spark):
    # Credentials made up for the test.
    random_token = "q7Zp2LxV9mKd4TbRw8YcHs3NfJg6UaEo5iXk1BvQ"
    rows = [
        (1, 'é password = "abcdefghijkl1" end'),
        (2, "AKIAABCDEFGHIJKLMN and 0123456789abcdef01"),
        (3, f"see {random_token} here"),
        (4, None),
        (5, "internationalisationandlocalisation of ordinary words"),
    ]
    table = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secrets.find_secrets(table).collect()}
    assert found == {
        1: [("assign", 2, 27)],
        2: [("access", 0, 18), ("hex", 23, 41)],
        3: [("random", 4, 4 + len(random_token))],
        4: [],
        5: [],
    }
    clean = {r.id: r.text for r in secrets.redact_secrets(table).collect()}
    assert clean[3] == "see [SECRET] here" and clean[4] is None and clean[5] == rows[4][1]


def test_secrets_within_longer_tokens(spark):
    # Credentials made up for the test.
    value = "q7Zp2LxV9mKd4TbRw8YcHs3NfJg6UaEo5iXk1BvQ"
    rows = [
        (1, f"auth={value} end"),
        (2, f"CLIENT_KEY={value}== end"),
        (3, f"https://example.org/my-files/of_today/{value}/list"),
        (4, f"run-of/{value[:20]}-{value[20:]}/x"),
        (5, f"my-key_{value[:20]}/{value[20:]}"),
        (6, "https://example.org/some-ordinary/path_of_words/without=anything_that/is-secret"),
    ]
    table = spark.createDataFrame(rows, "id long, text string")
    clean = {r.id: r.text for r in secrets.redact_secrets(table).collect()}
    assert clean == {
        1: "auth=[SECRET] end",
        2: "CLIENT_KEY=[SECRET] end",
        3: "https://example.org/my-files/of_today/[SECRET]/list",
        4: "run-of/[SECRET]/x",
        5: "my-key_[SECRET]",
        6: rows[5][1],
    }


def test_contained_items(spark, docs):
    items = [(1, _text(4, 30).upper()), (2, _text(77, 30)), (3, None), (4, "two words"), (5, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = docs.withColumn("text_key", F.md5("text")).select("doc_id", "text_key")
    found = decontamination.contained_items(docs, table).join(texts, "text_key")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(9, 1), (7, 4)}
    assert decontamination.without_items(docs, table).count() == docs.count() - 3


def test_contained_items_equal_a_plain_search(spark):
    """Items of one word to many, within, at the edges of and across longer documents."""
    rng = np.random.default_rng(5)
    texts = [_text(i, int(n)) for i, n in enumerate(rng.integers(1, 120, 60))]
    items = [" ".join(t.split()[int(a) : int(a + n)]) for t, a, n in zip(texts, rng.integers(0, 30, 60), rng.integers(1, 25, 60))]
    items = [(i, t) for i, t in enumerate([*items, "rice  FIELD!", "w3", "", "no such words"])]

    def runs(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = set()
    for i, item in items:
        words = re.findall(r"\w+", item.lower())
        own = runs(words, min(len(words), 5)) if words else set()
        for j, text in enumerate(texts):
            shared = own & runs(text.split(), min(len(words), 5))
            if own and len(shared) >= 0.8 * len(own):
                expected.add((j, i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = found.join(docs.withColumn("text_key", F.md5("text")), "text_key").collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 60


def test_shards_hold_all_rows_in_nearly_equal_sizes(spark):
    rows = [(i if i % 3 else 3, "x" * (i % 17)) for i in range(3000)] + [(None, None)] * 5
    table = spark.createDataFrame(rows, "id long, text string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    placed = sharding.shard_by_size(table, 7, size, F.col("text")).collect()
    assert sorted(map(str, [(r.id, r.text) for r in placed])) == sorted(map(str, rows))
    sizes = []
    for shard in range(7):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes.append(sum(len(r.text or "") + 8 for r in own))
    assert max(sizes) - min(sizes) <= 2 * 25
    assert re.search("shard", " ".join(sharding.shard_by_size(table.limit(0), 7, size, F.col("text")).columns))


def test_further_columns_come_back_unchanged(spark, docs):
    """Each operator on a table that has a column for every name used inside it."""
    names = (
        "_key _row _all _size _copies _range _part _parts _slot _byte _first row key node component least sketch text_group "
        "tested_tokens spans label features ngrams rawPrediction probability prediction value id hash number mentions"
    ).split()
    rows = docs.drop("sketch").withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in names})
    want = sorted(map(str, rows.collect()))
    urls = rows.withColumn("text", F.concat(F.lit("https://example.com/"), "text"))
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    items = spark.createDataFrame([(1, "no document holds these words at all")], "item_id long, text string")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    for found in (
        near_duplicates.first_of_groups(rows),
        secrets.find_secrets(rows),
        secrets.redact_secrets(rows),
        sharding.shard_by_size(rows, 3, size, F.col("_key")),
        decontamination.without_items(rows, items),
    ):
        assert sorted(map(str, found.select(rows.columns).collect())) == want
    judged = url_filter.judge_urls(urls, model, url_col="text").select(urls.columns)
    assert sorted(map(str, judged.collect())) == sorted(map(str, urls.collect()))


def test_the_first_of_equally_long_rules_holds(spark):
    rows = spark.createDataFrame([("a.com", "/x/")], "host string, path string")
    rules = (("block", "a.com/x"), ("allow", "a.com/x"), ("allow", "com/"))
    assert rows.select(url_filter.matching_rule(rules)["verdict"]).first()[0] == "block"


def test_texts_with_fewer_words_than_a_shingle_in_all():
    assert [len(s) for s in shingle_sets(["", "two words", ""], 5)] == [0, 1, 0]
    assert [len(s) for s in shingle_sets(["", ""], 5)] == [0, 0]
