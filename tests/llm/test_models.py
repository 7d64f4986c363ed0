"""Trained operators and nearest neighbours, on rows made up for the tests."""

import numpy as np

from chamberflow.llm import language, neighbours, quality, url_filter


def test_languages_are_told_apart(spark):
    texts = {
        "en": "the water of the river is warm and the people are walking home",
        "de": "das wasser des flusses ist warm und die leute gehen nach hause",
    }
    rows = [(t, lang) for lang, text in texts.items() for t in (text, text[::1] + " " + text[:20])]
    table = spark.createDataFrame([*rows, (None, "en"), ("123 ...", "de"), ("² ½ Ⅳ", "de")], "text string, lang string")
    model = language.learn_languages(table, language.default_vocabulary_file())
    found = {r.text: r.lang_pred for r in language.predict_languages(table, model).collect()}
    assert all(found[t] == lang for t, lang in rows)
    assert found[None] == found["123 ..."] == found["² ½ Ⅳ"] == "und"


def test_forward_sums_all_segmentations():
    pieces = language.Pieces(["a", "b", "ab", "ba"])
    found, sizes = pieces.within(["aba", "ab"])
    chances = np.array([0.4, 0.3, 0.2, 0.1, 0.0])  # a, b, ab, ba, none
    total = language.forward(found, sizes, chances[:, None])[sizes, [0, 1], 0]
    assert np.allclose(total, [0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1, 0.4 * 0.3 + 0.2])


def test_scores_equal_a_plain_sum_over_segmentations():
    """Also for words much longer than a stretch, and where pieces reach from one into the next."""
    rng = np.random.default_rng(7)
    vocabulary = sorted({"".join(rng.choice(list("abc"), n)) for n in range(1, 17) for _ in range(40)})
    pieces = language.Pieces(vocabulary)
    chances = np.vstack([rng.dirichlet(np.ones(pieces.count), 2).T, np.zeros(2)])
    found, _ = pieces.within(vocabulary)
    number = {p: found[len(p) - 1, i, 0] for i, p in enumerate(vocabulary)}

    def plain(word, column):
        logs = [0.0]
        for end in range(1, len(word) + 1):
            terms = [
                logs[start] + np.log(max(chances[number.get(word[start:end], -1), column], 1e-7 if end - start == 1 else 0))
                for start in range(max(0, end - 16), end)
                if end - start == 1 or word[start:end] in number
            ]
            logs.append(np.logaddexp.reduce(terms))
        return logs[-1]

    model = language.LanguageModel(["x", "y"], vocabulary, chances)
    texts = [" ".join("".join(rng.choice(list("abcd"), n)) for n in own) for own in ([3, 1, 24, 25], [700, 49, 48, 2], [5000], [1])]
    labels, scores = model.scorer()([*texts, "", "42"])
    for text, label, score in zip(texts, labels.to_pylist(), scores.to_pylist()):
        x, y = (sum(plain(word, column) for word in text.split()) for column in (0, 1))
        assert label == ("x" if x >= y else "y")
        assert np.isclose(score, 1 / (1 + np.exp(-abs(x - y))))
    assert labels.to_pylist()[4:] == ["und", "und"]


def test_grades_are_ordered():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 600)
    words = ("bad", "plain", "fine")
    texts = [" ".join([words[g]] * 2 + [f"w{i}" for i in rng.integers(0, 50, 10)]) for g in grades]
    model = quality.fit_grades(texts[:400], grades[:400], 3)
    assert (np.diff(model.thresholds) > 0).all()
    expected = model.chances(texts[400:]).sum(1)
    assert (np.round(expected) == grades[400:]).mean() > 0.95


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/1", "http://example.com/en/1", "ftp://a.net/es/", "no url", None, "https://x.net"]
    table = spark.createDataFrame([(u,) for u in [*urls, "https://casino-win.example.org/en/3"]], "url string")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    found = {r.url: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(table, model).collect()}
    assert found[urls[0]] == ("www.example.com", "www.example.com/en/", "allow")
    assert found[urls[1]] == ("example.com", "example.com/en/", "block")
    assert found[urls[2]] == ("a.net", "net/es/", "block")
    assert found["no url"] == found[None] == ("", None, "allow")
    assert found["https://casino-win.example.org/en/3"][2] == "block"


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(5).normal(size=(900, 8)).round(3)
    points[100:160] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    asked = table.where("id % 20 = 0")
    found: dict = {}
    for r in neighbours.nearest_neighbours(asked, table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 900, 20):
        scores = (points * points[i]).cumsum(1)[:, -1]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        hits += len(set(best) & set(found[i]))
    assert hits >= 0.9 * 5 * 45 and set(found) == set(range(0, 900, 20))
    assert neighbours.nearest_neighbours(asked.limit(0), table.limit(0), 5).count() == 0


def test_neighbours_among_many_lists(spark, monkeypatch):
    """Random vectors have neighbours in many lists; short lists make many of a small table."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    points = np.random.default_rng(6).normal(size=(12_200, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    rows = neighbours.nearest_neighbours(table.where("id >= 12000"), table.where("id < 12000"), 20).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    order = np.argsort(-points[12_000:] @ points[:12_000].T, axis=1)[:, :20]
    best = {(12_000 + i, int(j)) for i, own in enumerate(order) for j in own}
    assert len(found & best) >= 0.9 * len(best)
