"""Personal data against plain regular expressions; all names, numbers and addresses are made up for the tests."""

import random
import re
import time

from chamberflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            checked = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and checked % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_known_forms_equal_plain_patterns():
    rng = random.Random(1)
    for characters in ("0123451a.-+@ (%é\n", "04 -+", "a1.@"):
        for _ in range(8000):
            text = "".join(rng.choice(characters) for _ in range(rng.randrange(60)))
            found = [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.known_spans(text)]
            assert found == _plain(text), text


def test_long_runs_take_linear_time():
    started = time.time()
    for text in ("0" * 300_000, "a" * 300_000, "1.1." * 100_000, "a@" * 100_000, "+1(" * 100_000, "1 " * 200_000):
        personal_data.scan_text(text)
    assert time.time() - started < 30


def test_contexts_of_seeds_find_other_identifiers(spark):
    rows = [(i, f"Please call me on +1 555 010 {1000 + i} after noon", "a", None) for i in range(9)]
    rows += [(100 + i, f"They spent {100_000 + i} of the {200_000 + i} coins", "b", 1) for i in range(9)]
    # Numbers that only a seed's context gives away, and one that only their own context does.
    rows += [(200 + i, f"please call me on 030-90{i}7714, or at home", "c", 1) for i in range(9)]
    rows += [(300 + i, f"Dial direct 030-90{i}7714 now", "d", 1) for i in range(9)]
    rows += [(400, "dial direct 0171-5550123!", "e", 1), (401, None, "e", 1), (402, "", "e", 1), (402, "", "e", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, number string, mentions int")
    found = personal_data.find_personal_data(table).collect()
    texts = {r[0]: r[1] for r in rows}
    by_id = {r.row.doc_id: [(s.kind, texts[r.row.doc_id][s.start : s.end]) for s in r.all_spans] for r in found}
    assert len(found) == len(rows)
    assert by_id[3] == [("phone", "+1 555 010 1003")] and by_id[104] == []
    assert by_id[204] == [("context", "030-9047714")]
    assert by_id[400] == [("context", "0171-5550123")]
    assert by_id[401] == by_id[402] == []
    assert {(r.row.number, r.row.mentions) for r in found} == {(r[2], r[3]) for r in rows}
    assert personal_data.find_personal_data(table.limit(0)).count() == 0
