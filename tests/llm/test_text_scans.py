"""Personal data, secrets, licenses, leaks and toxicity on made-up texts."""

import random

import numpy as np

from logwarden.llm import decontamination, licenses, personal_data, secrets, toxicity


def found(text):
    return [(k, text[a:b], d) for k, a, b, d in personal_data.personal_spans(text)]


def test_plain_identifiers():
    text = "x a.b@c-d.org, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111 1111 1111 1112 +1 (269) 555-3296."
    assert found(text) == [("email", "a.b@c-d.org", False), ("ip", "10.0.0.255", False),
                           ("card", "4111 1111 1111 1111", False), ("phone", "+1 (269) 555-3296", False)]
    assert found("") == [] and found("@ a@b @c.de") == []


def test_disguised_identifiers_point_at_the_source():
    assert found("mail jane (at) example [dot] org now") == [("email", "jane (at) example [dot] org", True)]
    assert found("mail jane at example dot org") == [("email", "jane at example dot org", True)]
    assert found("jаne@exаmple.org") == [("email", "ne@ex", False)][:0] + [("email", "jаne@exаmple.org", True)]
    digits = "plus one two six nine five five five three two nine six"
    assert found(f"call {digits} today") == [("phone", digits, True)]


def test_personal_data_of_odd_rows(docs):
    rows = docs([(1, None), (2, ""), (3, "a@b.cd"), (None, "é a@b.cd")])
    spans = [r[0] for r in rows.select(personal_data.personal_data(rows)).collect()]
    assert [[(s.start, s.end) for s in x] for x in spans] == [[], [], [(0, 6)], [(2, 8)]]


def test_long_words_without_address_take_linear_time():
    assert found("a" * 300_000) == [] and found("1" * 300_000) == []


def test_license_notices(docs):
    filler = " ".join(f"word{i}" for i in range(50))
    rows = [(1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, "licensed under the apache license version 2.0"),
            (3, filler), (4, None), (5, ""), (6, "Released under the")]
    assert sorted((r.doc_id, r.license) for r in licenses.license_notices(docs(rows)).collect()) == [(1, "MIT"), (2, "Apache-2.0")]


def test_secrets_are_told_from_look_alikes(docs):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("abcdef0123456789", k=32))
    rows = [(i, f'set token = "{key()}" here') for i in range(60)]
    rows += [(100 + i, f"order {rng.randrange(10 ** 15, 10 ** 16)} from user{i}.mail@example.com") for i in range(60)]
    rows += [(300, None), (301, "")]
    ids = {r.doc_id for r in secrets.find_secrets(docs(rows)).collect()}
    assert ids == set(range(60))
    assert secrets.find_secrets(docs([])).count() == 0


def brute_tiles(test, text, least):
    """Greedy string tiling by plain search for the longest unmarked match."""
    test, text, covered = list(test), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(test)):
            for j in range(len(text)):
                n = 0
                while i + n < len(test) and j + n < len(text) and test[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        test[i:i + n], text[j:j + n] = [None] * n, [None] * n
        covered += n


def test_tiling_matches_plain_search():
    rng = random.Random(8)
    for _ in range(150):
        test = [rng.randrange(40) for _ in range(rng.randint(5, 30))]
        cut = rng.randint(0, len(test))
        text = [*test[cut:], *[rng.randrange(40) for _ in range(9)], *test[:cut]]
        assert decontamination.tiled_words(test, text, 5) == brute_tiles(test, text, 5)


def test_reordered_benchmark_items_are_caught(spark, docs):
    item = "The quick brown fox jumps over a lazy dog while seven small birds watch from the old fence"
    moved = "while seven small birds watch from the old fence, THE QUICK BROWN FOX jumps over a lazy dog"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id bigint, text string")
    rows = [(1, "x y z " + item), (2, moved), (3, item[:40]), (4, None), (5, "too short"), (6, "")]
    assert sorted({(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(rows), benchmark).collect()}) == [(1, 1), (2, 1)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs(rows), benchmark).collect()) == [3, 4, 5, 6]
    assert decontamination.contaminated(docs(rows), benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "mnoprst" for b in ("ala", "iro", "ude", "ento", "isk")]
    insult = lambda: "grob" + "l" + rng.choice(["ian", "er", "ing", "ed", "y"])
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=30)
        if i % 3 == 0:
            text[rng.randrange(30)] = insult()
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    table = docs(rows + [(1000, None), (1001, "")])
    marked = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(table, marked, row_filter="doc_id < 700")
    scored = {r.doc_id: r for r in toxicity.with_toxicity(table, model).collect()}
    right = [scored[i].toxic == (i % 3 == 0) for i in range(700, 900)]
    assert np.mean(right) > 0.95
    assert 0 <= scored[1000].toxicity == scored[1001].toxicity <= 1
    assert 0 <= toxicity.with_toxicity(table, toxicity.train_toxicity(table, marked.limit(0))).first().toxicity <= 1
