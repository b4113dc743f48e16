"""Values assigned to secret names are found in any form. All credentials are made up for the tests."""

import random

from logwarden.llm import secrets

PLAIN = ["password = hunter2", "password=hunter2", "pwd: CorrectHorseBatteryStaple", '"password" : "hunter2"', "password =hunter2"]


def test_short_values_and_packed_words(docs):
    rng = random.Random(5)
    key = lambda n=32: "".join(rng.choices("abcdef0123456789", k=n))
    packed = [key(), "AKIA" + "Q7" * 8, "ghp_" + "a1B2" * 9]
    rows = [(i, f"so {text} it is") for i, text in enumerate(PLAIN)]
    rows += [(50, f'{{"api_key":"{packed[0]}","id":"{packed[1]}","list":["x","{packed[2]}"],"secret":"s3cr;t"}}')]
    rows += [(100 + i, f'set token = "{key()}" here') for i in range(60)]
    rows += [(200 + i, f"order {rng.randrange(10 ** 15, 10 ** 16)} from user{i}.mail@example.com") for i in range(60)]
    rows += [(300 + i, f"your password: {w} be long, Author: Smith") for i, w in enumerate(["must", "should", "will"] * 10)]
    found = {}
    for r in secrets.find_secrets(docs(rows)).collect():
        found.setdefault(r.doc_id, set()).add(r.value)
    assert {i: found.get(i) for i in range(5)} == {i: {"CorrectHorseBatteryStaple" if i == 2 else "hunter2"} for i in range(5)}
    assert found[50] == {*packed, "s3cr;t"}
    assert set(found) == {*range(5), 50, *range(100, 160)}
