"""Every disguise that can be rewritten is found. All identifiers are made up for the tests."""

import random
import re

from logwarden.llm.personal_data import SPELLED, identifiers, personal_data, personal_spans, rewrite


def found(text):
    return [(k, text[a:b], d) for k, a, b, d in personal_spans(text)]


def test_every_disguise_is_rewritten():
    spelled = "one nine two dot one six eight dot one dot two five"
    for kind, disguised in [("phone", "plus 49 170 5551234"), ("phone", "+49 170 one two 34 567"),
                            ("ip", "१९२.१६८.१.२"), ("ip", spelled)]:
        assert found(f"now {disguised} is used") == [(kind, disguised, True)]


def test_letters_that_only_match_when_case_is_ignored():
    """Old and dotless letters in spelled digits, in made-up texts."""
    alike = {letter: [c for c in map(chr, range(0x30000)) if re.fullmatch(letter, c, re.IGNORECASE)]
             for letter in set("".join(SPELLED))}
    for word, digit in SPELLED.items():
        for place, letter in enumerate(word):
            for other in alike[letter]:
                assert rewrite(f"{word[:place]}{other}{word[place + 1:]}")[0] == digit


def test_plain_spans_follow_the_patterns():
    """Random strings of telling characters against one regular expression per kind."""
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("+@.-0123459 ()aé%", k=40))
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) <= 255 for n in m[0].split("."))]
        phone = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        found = list(identifiers(text))
        assert [s[1:] for s in found if s[0] != "card"] == email + ip + phone


def test_empty_table(spark, docs):
    empty = docs([])
    assert empty.select(personal_data(empty)).collect() == []
