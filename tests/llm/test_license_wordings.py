"""Statements of licenses in their usual wordings. The texts around them are made up."""

import pytest

from logwarden.llm import licenses


def found(docs, rows):
    return sorted((r.doc_id, r.license) for r in licenses.license_notices(docs(rows)).collect())


def test_every_listed_wording_is_found_inside_other_text(docs):
    rows = [(i, f"notes {i} on the build of part {i}\n{text}\nfiller{i} words follow here {i}") for i, (_, text) in enumerate(licenses.TEMPLATES)]
    assert found(docs, rows) == [(i, license) for i, (license, _) in enumerate(licenses.TEMPLATES)]


@pytest.mark.parametrize("text, license", [
    ("This project is licensed under the MIT License - see the file", "MIT"),
    ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("/* SPDX-License-Identifier: MIT */", "MIT"), ("SPDX-License-Identifier: MIT-0", "MIT-0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This project is licensed under the GNU General Public License v3.0", "GPL-3.0")])
def test_usual_wordings(docs, text, license):
    assert found(docs, [(1, text), (2, "licensed under other terms than the MIT folks do"), (3, None), (4, "")]) == [(1, license)]


def test_empty_table_and_one_very_long_text(docs):
    assert found(docs, []) == []
    assert found(docs, [(1, "word " * 300_000 + "released under the ISC license")]) == [(1, "ISC")]
