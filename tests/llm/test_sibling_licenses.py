"""Notices of licenses that share most of their words."""

from logwarden.llm import licenses


def test_sibling_licenses_are_told_apart(docs):
    header = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by"
              " the Free Software Foundation{}").format
    short = "This work is licensed under the GNU General Public License, version {}.".format
    texts = {"GPL-2.0": header("General", ", either version 2 of the License"), "GPL-3.0": header("General", ", either version 3 of the License"),
             "LGPL-3.0": header("Lesser General", ", either version 3 of the License"),
             "LGPL-2.1": header("Lesser General", "; either version 2.1 of the License"),
             "AGPL-3.0": header("Affero General", ", either version 3 of the License"), "GPL": header("General", ".")}
    rows = [*texts.values(), short(2), short(3), header("General", "; version 2 of the License"),
            texts["GPL-2.0"] + " or later. " + texts["LGPL-3.0"]]
    want = [*texts, "GPL-2.0", "GPL-3.0", "GPL-2.0", "GPL-2.0", "LGPL-3.0"]
    ids = [*range(len(rows)), len(rows) - 1]
    assert sorted((r.doc_id, r.license) for r in licenses.license_notices(docs(list(enumerate(rows)))).collect()) == sorted(zip(ids, want))
