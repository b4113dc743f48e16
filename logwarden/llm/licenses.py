"""License notices in documents, found by MinHash over overlapping windows.

Every two neighbouring five-word shingles make a window. A window's sketch has
``BANDS`` one-row bands, each the smallest of its shingles under another hash
order; windows that share a band with a window of a template retrieve that template.
A window inside a copied notice equals a template window and is always
retrieved; one that shares only one of its two shingles with the template is missed with
probability 2^-BANDS. The retrieved template is then checked by the exact share
of its shingles found around the window. Everything is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS, BANDS = 5, 10
MASKS = [(band * 0x9E3779B97F4A7C15) % 2 ** 64 - 2 ** 63 for band in range(1, BANDS + 1)]

# Standard notices by which works state their license.
TEMPLATES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the"
     " License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
     " associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"
     " provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
     " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Names of licenses as one-line statements give them, after "licensed under" and the like.
NAMES = [
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"), ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"), ("BSL-1.0", "the Boost Software License 1.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
]
# Identifiers that follow "SPDX-License-Identifier:".
IDENTIFIERS = [
    "0BSD", "AGPL-3.0", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CDDL-1.0",
    "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0",
    "Unlicense", "Zlib",
]
# Creative Commons licenses: the elements of a license in its short and its full name.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _elements, _name in _COMMONS.items():
    for _version in ("2.0", "3.0", "4.0"):
        _license = f"CC-{_elements}-{_version}"
        IDENTIFIERS.append(_license)
        NAMES += [(_license, f"CC {_elements} {_version}"), (_license, f"a Creative Commons {_name} {_version}"),
                  (_license, f"the Creative Commons {_name} {_version}")]
TEMPLATES += [(_license, f"{_verb} under {_name}") for _license, _name in NAMES
              for _verb in ("licensed", "released", "distributed", "available")]
TEMPLATES += [(_license, f"SPDX-License-Identifier: {_license}") for _license in IDENTIFIERS]
# The GNU licenses share their notices but for name and version; without a version the family is all that is stated.
for _family, _name, _versions in [("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                  ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]:
    _short = f"licensed under the GNU {_name} Public License"
    _long = (f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as"
             " published by the Free Software Foundation")
    TEMPLATES += [(_family, _short), (_family, _long)]
    for _version in _versions:
        _license = f"{_family}-{_version}" + ".0" * ("." not in _version)
        TEMPLATES += [(_license, f"{_short}, version {_version}."), (_license, f"{_short} v{_version}"),
                      (_license, f"{_long}, version {_version} of the License"),
                      (_license, f"{_long}, either version {_version} of the License")]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five lower-cased words, in order; shorter texts have none.

    The tag before an SPDX identifier counts as five words, so one-word identifiers fill a run too.
    """
    tagged = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("spdx-license-identifier:"), F.lit("spdx license identifier stated here "))
    words = F.filter(F.split(tagged, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]))
    # the one-element array computes the words once for all that follows
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= WORDS, hashed(w)).otherwise(
        F.array().cast("array<bigint>")))[0]


def band_value(a: Column, b: Column, band: int) -> Column:
    return F.least(a.bitwiseXOR(F.lit(MASKS[band])), F.coalesce(b, a).bitwiseXOR(F.lit(MASKS[band])))


def template_bands(spark: SparkSession, templates=None) -> DataFrame:
    """Per band value of each template window the template: ``band, value, license, size, parts``."""
    listed = spark.createDataFrame(templates or TEMPLATES, "license string, _text string")
    windows = listed.select("license", shingles(F.col("_text")).alias("parts")).select(
        "license", "parts", F.explode(F.arrays_zip("parts", F.slice("parts", 2, 10 ** 6).alias("next"))).alias("_w"))
    last = F.col("_w.next").isNull() & (F.size("parts") > 1)  # the last shingle already has its window
    return windows.where(~last).select("license", F.array_distinct("parts").alias("parts"), F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), band_value(F.col("_w.parts"), F.col("_w.next"), b).alias("value"))
        for b in range(BANDS)])).alias("_b")).select("_b.band", "_b.value", "license", "parts").distinct()


def license_notices(docs: DataFrame, templates=None, containment: float = 0.8) -> DataFrame:
    """One row per document and license it states: ``doc_id, license, containment, at_word``.

    ``containment`` is the largest share of a template's shingles found
    together and ``at_word`` where the first such place begins. Of the templates
    that one place resembles, only the one with most shingles there counts, so a
    notice isn't taken for that of a sibling license. Whole texts
    are scanned; NULL, empty and short texts state nothing. Templates are a short
    list of ``(license, text)`` and are sent to all executors.
    """
    bands = template_bands(docs.sparkSession, templates)
    known = [set() for _ in range(BANDS)]
    longest = 0
    for row in bands.collect():
        known[row["band"]].add(row["value"])
        longest = max(longest, len(row["parts"]))
    hit = lambda a, b: reduce(lambda x, y: x | y, [band_value(a, b, k).isin(*known[k]) for k in range(BANDS)])
    hashed = docs.select("doc_id", shingles(F.col("text")).alias("_h"))
    flags = F.zip_with("_h", F.slice("_h", F.lit(2), F.greatest(F.size("_h"), F.lit(1))), hit)
    places = F.filter(F.transform(flags, lambda f, i: F.when(f, i)), lambda i: i.isNotNull())
    first = F.greatest(F.col("_at") - longest, F.lit(0))
    near = (hashed.select("doc_id", "_h", F.explode(places).alias("_at"))
            .select("doc_id", "_at", F.get("_h", F.col("_at")).alias("_a"), F.get("_h", F.col("_at") + 1).alias("_b"),
                    F.slice("_h", first + 1, F.lit(2 * longest + 2)).alias("_near")))
    keyed = near.select("doc_id", "_at", "_near", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), band_value(F.col("_a"), F.col("_b"), b).alias("value"))
        for b in range(BANDS)])).alias("_k"))
    # the stretch in which a copy of this template around the place must lie
    begin = F.greatest(F.least("_at", F.lit(longest)) - F.size("parts"), F.lit(0))
    shared = F.size(F.array_intersect("parts", F.slice("_near", begin + 1, 2 * F.size("parts") + 2)))
    fit = F.struct(shared.alias("shared"), (shared / F.size("parts")).alias("share"), "license")
    best = F.array_max("_fits")
    return (keyed.select("doc_id", "_at", "_near", "_k.band", "_k.value").join(F.broadcast(bands), ["band", "value"])
            .select("doc_id", "_at", F.xxhash64("_near").alias("_text"), fit.alias("_fit")).where(F.col("_fit.share") >= containment)
            .groupBy("doc_id", "_at", "_text").agg(F.collect_set("_fit").alias("_fits"))
            .select("doc_id", "_at", F.explode(F.filter("_fits", lambda f: (f["shared"] == best["shared"]) & (
                f["share"] == best["share"]))).alias("_fit"))
            .groupBy("doc_id", "_fit.license").agg(F.max("_fit.share").alias("containment"), F.min("_at").alias("at_word")))
