"""Secrets in documents, with false alarms removed by a random forest.

Every long word with digits is a candidate, and so is every value assigned to a
secret-sounding name, however short or plain. Some candidates carry their own label:
published credential formats and assignments to secret-sounding names are secrets,
while addresses, numbers, dates, links and ordinary words aren't. A forest trained on such
labelled findings judges all candidates by length, character transitions,
dictionary coverage, path characters and the neighbouring words, never by the
formats themselves. Everything is built-in functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.sources.session import cut_lineage

LEAST = 12  # characters of a candidate without a secret's name
NAMES = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api_?key|access_?key|credential|auth(?!or))"
# Prefixes of published credential formats.
FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^AIza[A-Za-z0-9_-]{35}|^sk_live_|^glpat-"
# The same formats anywhere in a word.
INSIDE = (r"(?<![A-Za-z0-9])((?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]+"
          r"|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]+|glpat-[A-Za-z0-9_-]+)")
# A name, a sign of assignment (but not the colon of a link) and a value, which ends with its quotes or at a separator.
ASSIGNED = (r"""([A-Za-z_][A-Za-z0-9_.-]{0,39})[\\"']{0,3}[=:]+>?(?!//)\\?("[^"]+|'[^']+|[^"'\\,;&{}]+)""")
ORDINARY = r"^[A-Z]?[a-z]+$"
HARMLESS = r"^[0-9.,:/() +-]+$|@|^https?:|^www\.|^[0-9]{4}-[0-9]{2}-[0-9]{2}|\.(html?|png|jpe?g|pdf|txt)$"
# Words that mark placeholders and ordinary compounds.
DICTIONARY = "example|sample|dummy|test|changeme|password|secret|your|user|name|file|image|page|version|release|index|the|and|ing|tion"
FEATURES = ["length", "transitions", "digits", "capitals", "distinct_share", "dictionary", "path", "named", "neighbour"]


def candidates(docs: DataFrame) -> DataFrame:
    """Long words with a digit and values of secret names: ``doc_id, at_word, before, word, after, name, value``.

    ``name`` and ``value`` are the sides of an assignment such as ``name=value``
    or ``name = value``; without one the name is empty. A word with several
    assignments or known formats, such as JSON without blanks, gives one
    row for each. ``before`` holds two words. Punctuation around the value is dropped.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    long = lambda w: (F.octet_length(w) >= LEAST) & w.rlike("[0-9]")
    sign = lambda w: w.endswith("=") | w.endswith(":") | w.endswith("=>")
    joined = lambda i: F.concat_ws(" ", F.get("_w", i - 2), F.get("_w", i - 1))
    named = lambda w, i: (((w.contains("=") | w.contains(":")) & F.concat_ws(" ", F.get("_w", i - 1), w).rlike(NAMES))
                          | (sign(F.get("_w", i - 1)) & joined(i).rlike(NAMES)))
    found = F.filter(F.transform("_w", lambda w, i: F.when(long(w) | named(w, i), F.struct(
        i.alias("at_word"), F.array(*[F.get("_w", i + k) for k in (-2, -1, 0, 1)]).alias("near")))),
        lambda f: f.isNotNull())
    rows = docs.select("doc_id", words.alias("_w")).select("doc_id", F.explode(found).alias("_f")).select("doc_id", "_f.*")
    near = lambda step: F.coalesce(F.get("near", F.lit(2 + step)), F.lit(""))
    word = F.col("word")
    parts = r"""^[^A-Za-z0-9]*(?:([A-Za-z_.-]{1,40})[=:]["']?)?(.*?)[^A-Za-z0-9/+=]*$"""
    # the name stands before the word, with the sign after the name or in front of the value
    assigned = F.when(word.rlike("^[=:]"), F.regexp_extract("before", r"([A-Za-z0-9_.-]{1,40})[\"']*$", 1)).otherwise(
        F.regexp_extract("before", r"([A-Za-z0-9_.-]{1,40})[^A-Za-z0-9_.-]*[=:]>?$", 1))
    pair = lambda name, value: F.struct(name.alias("name"), value.alias("value"))
    trimmed = lambda v: F.when(v.rlike("^[\"']"), F.regexp_replace(v, r"""^["']|\\+$""", "")).otherwise(
        F.regexp_replace(v, r"[).:?\]>]+$", ""))
    inner = F.zip_with(F.regexp_extract_all(word, F.lit(ASSIGNED), 1), F.regexp_extract_all(word, F.lit(ASSIGNED), 2),
                       lambda name, value: pair(name, trimmed(value)))
    formats = F.transform(F.regexp_extract_all(word, F.lit(INSIDE), 1), lambda v: pair(F.col("_assigned"), v))
    worth = lambda f: f["value"].rlike("[A-Za-z0-9]") & (f["name"].rlike(NAMES) | (
        (F.length(f["value"]) >= LEAST) & f["value"].rlike("[0-9]")))
    whole = pair(F.coalesce(F.nullif(F.regexp_extract(word, parts, 1), F.lit("")), F.col("_assigned")),
                 F.regexp_extract(word, parts, 2))
    listed = (rows.select("doc_id", "at_word", F.concat_ws(" ", near(-2), near(-1)).alias("before"), near(0).alias("word"),
                          near(1).alias("after"))
              .withColumn("_assigned", assigned).withColumn("_inner", F.filter(inner, worth)))
    other = F.filter(formats, lambda f: ~F.exists("_inner", lambda g: g["value"].contains(f["value"])))
    return (listed.withColumn("_inner", F.array_distinct(F.concat("_inner", other)))
            .withColumn("_inner", F.when(F.size("_inner") > 0, F.col("_inner")).otherwise(F.filter(F.array(whole), worth)))
            .select("doc_id", "at_word", "before", "word", "after", F.explode("_inner").alias("_p"))
            .select("doc_id", "at_word", "before", "word", "after", "_p.name", "_p.value"))


def features(found: DataFrame) -> DataFrame:
    """Adds the columns of ``FEATURES``."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / size
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[^A-Za-z0-9]", "-"), "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"), "transitions": (F.length(classes) - 1) / size,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "distinct_share": F.size(F.array_distinct(F.split(F.substring(value, 1, 200), ""))) / F.least(size, F.lit(200)),
        "dictionary": share(f"(?i){DICTIONARY}"), "path": share(r"[/\\.@:]"),
        "named": flag(F.col("name").rlike(NAMES)),
        "neighbour": flag(F.concat_ws(" ", "before", "after").rlike(NAMES))})


def format_label() -> Column:
    """1 for values with a published credential format or a secret's name, 0 for plainly harmless ones, else NULL."""
    secret = F.col("value").rlike(FORMATS) | F.col("name").rlike(NAMES)
    harmless = F.col("value").rlike(HARMLESS) | (~F.col("value").rlike("[0-9].*[0-9]"))
    ordinary = F.col("value").rlike(ORDINARY)  # as in "the password: it must be long"
    return F.when(ordinary, 0.0).when(secret, 1.0).when(harmless, 0.0)


def train_forest(findings: DataFrame, rows: int = 20_000, trees: int = 20) -> RandomForestClassificationModel | None:
    """Fit on at most ``rows`` labelled findings (candidates with a ``label``), half of each kind.

    Gives None when one of the two kinds is missing.
    """
    labelled = features(findings.where(F.col("label").isNotNull())).select("label", *FEATURES)
    kinds = [labelled.where(F.col("label") == k).orderBy(F.xxhash64(*FEATURES)).limit(rows // 2) for k in (0.0, 1.0)]
    sample = cut_lineage(kinds[0].unionByName(kinds[1]))
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=6, seed=11).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(sample))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per candidate judged a secret: ``doc_id, at_word, name, value, score``.

    ``findings`` are reviewed candidates with a ``label`` of 0 or 1; without
    them the documents' own candidates are labelled by :func:`format_label`.
    Whole texts are searched; NULL and empty texts have no candidates. If the
    findings hold only one kind, no forest can be trained and the
    format labels decide.
    """
    found = candidates(docs)
    forest = train_forest(found.withColumn("label", format_label()) if findings is None else findings)
    scored = features(found)
    if forest is None:
        scored = scored.withColumn("score", F.coalesce(format_label(), F.lit(0.0)))
    else:
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(scored)).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "at_word", "name", "value", "score")
