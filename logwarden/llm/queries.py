"""Each operation applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    personal_data,
    secrets,
    segmentation,
    token_counts,
    toxicity,
    warc,
)
from logwarden.sources.session import new_run_folder
from logwarden.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that documents carry."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out of training to measure it."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels"), row_filter=~held_out)
    return toxicity.with_toxicity(docs, model, "score", "toxic").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in documents."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of plain identifiers, their digest, and all spans as text."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(docs).alias("_found"))
    plain = F.filter("_found", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("_found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What a reader recovers from the formatted conversations, as sizes and digests."""
    turns = chat_format.parse(F.col("formatted"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: chat_format.unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    read = chat_format.format_conversations(conversations).select(
        "conv_id", "formatted", turns.alias("_turns"), F.array_join(masked, "").alias("_trained"))
    return read.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_trained").cast("bigint").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best piece sequences of every document, and whether the best decodes to its text.

    Pieces write blanks as ``▁``, so that character reads back as a blank.
    """
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), segmentation.encoding(docs).alias("_e")).select(
        "doc_id", "_text", "_e.*")
    same = segmentation.decoding(found) == F.translate("_text", segmentation.SPACE, " ")
    return found.withColumn("round_trip", same).drop("_text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4096 tokens."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                       token_counts.token_count(docs).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC records, written to archives, made seekable and read back.

    A response's size and digest are those of the payload found in the archive, a
    revisit's are what its headers say about the payload it refers to.
    """
    archives = new_run_folder(spark, "warc")
    warc.write_archives(warc.page_records(_table(spark, folder, "pages")), f"{archives}/compressed_whole")
    read = warc.read_records(warc.normalise_archives(spark, f"{archives}/compressed_whole", f"{archives}/seekable"))
    page = lambda identity: F.regexp_extract(identity, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    stored = F.col("record_type") == "response"
    return read.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
