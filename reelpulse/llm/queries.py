"""Corpus jobs over a folder of tables, each a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import new_folder, read_table
from reelpulse.llm.langid import fit_models, identify_languages
from reelpulse.llm.licenses import scan_licenses
from reelpulse.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest
from reelpulse.llm.mixing import mix_documents, quality_domains
from reelpulse.llm.neighbours import nearest_neighbours
from reelpulse.llm.ngrams import score_texts
from reelpulse.llm.packing import pack_documents
from reelpulse.llm.periodic import collapse_runs
from reelpulse.llm.pii import BASE_KINDS, KINDS, find_personal_data
from reelpulse.llm.quality import quality_verdicts
from reelpulse.llm.simhash import near_duplicate_groups
from reelpulse.llm.substrings import remove_repeats
from reelpulse.llm.warc import page_records, read_archives, write_archives

TARGET_SHARES = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer of the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to archives without repeated payloads, as their records read back."""
    folder = new_folder(spark, "archives")
    write_archives(page_records(read_table(spark, root, "pages")), folder)
    columns = "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    page = lambda c: F.regexp_extract(c, r"page:(-?\d+)", 1)
    return read_archives(spark, folder, columns).select(
        page("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).cast("long").alias("refers_to"),
    )


def _joined_spans(spans: Column) -> Column:
    """Spans as kind:start:end, by kind in their usual order and then by start."""
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["stop"], s["kind"]))
    named = F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
    return F.array_join(named, ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined_spans(F.col("base")), 256).alias("base_sha256"),
        _joined_spans(F.concat("base", "added")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to read each document so that good, poor and toxic text reach their target shares."""
    labels = quality_domains(read_table(spark, root, "labels"))
    mix = mix_documents(read_table(spark, root, "documents"), labels, TARGET_SHARES)
    shares = [F.get("posterior", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(TARGET_SHARES)]
    return mix.select(F.col("id").alias("doc_id"), "tokens", *shares, "rate", "copies")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = identify_languages(docs, fit_models(docs.where(~held_out).select("text", "lang")))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document with the most often repeated one, and digests of all runs and of the text without them."""
    order = lambda r: F.struct((-r["length"] / r["period"]).alias("x"), r["start"], r["period"], r["length"].alias("length"))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    top = F.array_min(F.transform("runs", order))
    found = collapse_runs(docs).withColumn("top", top)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def checked_manifest(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """The manifest of documents, and whether the copy that was received still leads to its root.

    ``received`` gives the columns that may differ in the copy.
    """
    copy = leaf_digest([received.get(c, F.col(c)) for c in MANIFEST_COLUMNS])
    found = dataset_manifest(docs, MANIFEST_COLUMNS, more={"received": copy})
    return found.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word model of four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    scores = score_texts(read_table(spark, root, "documents"), ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
