"""The corpus operators applied to whole stored tables, each a function (spark, tables_dir) -> DataFrame.

Texts and spans are returned as digests, so that results of any size can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import alignment, decontaminate, jaccard, language, packing, quality, secrets, simhash, substrings, urls, wavelet
from sensorflow.session import new_work_dir
from sensorflow.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages that stand anywhere else are removed."""
    left = substrings.remove_repeats(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    measured = quality.text_measures(docs, columns=["doc_id", "lang"])
    judged = quality.judge(measured, quality.choose_cutoffs(measured, labels))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest doc_id it is linked to."""
    linked = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return linked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontaminate.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                                        columns=["doc_id"])
    items = F.array_sort(F.array_distinct("hits.item"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts per known pattern and every span."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of each piece of each document, in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; held_out marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    found = language.identify(docs, language.learn(docs.where(fold != 1)), columns=["doc_id"])
    held_out = F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 3 == 1
    return found.select("row.doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to searchable shards and read each document back."""
    path = f"{new_work_dir(spark, 'token-shards')}/ids"
    wavelet.write_shards(read_table(spark, tables_dir, "documents"), path)
    return wavelet.read_documents(spark, path)


#: Action, host and path: a country domain is blocked or allowed but for some folders.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages"), rules, columns=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    found = alignment.align(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("n_ngrams", "n_shingles")
