"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.collocations import collocations
from ledgerloom.llm.document_join import join_similar
from ledgerloom.llm.filter_audit import audit_filters, failed_filters
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_copies import near_copies
from ledgerloom.llm.perplexity import score_texts
from ledgerloom.llm.quality import ADDED, judge_quality
from ledgerloom.llm.sharding import write_shards
from ledgerloom.llm.tables import table
from ledgerloom.llm.token_files import encode_words, packed_with_end, read_tokens, write_tokens
from ledgerloom.llm.token_ids import decode_bytes, encode_bytes_bpe, read_ranks
from ledgerloom.llm.url_rules import UNWANTED_PHRASES, judge_urls, phrase_rule, site_rule
from ledgerloom.llm.vector_search import nearest
from ledgerloom.session import fresh_work_dir


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


SITE_RULES = [site_rule("allow", "org", "/"), site_rule("block", "example.org", "/es/"), site_rule("block", "example.org", "/en/1"),
              site_rule("allow", "com", "/fr/"), site_rule("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by site rules and unwanted phrases in their URL."""
    return judge_urls(table(spark, data_dir, "pages"), [*SITE_RULES, *(phrase_rule("block", p) for p in UNWANTED_PHRASES)])


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs, directly or through others."""
    return join_similar(table(spark, data_dir, "documents"), width=4, num=85, den=100)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix_sources(table(spark, data_dir, "documents"), weights=(5, 2, 1), repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


SHARDS = [f"shard-{k:03d}" for k in range(64)]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and read back which shard each is on."""
    docs, path = table(spark, data_dir, "documents"), fresh_work_dir(spark, "shards")
    write_shards(docs, ["doc_id"], SHARDS, path)
    return spark.read.schema(docs.drop("shard").schema.add("shard", "string")).parquet(path).select("doc_id", "shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(table(spark, data_dir, "documents")).select("doc_id", *ADDED)


def byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode_bytes(encode_bytes_bpe(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's word-piece ids to token files, read them back and describe them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = fresh_work_dir(spark, "token-files")
    write_tokens(encode_words(table(spark, data_dir, "documents"), vocabulary, packed_with_end(1)), path, end_id=None)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a word model learnt from four fifths of them."""
    return score_texts(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each language, in every order of the filters."""
    return audit_filters(failed_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")), "ABCDE")


def near_copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word runs, and the one to keep of each."""
    return near_copies(table(spark, data_dir, "documents"), width=4, num=80, den=100)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"), top=2000, least=100, longest=5)
