"""From raw documents to token ids: the corpus operators one after another.

Each stage takes the documents that the one before it left. All but the last return documents with
the columns they got; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.document_join import similar_rows
from ledgerloom.llm.mixing import mix_sources, taken_texts
from ledgerloom.llm.passages import remove_passages
from ledgerloom.llm.quality import judge_quality
from ledgerloom.llm.token_ids import encode_bytes_bpe, read_ranks
from ledgerloom.session import written_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs).filter("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same text keep the one with the smallest id; of equal rows, one.

    Documents without an id or a text are kept, and so is another text under the id of a dropped one.
    """
    joined = similar_rows(docs, width=5, num=80, den=100)
    others = written_table(joined.filter("doc_id <> component_id").select("row").distinct(), "near-copies")
    first = docs.join(others, F.xxhash64(docs["doc_id"], docs["text"]) == others["row"], "left_anti").select(*docs.columns)
    return first.dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too."""
    return remove_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole, repeated or cut texts until every source has its share of the words."""
    return taken_texts(mix_sources(docs, weights=(5, 2, 1), repeats=3)).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text with the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return encode_bytes_bpe(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate documents", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each result written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
