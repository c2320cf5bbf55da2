"""From raw documents to token ids: languages, near-duplicates, benchmark items, personal data, tokens.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame,
which is stored and read again as the next stage's ``docs``.  All but the last return the columns
of ``docs``.  An empty table passes through every stage as an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.llm.byte_bpe import encode_texts
from inboxsweep.llm.common import drop_ids, stored
from inboxsweep.llm.decontamination import without_items
from inboxsweep.llm.languages import identify, learn
from inboxsweep.llm.near_duplicates import without_near_duplicates
from inboxsweep.llm.personal_data import redact


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in any language, by those labelled in ``lang``: only texts without letters go."""
    model = learn(docs)
    if model.languages:
        rejected = identify(docs, model).where("language = 'und'")
    else:  # without labels nothing is told apart but letters
        rejected = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select(F.col("doc_id").alias("id"))
    return drop_ids(docs, stored(rejected.where("id is not null").select("id").distinct(), "rejected"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, token_ids)`` of all documents, by the rank file in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks).select(F.col("id").alias("doc_id"), "token_ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_items", drop_benchmark_items),
    ("personal_data", hide_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
