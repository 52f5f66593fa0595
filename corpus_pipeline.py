"""Clean a document collection for training and encode it: a chain of stages, each reading what the last one kept.

``run`` writes every stage's result as Parquet under the session's
checkpoint folder and gives it to the next stage.  All stages but the last
return the columns of their documents, whatever these are called.  An empty
table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.bpe import BytePairEncoder, encode_texts
from gondola.llm.jaccard import jaccard_components
from gondola.llm.quality import fit_quality, score_quality
from gondola.llm.stored import stored
from gondola.llm.toxicity import fit_toxicity, score_toxicity
from gondola.llm.winnowing import contaminated_words


def _new_name(docs: DataFrame) -> str:
    """A column name that docs does not have."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.5.

    Texts that are null, empty or too short for any sign of junk stay.
    """
    score = _new_name(docs)
    return score_quality(docs, fit_quality(docs), into=score).where(F.col(score) >= 0.5).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more; every third marked document is left for tests.

    Null and empty texts stay.
    """
    score = _new_name(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("crc32(cast(doc_id as string)) % 3 != 1")
    return score_toxicity(docs, fit_toxicity(docs, labels), into=score).where(F.col(score) < 0.7).drop(score)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates: 0.8 of their 5-word shingles in common.

    Rows without doc_id come after all others; which of them stays depends
    on their texts alone.  Of rows with the same doc_id, or with the same text
    and no doc_id, one stays.  Apart from that, texts without words are nobody's copies.
    """
    without_id = F.xxhash64(docs["text"]).bitwiseAND(2**62 - 1) + 2**62
    own_id = F.coalesce(docs["doc_id"].cast("long"), without_id)
    groups = stored(jaccard_components(docs.select(own_id.alias("doc_id"), "text"), n=5, percent=80), "groups")
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(copies, own_id == copies["doc_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    rows = kept.join(repeated, own_id == repeated["doc_id"], "left_semi").groupBy(own_id).agg(
        F.min_by(F.struct("*"), F.xxhash64(docs["text"])).alias("row"))
    return kept.join(repeated, own_id == repeated["doc_id"], "left_anti").union(rows.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which 5 % of the words or more are benchmark passages of 13 words.

    Every row is judged by its own text, also where rows share a doc_id or have none.
    """
    found = contaminated_words(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=13)
    bad = stored(found.where("n_hit > 0 and 20 * n_hit >= n_words").select("doc_id", "version"), "contaminated")
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["version"])
    return docs.join(bad, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document; null and empty texts have none."""
    return encode_texts(docs, BytePairEncoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", keep_prose),
    ("toxicity", drop_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
