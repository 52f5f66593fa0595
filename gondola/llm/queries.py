"""Named queries over the text tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.alignment import Tables, alignment_scores, count_pairs, encode_twice
from gondola.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from gondola.llm.contexttree import score_texts
from gondola.llm.jaccard import jaccard_components
from gondola.llm.licences import scan_licences
from gondola.llm.lines import drop_repeated_lines
from gondola.llm.nearest import nearest_neighbours
from gondola.llm.quality import fit_quality, score_quality
from gondola.llm.records import read_records, write_records
from gondola.llm.toxicity import fit_toxicity, score_toxicity
from gondola.llm.warc import read_packages, write_packages
from gondola.llm.winnowing import contaminated_words
from gondola.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _page_number(urn: str) -> Column:
    return F.regexp_extract(urn, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record in ZIP packages and read the records back."""
    packages = write_packages(_table(spark, folder, "pages"), fresh_dir(spark, "archives"))
    return read_packages(packages).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"), "url")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("id") % 20 == 0, k=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their 4-word shingles."""
    return jaccard_components(_table(spark, folder, "documents"), n=4, percent=85)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each row's token ids, as little-endian 32-bit integers, and of its decoded bytes."""
    for batch in batches:
        ids = [row.values.to_numpy() for row in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again; digests show that both are exact."""
    encoder = BytePairEncoder.from_file(_tokenizer("byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), encoder), encoder)
    return decoded.mapInArrow(_id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 13-word passages of benchmark items; from 5 % on it counts as contaminated."""
    found = contaminated_words(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [row.values.to_numpy() for row in batch.column(2)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
            pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
        ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records and read the files back."""
    files = write_records(
        _table(spark, folder, "documents"), fresh_dir(spark, "records"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_records(files).mapInArrow(_id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _fold(parts: int) -> Column:
    """A document's fold: the checksum of its doc_id, as text, modulo parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document from 0 (junk) to 1 (prose); 0.5 and more is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by a model that learns from two folds of three."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(_fold(3) != 1))
    return score_toxicity(docs.select("doc_id", "text"), model, into="score").select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by models that learn from four folds of five."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer correspond to those of a sentence-piece model in every document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned, tables = encode_twice(_table(spark, folder, "documents"), *files), Tables.from_files(*files)
    return alignment_scores(aligned, count_pairs(aligned, tables), tables)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of 40 characters or more that five documents have in common; the texts as digests."""
    docs = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
