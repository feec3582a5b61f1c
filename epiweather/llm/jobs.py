"""The corpus operators applied to a folder of tables: ``job(spark, tables_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding)
as Parquet. Labelled documents whose hashed id falls in a held-out share are never
learned from, so their results can be compared with their labels.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweather.llm.byte_pairs import decode_ids, encode_texts
from epiweather.llm.fluency import score_fluency
from epiweather.llm.language import predict_language
from epiweather.llm.manifest import merkle_manifest
from epiweather.llm.mixing import mix_sources, word_count
from epiweather.llm.near_duplicates import near_duplicate_groups
from epiweather.llm.packing import pack_sequences, token_pieces
from epiweather.llm.phrases import collocations
from epiweather.llm.quality import judge_quality
from epiweather.llm.repeated_lines import drop_repeated_lines
from epiweather.llm.toxicity import score_toxicity
from epiweather.llm.vector_duplicates import vector_groups
from epiweather.llm.web_archives import read_archives, write_archives
from epiweather.session import materialize, work_dir

TOXIC_FROM = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the word-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(of: int, remainder: int) -> Column:
    hashed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return F.pmod(hashed, F.lit(of)) == remainder


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(materialize(docs, "sizes"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def archive_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = archive_dir or work_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~_held_out(3, 1))
    scored = score_toxicity(docs, labels)
    return scored.select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of 4,096, with a checksum of their ids."""
    packed = packed_pieces(table(spark, tables_dir, "documents"), tokenizer_file)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with their ids and their places in sequences.

    Read by ``offset``, the ``ids`` of a ``sequence_id`` are the sequence. Every row of
    ``docs`` is packed, also repeated ones.
    """
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer())
    # Written with their numbers, so that these stay the same in both uses.
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    places = pack_sequences(pieces.select("_row", "length")).drop("length")
    return pieces.join(places, "_row").drop("_row")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    predicted = predict_language(docs, docs.where(~_held_out(5, 0)))
    return predicted.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals and verdict of every document, with cutoffs per language."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.col("lang").alias("stratum"))
    return judge_quality(docs, table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good")))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all."""
    return score_fluency(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document, and a digest of what stays."""
    docs = drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return vector_groups(table(spark, tables_dir, "embeddings"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    tokenizer = tokenizer_file or default_tokenizer("byte_bpe_50k.json")
    encoded = encode_texts(table(spark, tables_dir, "documents"), tokenizer)
    listed = encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "listed": F.array_join(F.col("ids").cast("array<string>"), ",")})
    ids = listed.select("doc_id", "n_tokens", _digest("listed").alias("ids_sha256"), "ids")
    return decode_ids(ids, tokenizer).select("doc_id", "n_tokens", "ids_sha256", _digest("text").alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most surprising frequent phrases of each language."""
    return collocations(table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of all documents, checked on a copy in which some lost their capitals.

    In the copy, each document whose hashed id divides by five is lower-cased (A-Z).
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(F.coalesce(_held_out(5, 0) & F.col("doc_id").isNotNull(), F.lit(False)), lowered).otherwise(F.col("text"))
    return merkle_manifest(table(spark, tables_dir, "documents"), received)
