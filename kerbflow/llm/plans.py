"""Predefined plans that run the corpus operators on a directory of tables.

Each plan is a function of ``(spark, data_dir)`` that applies one operator to a whole table. The directory contains
``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.

Plans that can be expressed in SQL have a matching constant with a DuckDB reference query for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from kerbflow.llm.decontamination import flag_contamination
from kerbflow.llm.jaccard_join import link_documents
from kerbflow.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from kerbflow.llm.main_text import extract_main_text
from kerbflow.llm.mixing import build_mixing_schedule
from kerbflow.llm.personal_data import find_personal_data, train_span_model
from kerbflow.llm.personal_spans import KINDS
from kerbflow.llm.sharding import assign_shards
from kerbflow.llm.token_store import read_tokens, write_tokens
from kerbflow.llm.top_k import quantise, top_inner_products
from kerbflow.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from kerbflow.workspace import materialize, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Output directory for token files. Defaults to a new directory under ``spark.checkpoint.dir``.
TOKEN_FOLDER_CONF = "spark.kerbflow.tokenFolder"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split for language ID, or null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Train a language ID model on the documents' labels, excluding held-out documents and null IDs."""
    return train_language_model(documents.filter(~is_held_out()))


def store_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a new token store, read it back, and return each document's offset, token count and checksum."""
    spark = documents.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF, None) or scratch_folder(
        spark, "tokens"
    )
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(documents, output_dir, tokenizer_file, END_OF_DOCUMENT)
    tokens_df = read_tokens(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = coalesce(is_held_out(), lit(False)).alias("held_out")
    predictions_df = identify_languages(documents, learn_languages(documents))
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity of at least 75% on five-word shingles, and label connected components."""
    return link_documents(read_table(spark, data_dir, "documents"), width=5, percent=75)


GROUP_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id AND other != one) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token IDs and return a per-document summary of the stored tokens."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def schedule_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule that rebalances sources, with a token budget equal to the corpus size."""
    return build_mixing_schedule(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating identical texts where capacity allows."""
    doc_stats_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) + 1 AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    return assign_shards(
        materialize(doc_stats_df), "text_hash", "doc_id", shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using DOM paths selected by voting across pages from the same host."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings in steps of 1/64 and find the top 20 neighbours by inner product for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives, with duplicates as revisit records, and read back a summary."""
    output_dir = scratch_folder(spark, "archives")
    write_packages(
        read_table(spark, data_dir, "pages"), output_dir, least_revisit_bytes=1000
    )
    return read_records(read_index(list_packages(spark, output_dir))).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS largest,
           strlen(payload) >= 1000 AND page_id != largest AS revisits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
FROM payloads
"""


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data and return each document's base span counts, base span digest and full span list."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = find_personal_data(documents, train_span_model(documents))

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "*", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
