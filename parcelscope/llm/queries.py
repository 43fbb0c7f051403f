"""The operators with their production parameters, over a folder of Parquet
tables (``documents``, ``pages``, ``labels``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (byte_bpe, decontamination, jaccard_join, lexical_search, licenses,
                             mixing, quality, secrets_scan, token_files, tokens, toxicity, url_filter)
from parcelscope.session import new_work_folder

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
ID_KIND = "<u2"  # its 49,408 ids fit into 16 bits
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    The last number in a URL's path names the document the page shows, whose
    quality label is the page's outcome.
    """
    pages = _table(spark, folder, "pages")
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[^0-9/][^/]*)?/?$', 1) as long)")
    outcomes = (pages.select("page_id", number.alias("doc_id"))
                .join(_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")),
                      "doc_id").where("good IS NOT NULL"))
    return url_filter.judge_urls(pages, outcomes, URL_RULES)


def encoded(spark: SparkSession, docs: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Write all documents as token files and describe what the files hold:
    each document's first place, token count and checksum.

    Documents are sorted by the columns of ``order``, or else by id.
    """
    path = new_work_folder(spark, "token-files")
    ids = tokens.token_ids(docs, tokens.read_vocabulary(VOCABULARY), END_ID, ID_KIND, order)
    token_files.write_token_files(ids, path, ID_KIND, order or ("doc_id", "ids"))
    return token_files.read_token_files(spark, path, with_ids=False)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, described document by document."""
    return encoded(spark, _table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with their families."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether it is worth keeping."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    return quality.judge_quality(docs, model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted",
                         "sentences")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    def joined(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    kinds = ", ".join(f"'{k}'" for k in secrets_scan.BASE_KINDS)
    base = f"filter(secrets, s -> s.kind IN ({kinds}))"
    return secrets_scan.scan_secrets(_table(spark, folder, "documents")).selectExpr(
        "doc_id", *(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long) AS n_{k}"
                    for k in secrets_scan.BASE_KINDS),
        f"sha2({joined(base)}, 256) AS base_sha256", f"{joined('secrets')} AS spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by similarities of at least 80 %."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of every document, in training order."""
    return mixing.mix_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "positions",
    ).orderBy(F.try_element_at("positions", F.lit(1)), "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers or names."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.top_documents(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level tokens, and the text decoded from them, as
    digests."""
    ranks = byte_bpe.read_ranks(BYTE_RANKS)
    coded = byte_bpe.byte_tokens(_table(spark, folder, "documents"), ranks)
    return byte_bpe.byte_texts(coded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
