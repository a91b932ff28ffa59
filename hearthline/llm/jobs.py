"""Jobs that run each corpus operator with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    substr,
    to_json,
    when,
)

from hearthline.llm import quality, urls
from hearthline.llm.corpus import read_corpus_table, store
from hearthline.llm.decontamination import find_contamination
from hearthline.llm.languages import identify_languages, learn_languages
from hearthline.llm.licenses import scan_licenses
from hearthline.llm.near_duplicates import find_near_duplicates
from hearthline.llm.repeated_spans import remove_repeated_spans
from hearthline.llm.sentence_pieces import encode_documents
from hearthline.llm.sharding import ShardingConfig, assign_shards
from hearthline.llm.token_counts import count_tokens
from hearthline.llm.vocabularies import load_sentencepiece, load_word_pieces

# Allow and block rules for the crawl, by host and path prefix.
SITE_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)

# Phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ten-word windows of benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the URL blocklist."""
    rules = [(verdict, urls.SITE_ANCHOR + site) for verdict, site in SITE_RULES]
    rules += [(urls.BLOCK, pattern) for pattern in urls.UNWANTED_PATTERNS]
    pages = read_corpus_table(spark, data_dir, "pages")
    pattern = col("pattern")
    site = substr(pattern, lit(len(urls.SITE_ANCHOR) + 1))
    rule = when(pattern.startswith(urls.SITE_ANCHOR), site).alias("rule")
    verdicts = urls.filter_urls(pages, urls.create_rule_table(spark, rules))
    return verdicts.select("page_id", "host", "path", rule, "verdict", "pattern")


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens."""
    return count_tokens(
        _read_documents(spark, data_dir), load_word_pieces(vocabulary_path)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into clusters of exact and near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license mentions in each document using exact and fuzzy matching."""
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    scan_results = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("labels")).alias("labels"),
        "score",
        to_json("matches").alias("matches"),
    )


def sentence_piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_documents(
        _read_documents(spark, data_dir), load_sentencepiece(model_path)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics once per document and evaluate the base and prose policies."""
    metrics = store(quality.compute_quality_metrics(_read_documents(spark, data_dir)))
    return quality.apply_policy(metrics, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy",
        "failed_bits",
        _join_sorted_distinct(col("failed_rules")).alias("failed_rules"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quality rule's rejections and the effect of removing it from each policy."""
    metrics = store(quality.compute_quality_metrics(_read_documents(spark, data_dir)))
    return quality.ablate_rules(metrics, [quality.BASE_POLICY, quality.PROSE_POLICY])


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a manifest of shuffled shards balanced by byte size, with a checksum of each text."""
    return assign_shards(
        _read_documents(spark, data_dir), ShardingConfig(shards)
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def span_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text by removing sentence spans that occur earlier in the corpus."""
    deduplicated = remove_repeated_spans(_read_documents(spark, data_dir))
    return deduplicated.withColumn("removed", to_json("removed"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
