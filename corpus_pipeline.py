"""Pipeline that converts raw documents into training-ready token ids.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
accepts an empty DataFrame, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.corpus import read_corpus_table
from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.languages import filter_by_language_confidence, learn_languages
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.repeated_spans import strip_repeated_spans
from hearthline.llm.sentence_pieces import encode_documents
from hearthline.llm.vocabularies import load_sentencepiece
from hearthline.sources.files import join_path, exists, written_once
from hearthline.sources.workspace import resolve_output_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    Texts without letters, including null and empty texts, are dropped. A missing label does not
    cause a document to be dropped.
    """
    return filter_by_language_confidence(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest non-null id per cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove sentence spans that also occur under a lower id, and drop documents left empty.

    Null and empty input texts pass through unchanged. Duplicate rows are not matched against
    each other.
    """
    return strip_repeated_spans(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with the model in ``$TOKENIZER_DIR``. A null text produces no tokens."""
    return encode_documents(docs, load_sentencepiece())


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each output as Parquet, and return the final output.

    Rerun with the same ``output_dir`` to resume after the last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join_path(output_root, name)
        if not exists(spark, path):
            with scratch_scope(spark), written_once(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
    return docs
