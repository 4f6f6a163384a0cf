"""The text operators as jobs of ``(spark, tables_dir)`` over whole tables.

Learned operators keep some labelled rows back, by a checksum of the document
id, so that their accuracy can be measured on rows they never saw."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bpe import encode_texts, vocabulary_path
from clicklens.llm.common import fold
from clicklens.llm.decontamination import find_leaks
from clicklens.llm.exact_duplicates import exact_duplicates
from clicklens.llm.language import identify_language, train_context_trees
from clicklens.llm.ngram_join import near_duplicates
from clicklens.llm.quality import score_quality, train_line_field
from clicklens.llm.site_text import main_text
from clicklens.llm.toxicity import score_toxicity, train_character_model, train_toxic_words
from clicklens.llm.vector_join import near_vectors
from clicklens.llm.whitening import whiten
from clicklens.sources.tables import read_table


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; rows of fold 2 of 4 teach nothing."""
    docs = read_table(spark, tables_dir, "documents")
    trees = train_context_trees(docs.where(fold("doc_id", 4) != 2))
    return identify_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary_path())
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def labelled_documents(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Documents with their label, without those of fold 1 of 3."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", label)
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; rows of fold 1 of 3 teach nothing."""
    field = train_line_field(labelled_documents(spark, tables_dir, "quality"))
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"), field)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of near-duplicates of every embedding."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; rows of fold 1 of 3 teach no labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = train_toxic_words(labelled_documents(spark, tables_dir, "toxic"), train_character_model(docs))
    return score_toxicity(docs, found).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four principal axes, scaled to variance one."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
