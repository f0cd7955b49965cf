"""The corpus jobs over a dataset folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsekit.config import work_dir
from pulsekit.llm import (chat_format, jaccard_join, language_id, license_scan, page_text, piece_encoding, source_mixing,
                          text_search, toxicity, vector_search, web_archive)
from pulsekit.sources.tables import read_table


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and texts in every document."""
    return license_scan.license_report(read_table(spark, data_dir, "documents"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth embedding."""
    return vector_search.neighbour_report(read_table(spark, data_dir, "embeddings"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.similarity_report(read_table(spark, data_dir, "documents"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every encoded and decoded document."""
    return piece_encoding.encoding_digests(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training text for each conversation that isn't the beginning of another."""
    return chat_format.format_chats(read_table(spark, data_dir, "conversations"))


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_report(read_table(spark, data_dir, "pages"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_report(read_table(spark, data_dir, "documents"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return source_mixing.mix_report(read_table(spark, data_dir, "documents"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches among all documents for every hundredth one."""
    return text_search.related_documents(read_table(spark, data_dir, "documents"))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as a record of a web archive, equal ones as revisits."""
    return web_archive.archive_pages(read_table(spark, data_dir, "pages"), work_dir(spark, data_dir, "web_archive", uuid.uuid4().hex))
