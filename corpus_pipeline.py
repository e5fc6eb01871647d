"""From raw documents to training tokens, in stages that each read what the one before has written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.llm import decontamination, language_id, mixing, near_duplicates, token_files
from skytrail.llm.stored import stored_ids, stored_result


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language; those without any letters go."""
    # The other columns stay together, whatever their names.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    told = language_id.predict_language(docs.select("text", others), language_id.learn_languages(docs), "text", "others")
    columns = [F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns]
    return told.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = stored_result(spark, lambda: near_duplicates.near_duplicate_groups(docs), "corpus/groups")
    copies = stored_ids(groups.where("not kept").select("doc_id"), "corpus/copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a passage of the folder's ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = stored_result(spark, lambda: decontamination.leaked_passages(docs, benchmark), "corpus/leaks")
    leaking = stored_ids(leaks.select("doc_id"), "corpus/leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources come near their weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files of all documents; returns what they hold per document."""
    return token_files.token_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""

    def after(stages: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]) -> DataFrame:
        """What the last of these stages leaves. Its input is deleted once it is done."""
        if not stages:
            return spark.read.parquet(f"{sf_dir}/documents.parquet")
        *earlier, (name, stage) = stages
        return stored_result(spark, lambda: stage(spark, after(earlier), sf_dir), f"corpus/{name.replace(' ', '_')}")

    return after(STAGES)
