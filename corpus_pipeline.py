"""Prepare a text corpus for training: drop poor texts, drop near-duplicates, mix sources and pack sequences.

``run`` applies the stages to the ``documents`` table of a folder. Each stage
is written as Parquet and read again, so a lost machine costs one stage at most,
and what it wrote on the way is deleted. Decisions are made on ids, counts and
sizes; texts then meet them in one step.

Null text is a text without words, which the quality rules reject. Null languages
and sources are values like others. Rows that share an id count as one document
for near-duplicates, of which each different text stays once; elsewhere rows count
each for itself. An empty table gives an empty table. Other columns are carried
along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import mixing, near_duplicates, queries
from carepath.llm.words import word_count
from carepath.sources.store import materialize, run_folder, temporary_run_folders


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    return queries.judged_documents(whole, run_folder(spark, "quality"), ["row"]).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group that near-duplicate links connect."""
    folder = run_folder(spark, "near-duplicates")
    linked = materialize(near_duplicates.near_duplicates(docs, folder), folder, "linked").filter("doc_id IS NOT NULL")
    copies = linked.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(linked.groupBy("doc_id").count().filter("count > 1").select("doc_id"), folder, "repeated")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources' words meet their targets.

    The mix is left unsorted, since packing deals its documents out anew.
    """
    folder = run_folder(spark, "mixing")
    rows = docs.select(F.monotonically_increasing_id().alias("nth"), word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    rows = materialize(rows, folder, "rows")
    queued = materialize(queries.queued_documents(rows.select("nth", "size", "row.doc_id", "row.source")), folder, "queued")
    times = F.size(mixing.taken(queued, mixing.closing_time(queued)))
    taken = queued.select("nth", times.alias("times")).filter("times > 0")
    return rows.join(taken.hint("shuffle_hash"), "nth").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; a row for each piece."""
    return queries.packed_pieces(docs, run_folder(spark, "packing"))


STAGES = [("quality rules", drop_poor_texts), ("n-gram Jaccard join", drop_near_duplicates),
          ("mixing sources to target weights", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs, folder = queries.table(spark, tables_dir, "documents"), run_folder(spark, "pipeline")
    for nth, (_, stage) in enumerate(STAGES):
        with temporary_run_folders(spark):
            docs = materialize(stage(spark, docs, tables_dir), folder, f"stage-{nth}")
    return docs
