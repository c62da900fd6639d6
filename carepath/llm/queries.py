"""Named corpus queries: functions of (spark, tables_dir) over the whole corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import (licenses, mixing, near_duplicates, neighbours, packing, quality, records, repeats, sharding, token_counts, urls,
                          whitening)
from carepath.llm.words import word_count
from carepath.sources.store import materialize, run_folder

SHARDS = 24
SEQUENCE = packing.Room()
SOURCE_WEIGHTS = (5, 2, 1)
MODEL_CONTEXT = 512
REPEAT_BYTES = 200
COMPONENTS = 8

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
# Host words that block a page where no host rule fits. Country codes such as "ad" are left out.
SPAM_WORDS = {
    "gambling": "apuesta apuestas baccarat bet bets betting bingo blackjack bookie bookies bookmaker bookmakers bookmaking casino casinos "
                "gamble gambler gamblers gambles gambling gluecksspiel jackpot jackpots lotteries lottery lotto poker roulette slots "
                "spielautomaten sportsbook sportsbooks tragaperras wager wagering wagers wetten",
    "adult": "adult adults camgirl camgirls erotic erotica erotik escort escorting escorts fetish fetishes hentai hookup hookups milf milfs "
             "nude nudes porn porno pornography pornos sex sexcam sexcams sexting sexy stripper strippers striptease xxx",
    "pharmacy": "cialis farmacia farmacias levitra pharmacies pharmacy pill pills potenzmittel steroid steroids tramadol valium viagra xanax "
                "cheap-drugs cheap-med cheap-meds diet-pill diet-pills",
    "advertising": "ads adserver adservers adserving adtracker adtrackers adtracking advert advertisement advertisements advertiser advertisers "
                   "advertising adverts adware clickbait doubleclick popunder popunders popup popups publicidad werbung "
                   "ad-server ad-servers ad-serving ad-track ad-tracker ad-trackers ad-tracking",
    "link spam": "backlink backlinking backlinks linkbuilding linkfarm linkfarming linkfarms spam spamdexing spammer spammers spamming spams "
                 "splog splogs link-building link-exchange link-exchanges link-farm link-farming link-farms",
}
# What hosts write together with such a word, as in "onlinecasino" and "bet365".
BEFORE, AFTER = ("best", "buy", "cheap", "free", "live", "online", "top"), ("24", "365", "online", "shop", "site")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of near equal bytes through virtual slots.

    A document's size is its text's UTF-8 bytes plus 8 for its id. ``slot`` is
    its position in the shard; ``grown_shard`` is null because the map follows
    the measured bytes (law ``bytes``), not the key alone.
    """
    text = F.coalesce("text", F.lit(""))
    folder = run_folder(spark, "shards")
    records = (table(spark, tables_dir, "documents")
               .select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
               .withColumn("virtual_slot", sharding.virtual_slot(F.col("doc_id"), F.col("text_crc32"))))
    records = materialize(records, folder, "records")
    slot_bytes = records.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    slot_map = sharding.store_map(sharding.rebalance(slot_bytes, SHARDS), f"{folder}/map", 1)
    return (sharding.place(records, slot_map, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot"))


def spam_words() -> list[str]:
    """All spam words, alone and written together with common additions."""
    alone = [w for words in SPAM_WORDS.values() for w in words.split()]
    return sorted({*alone, *(b + w for b in BEFORE for w in alone), *(w + a for a in AFTER for w in alone)})


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the host and path rules.

    Where none of them fits, ``rule`` is null and a spam word in the host blocks the page.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, [*URL_RULES, *(("block", w) for w in spam_words())])
    return judged.select("page_id", "host", "path", F.when(F.contains("rule", F.lit("/")), F.col("rule")).alias("rule"),
                         "verdict")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those longer than a model's context of 512."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MODEL_CONTEXT)


def packed_pieces(docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents (end id 2), cut them at 4096 ids and pack the pieces; all their tokens bear loss."""
    pieces = packing.cut_texts(docs, tokenizer_file("word_bpe_49k.json"), end=2, longest=SEQUENCE.tokens)
    pieces = materialize(pieces.withColumn("loss_tokens", F.col("tokens")), folder, "pieces")
    return (packing.pack(pieces, SEQUENCE)
            .select("doc_id", "start", F.col("tokens").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens; a row for each piece."""
    return packed_pieces(table(spark, tables_dir, "documents"), run_folder(spark, "packing"))


def record_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids (end id 1) as binary records and read them back; a row for each document."""
    index = records.write_records(table(spark, tables_dir, "documents"), run_folder(spark, "records"),
                                  tokenizer_file("word_bpe_49k.json"), end=1)
    return records.read_records(index)


def judged_documents(docs: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """``keys`` of each document with its counts, ``base_failed`` and ``kept``; only texts above the floors set the usual spread."""
    counts = materialize(quality.text_counts(docs, [*keys, "lang", "source"]).withColumn("base_failed", quality.below_floor()),
                         folder, "counts")
    passed = quality.outliers(counts.filter("NOT base_failed"), folder)
    return (counts.filter("base_failed").withColumn("kept", F.lit(False))
            .unionByName(passed.withColumn("kept", ~F.col("outlier")).drop("outlier")))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the fixed floors and as an outlier among its language and source."""
    return judged_documents(table(spark, tables_dir, "documents"), run_folder(spark, "quality"), ["doc_id"]).drop("lang", "source")


def queued_documents(sized: DataFrame) -> DataFrame:
    """Queue documents (with ``size``) for a mix in which the sources weigh 5, 2 and 1 in turn."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    return mixing.queue(sized, mixing.targets(mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to target weights; a row for each document with the words that the mix takes of it."""
    folder = run_folder(spark, "mixing")
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    queued = materialize(queued_documents(materialize(docs, folder, "sizes")), folder, "queued")
    appearances = F.size(mixing.taken(queued, mixing.closing_time(queued)))
    return queued.select("doc_id", "size", "source_size", "target", (F.col("size") * appearances).alias("taken"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that links between near-duplicate texts connect; a row for each document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 5 nearest vectors by cosine to every vector whose id is divisible by 50."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licences that all documents state; a row for each paragraph that speaks of one."""
    docs = table(spark, tables_dir, "documents")
    return licenses.scan(docs, *licenses.train(docs))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs again in the documents; a row for each document."""
    cleaned = repeats.remove_repeats(table(spark, tables_dir, "documents"), REPEAT_BYTES, run_folder(spark, "repeats"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings by their 8 leading components; a row for each vector and component."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"), COMPONENTS, run_folder(spark, "whitening"))
