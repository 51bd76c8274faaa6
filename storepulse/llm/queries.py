"""The text jobs with their production settings, each over a data folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import mixing, token_files, warc
from storepulse.llm.collocations import mine_collocations
from storepulse.llm.decontamination import mark_contamination
from storepulse.llm.line_dedup import remove_repeated_lines
from storepulse.llm.main_text import extract_main_text
from storepulse.llm.neighbours import nearest_neighbours
from storepulse.llm.ngram_join import Similarity, similar_groups
from storepulse.llm.pretokens import tokenizer_settings
from storepulse.llm.quality import score_quality
from storepulse.llm.shards import stored
from storepulse.llm.token_counts import count_tokens
from storepulse.llm.vector_links import link_vectors
from storepulse.llm.word_runs import collapse_runs
from storepulse.sources.storage import new_folder

#: Byte-level vocabulary with 50,257 ids, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 1024
MIXTURE_EXPONENT = 0.5
MIXTURE_SEED = 20_250_601


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return tokenizer_settings(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to packed files and return what the files hold per document."""
    folder = new_folder(spark, "token-ids")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
    return counted.withColumn("over_limit", counted.n_tokens > CONTEXT_TOKENS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the records that the files hold."""
    folder = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed anew: shares grow with the square root of a source's size."""
    return balanced_mixture(read_table(spark, data_dir, "documents"))


def balanced_mixture(documents: DataFrame, number: str = "copy") -> DataFrame:
    sizes = stored(mixing.source_sizes(documents), "source-sizes")
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, MIXTURE_EXPONENT), epochs=1.0)
    return mixing.mix_sources(documents, rates, MIXTURE_SEED, number=number)


#: A document is contaminated if benchmark windows cover at least a twentieth of its words.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it the benchmark's items have, and a digest of their ids."""
    marked = mark_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    counts = ("n_words", "n_hit", F.size("items").cast("long").alias("n_items"))
    return marked.select("row.doc_id", *counts, digest, F.expr(CONTAMINATED).alias("contaminated"))


#: Sets of three-word sequences that share nine tenths.
NEARLY_EQUAL = Similarity(words=3, part=90, whole=100)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return similar_groups(read_table(spark, data_dir, "documents"), NEARLY_EQUAL)


#: Documents with at least this probability of good quality are kept.
GOOD_ENOUGH = 0.3
#: A fifth of all documents, by id, is never learned from.
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")
    scored = score_quality(read_table(spark, data_dir, "documents"), labels).select("row.doc_id", "score")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many passages repeat themselves at once, the longest one, and digests of all and of the rest."""
    found = collapse_runs(documents)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS before, -r.period AS shorter)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    period = F.expr("-longest.shorter")
    return found.withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.expr("-longest.before").alias("start"),
        "longest.length",
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")
