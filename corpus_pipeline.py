"""From raw documents to packed training tokens, in five stages.

    from corpus_pipeline import run
    run(spark, "/data/corpus")  # reads documents, labels and benchmark there

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns what the token files hold.
Stages never change a text, so columns such as ``n_chars`` stay right. Null
texts are handled as empty ones, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import queries, token_files
from storepulse.llm.decontamination import mark_contamination
from storepulse.llm.ngram_join import Similarity, similar_groups
from storepulse.llm.quality import score_quality
from storepulse.llm.shards import stored
from storepulse.sources.storage import new_folder

#: Near duplicates share four fifths of their five-word sequences.
NEAR_DUPLICATE = Similarity(words=5, part=80, whole=100)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds to be of low quality."""
    labels = queries.read_table(spark, sf_dir, "labels").where(f"NOT ({queries.HELD_OUT})")
    return score_quality(docs, labels).where(f"score >= {queries.GOOD_ENOUGH}").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id.

    Documents without an id or without words all stay, as do rows that repeat
    the id of the one that is kept.
    """
    repeats = similar_groups(docs, NEAR_DUPLICATE).where("component_id < doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    marked = mark_contamination(docs, queries.read_table(spark, sf_dir, "benchmark"))
    return marked.where(f"NOT ({queries.CONTAMINATED})").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more than by their size."""
    unused = max(docs.columns, key=len) + "_"  # longer than the name of any column
    return queries.balanced_mixture(docs, number=unused).drop(unused)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to packed files, in the order of the stored mixture, and return what they hold per document."""
    folder = new_folder(spark, "training-tokens")
    place = F.monotonically_increasing_id()
    token_files.write_token_files(docs, folder, queries.default_tokenizer(), queries.END_OF_DOCUMENT, order=place)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each on the stored result of the one before."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
