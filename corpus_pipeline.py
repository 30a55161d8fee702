"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables; it returns documents with the same columns, the last one
the packed pieces.  ``run`` stores every stage's result before the next begins,
so a stopped executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.llm.mixing import mix_sources
from clinimap.llm.packing import pack_documents
from clinimap.llm.quality_rules import judge_documents
from clinimap.llm.repeats import remove_repeats
from clinimap.llm.shingle_join import near_duplicates
from clinimap.llm.storage import stored
from clinimap.llm.tokens import tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the fixed limits or lie far from their language and source."""
    kept = judge_documents(docs).where("kept").select("doc_id")
    return docs.select(*COLUMNS).join(kept, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = near_duplicates(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.select(*COLUMNS).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; documents stay, even if nothing is left."""
    cut = remove_repeats(docs, length=200, with_text=True, carry=("lang", "source"))
    return cut.select("doc_id", F.col("kept_text").alias("text"), "lang", "source", F.char_length("kept_text").cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target size; a document that is taken twice has two rows."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    taken = docs.select(*COLUMNS).join(copies, "doc_id").where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
