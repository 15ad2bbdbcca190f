"""From raw documents to token ids: the corpus pipeline.

Each stage takes the Spark session, the documents that the stage before kept, and the
folder with the other tables. All stages but the last return the columns of
``documents``. ``run`` stores every stage's result in the shared folder before the
next stage reads it, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.bpe import encode_documents
from curbside.llm.decontamination import contaminated, find_benchmark_text
from curbside.llm.language_id import UNDETERMINED, identify_languages, train_language_network
from curbside.llm.repeated_passages import remove_repeated_passages
from curbside.llm.simhash import near_duplicate_groups
from curbside.llm.texts import stored

TOKENIZER = "word_bpe_49k.json"
# A repeated passage has at least so many bytes. Fifty words of prose take 250 to 400, so longer passages are not missed.
PASSAGE_BYTES = 200


def _rest(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, taken from an operator's result."""
    own = {c: F.col(c) for c in ("doc_id", "text")}
    return found.select(*[own.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are null or have no letter."""
    network = train_language_network(docs)
    found = identify_languages(docs, network, carry=_rest(docs))
    return _restored(found.where(F.col("lang_pred") != UNDETERMINED), docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    Of several texts with this id, the one with the smallest hash stays. Exact repeats of
    the row go as well. A document without an id stays only if all of its group lack one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), doc_id="row")
    first = groups.select("component_id.id", "component_id.content").distinct()
    chosen = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("content"))
    return docs.join(first, chosen, "left_semi").dropDuplicates(["doc_id", "text"])


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about fifty words or more that occur more than once; a character that a cut splits goes too."""
    found = remove_repeated_passages(docs, PASSAGE_BYTES, carry=_rest(docs), whole_characters=True)
    out = _restored(found.withColumn("text", F.col("kept").cast("string")), docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    return _restored(find_benchmark_text(docs, benchmark, carry=_rest(docs)).where(~contaminated()), docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit numbers) of each document, and the text that they decode to."""
    found = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), carry=["lang", "source"])
    tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return found.select("doc_id", "carried.lang", "carried.source", tokens, "ids", "decoded")


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
