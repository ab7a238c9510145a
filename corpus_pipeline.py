"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the stage before kept and returns those it keeps, with
the same columns; the last returns their token ids.  :func:`run` stores every stage's
result in the shared checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import tokenizer_file
from cinelake.llm.decontaminate import drop_contaminated
from cinelake.llm.language import identify_languages, is_held_out, language_samples
from cinelake.llm.lines import drop_repeated_lines
from cinelake.llm.pieces import encode_pieces
from cinelake.llm.simhash import drop_near_duplicates
from cinelake.session import checkpoint_root
from cinelake.sources.tables import read_table

#: Text of a known language needs far fewer phrases for each letter.
MAX_PHRASE_RATE = 0.6


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, where no operator replaces them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")))
                       .alias("others"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`_set_aside` put away, in their old order."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c)
                         for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text resembles one of the labelled languages.

    Null texts and texts without letters go, too.  A language of which only a few thousand
    letters are labelled is hardly known, and some of its texts go.
    """
    found = identify_languages(_set_aside(docs), language_samples(docs.filter(~is_held_out())))
    known = found.filter((F.col("lang_pred") != "und") & (F.col("phrase_rate") <= MAX_PHRASE_RATE))
    return _restored(known, docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the blocks of lines that they share with earlier documents.

    A document with no text left is a copy and goes.
    """
    cut = drop_repeated_lines(_set_aside(docs)) \
        .filter((F.col("lines_cut") == 0) | F.col("text").rlike(r"\S"))
    return _restored(cut, docs.columns) \
        .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark text."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", F.size("piece_ids").cast("long").alias("n_tokens"),
                        "piece_ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    out = f"{checkpoint_root(spark)}/cinelake/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
