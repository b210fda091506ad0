"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.names import make_unique_names
from policyframe.llm import boilerplate, decontamination, packing, simhash, toxicity
from policyframe.llm.documents import in_fold
from policyframe.llm.jobs import PACKING_END_ID, TOXICITY_HOLDOUT
from policyframe.llm.tokenizing import default_tokenizer_file
from policyframe.sources.tables import read_table
from policyframe.workspace import list_paths, new_folder, temporary_tables


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents outside the holdout set and drop those it flags.

    Null and empty texts score like any text with no predictive terms. With no toxic examples, nothing is dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that become blank as a result.

    The body of a widely copied page is preserved so that the next stage can deduplicate the complete copies.
    ``n_chars`` is recomputed for shortened texts. Other documents, including null and empty ones, are unchanged.
    """
    (count_col,) = make_unique_names(["lines_removed"], docs.columns)
    cleaned = boilerplate.remove_boilerplate(
        docs, tally=count_col, spare_copied_pages=True
    )
    is_shortened = F.col(count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_shortened, length).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~is_shortened | F.col("text").rlike(r"\S")).drop(count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with ``doc_ids``. A null or empty text adds only the end token."""
    sequences = packing.pack_documents(docs, default_tokenizer_file(), PACKING_END_ID)
    return sequences.withColumn("doc_ids", F.array_distinct("pieces.doc_id"))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet.

    Outputs are kept in ``output_dir`` (a new shared directory by default), while intermediate tables are released
    as each stage finishes. Pass the directory of an interrupted run to resume after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_folder(spark, "corpus")
    for name, stage in STAGES:
        if success_markers := list_paths(spark, f"{base_dir}/{name}/*/_SUCCESS"):
            stage_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_path = f"{base_dir}/{name}/attempt-{uuid4().hex}"
            with temporary_tables():
                stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
