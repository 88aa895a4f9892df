"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
but the last preserve their input columns. Cheap filters run first to reduce the data shuffled by
later stages. Every stage processes texts of any length without truncation and returns empty output
for empty input. Extra columns do not affect the result, regardless of their names.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearline.llm.corpus import read_table
from yearline.llm.near_duplicates import drop_near_duplicates
from yearline.llm.packing import SequenceConfig, pack_documents
from yearline.llm.quality import drop_low_quality
from yearline.llm.queries import WORD_VOCABULARY, fit_toxicity
from yearline.llm.substrings import remove_repeated_passages
from yearline.llm.toxicity import drop_toxic
from yearline.llm.vocabulary import load_vocabulary
from yearline.session import new_work_dir
from yearline.sources.folders import Folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    Null and empty texts are kept; a score of exactly 0.5 is dropped. The filter depends only on
    the text, so null ids have no effect and duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts.

    A value equal to its threshold passes. The filter depends only on the text, so null ids have no
    effect and duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts are never treated as duplicates and are kept. Rows with a null id are
    dropped, and rows that share an id are deduplicated to the one with the greatest text.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the texts and update `n_chars`.

    Documents are kept even if no words remain; null and empty texts are unchanged. Rows with a null
    id are dropped, and rows that share an id are deduplicated to the one with the greatest text.
    """
    row = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", row.alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = F.when(F.col("n_removed") > 0, n_chars).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", updated_n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences; a null or empty text contributes only its separator.

    Ties are broken by id and a fixed seed. Rows with a null id are dropped, and rows that share an
    id are deduplicated to the one with the greatest text.
    """
    return pack_documents(docs, SequenceConfig(load_vocabulary(WORD_VOCABULARY)))


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return each chunk's packed position.

    Each stage is checkpointed as Parquet under `work_dir`, which defaults to a new directory in
    shared storage. Losing an executor therefore only requires recomputing the current stage, and
    a rerun with the same `work_dir` resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Folder(spark, work_dir or new_work_dir(spark))
    for name, stage in STAGES:
        if not output_folder.has(name):
            staging_name = output_folder.staging_name()
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_folder.path}/{staging_name}"
            )
            output_folder.publish(staging_name, name)
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.corpus, args.output)


if __name__ == "__main__":
    main()
