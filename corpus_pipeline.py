"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the input table directory. The first stage drops texts
that are null or have no words; if passed to later stages, they form one duplicate group and contain nothing to
decontaminate or redact. Texts are evaluated in full, without truncation. The second stage also removes duplicate rows.
Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetjolt.llm import contamination, queries, simhash
from fleetjolt.llm.credentials import SecretScanner
from fleetjolt.session import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression classifier trained on the labelled documents in ``sf_dir``."""
    classifier = queries.fit_quality(
        spark, queries.table(spark, sf_dir, "documents"), sf_dir
    )
    return classifier.keep(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return contamination.decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``."""
    return docs.withColumn("text", SecretScanner.fit(docs).redacted()).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions; adds ``n_words``, ``topic`` and ``rate``."""
    return queries.sample_mixture(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage is written as Parquet under ``output``, which defaults to a new path in the session's shared directory.
    """
    output = output or new_run_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        stage_output.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_output.schema).parquet(f"{output}/{name}")
    return docs
