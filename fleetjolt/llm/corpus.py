"""Helpers for identifying, deduplicating and filtering documents, and for checkpointing intermediate results."""

from threading import Lock

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, lit

from fleetjolt.functions.sql import columns
from fleetjolt.operators.bloom import bloom_filter_join
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.ordered import first_per_key

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOCUMENT_KEY = "struct(bigint(doc_id) AS id, xxhash64(string(text)) AS text_hash)"
"""Composite key that tolerates null or duplicate ids: rows with the same id and text are the same document."""

_SETTING_LOCK = Lock()


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def keep_first_per_group(docs: DataFrame, group_assignments: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group.

    ``group_assignments`` holds each row's ``DOCUMENT_KEY`` in ``doc`` and the key of its group's first document in
    ``first``. A row that is first in its group and has a unique key stays in its partition, so most text is never
    shuffled.
    """
    doc_stats = group_assignments.groupBy("doc").agg(
        *columns(copies="count(*)", leads="bool_or(doc = first)")
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        doc_stats.filter("copies > 1 OR NOT leads"), repeated="count_if(leads)"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    if not metrics["repeated"]:
        return unique_docs
    duplicated_first_docs = bloom_filter_join(
        _with_document_key(docs), duplicate_keys.filter("leads").select("doc"), ["doc"]
    )
    return unique_docs.union(
        first_per_key(duplicated_first_docs, ["doc"], "xxhash64(string(row))").select(
            "row.*"
        )
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``DOCUMENT_KEY`` against the ``doc`` column of ``excluded_keys``, with minimal shuffling."""
    return bloom_filter_join(
        _with_document_key(docs),
        excluded_keys.select("doc").distinct(),
        ["doc"],
        "left_anti",
    ).select("row.*")


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "struct(*) AS row")


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``df``, collect its row ``count`` and any ``aggregates``, and delete its upstream shuffle files.

    Spark would otherwise keep those files until garbage collection triggers their cleanup, so a job with several
    large steps would need disk space for all of them at once.
    """
    observation = Observation()
    observed_df = df.observe(observation, *columns(count="count(*)", **aggregates))
    return materialize(_with_shuffle_cleanup(observed_df)), observation.get


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are deleted when its action completes.

    A DataFrame captures this setting at creation, so the session config can be restored before the job runs.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return df.selectExpr("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
