"""Queries that run the operators on full tables with production settings, called as ``query(spark, folder)``."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from fleetjolt.functions.sql import array_of, literal, named_struct
from fleetjolt.llm import (
    backoff,
    contamination,
    minhash,
    search,
    simhash,
    substrings,
    token_counts,
)
from fleetjolt.llm.corpus import DOCUMENT_KEY
from fleetjolt.llm.credentials import CANDIDATE_RULE, RULES, SecretScanner
from fleetjolt.llm.filter_audit import HEURISTICS, FilterSet
from fleetjolt.llm.infilling import Infilling
from fleetjolt.llm.mixing import Mixture, with_words_and_topic
from fleetjolt.llm.quality import QualityClassifier
from fleetjolt.llm.signatures import MinHash

QUALITY_THRESHOLD = 0.7
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"
"""Selects the documents whose labels are held out for evaluating the quality classifier."""

MIXTURE_TARGETS = {"topic": 0.8, "lang": 0.7, "source": 0.5}
"""Exponents applied to the natural shares: sources are rebalanced the most, topics the least."""

MIXTURE_BUDGET_FRACTION = 0.5
VOCABULARY_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def fit_quality(spark: SparkSession, docs: DataFrame, folder: str) -> QualityClassifier:
    """Train the quality classifier on the labels in ``folder``, excluding the holdout set."""
    return QualityClassifier.fit(
        docs, table(spark, folder, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    )


def sample_mixture(docs: DataFrame, key: str = DOCUMENT_KEY) -> DataFrame:
    """Sample half of the corpus by word count, rebalancing sources, languages and topics.

    Existing ``n_words`` and ``topic`` columns are reused. Those columns and ``rate`` are added if missing.
    """
    enriched = with_words_and_topic(docs)
    mixture = Mixture.rake(
        enriched, MIXTURE_TARGETS, "n_words", MIXTURE_BUDGET_FRACTION
    )
    return mixture.sample(
        enriched,
        rate_column=None if "rate" in map(str.lower, docs.columns) else "rate",
        key=key,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product, in fixed point with 8 fractional bits."""
    valid_embeddings = table(spark, folder, "embeddings").filter(
        search.is_valid_vector("embedding")
    )
    vectors = valid_embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector"
    )
    query_vectors = vectors.filter("vec_id % 50 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.top_k(vectors, query_vectors, 5, skip_own_id=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    matches = contamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents (leave-one-out)."""
    return backoff.score_documents(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets in each document using the rules and the formats learned from their matches.

    Spans cover the full match, so an assignment starts at its variable name. They are sorted by start, then by rule.
    """
    kinds = array_of(literal(rule.kind) for rule in (*RULES, CANDIDATE_RULE))

    def format_spans(spans: str) -> str:
        match = named_struct(
            start="span.match_start",
            rule=f"array_position({kinds}, span.kind)",
            found="span",
        )
        matches = f"sort_array(transform({spans}, span -> {match}))"
        return f"array_join(transform({matches}, one -> concat_ws(':', one.found.kind, one.start, one.found.end)), ',')"

    def filter_by_kind(operator: str, kind: str) -> str:
        return f"filter(found, span -> span.kind {operator} '{kind}')"

    docs = table(spark, folder, "documents")
    return docs.select(
        "doc_id", SecretScanner.fit(docs).spans().alias("found")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_by_kind('=', rule.kind)})) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({format_spans(filter_by_kind('<>', CANDIDATE_RULE.kind))}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
        f"bigint(size({filter_by_kind('=', CANDIDATE_RULE.kind)})) AS n_{CANDIDATE_RULE.kind}",
        "array_max(found.evidence) AS max_evidence",
    )


def raked_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents selected by ``sample_mixture``, with their cell, word count and sampling rate."""
    # Compute the key at scan time so the text column need not be carried through topic assignment.
    keyed = table(spark, folder, "documents").withColumn("doc", expr(DOCUMENT_KEY))
    return sample_mixture(keyed, key="doc").select(
        "doc_id", "source", "lang", "topic", "n_words", "rate"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 or more words seen earlier in the corpus, and summarize each document's remaining text."""
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), r'\s\s+|[\t-\r]', ' '))"
    num_spaces = "octet_length(kept) - octet_length(replace(kept, ' ', ''))"
    return (
        substrings.remove_duplicate_substrings(
            table(spark, folder, "documents"), length_column="n_chars"
        )
        .selectExpr("doc_id", "n_removed", f"{normalized_text} AS kept")
        .selectExpr(
            "doc_id",
            f"n_removed + IF(kept = '', 0, {num_spaces} + 1) AS n_words",
            "n_removed",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group, linking pairs within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {VOCABULARY_FILE}, or name it in the variable TOKENIZER_DIR"
        )
    model = token_counts.UnigramModel.from_sentencepiece(
        os.path.join(tokenizer_dir, VOCABULARY_FILE)
    )
    return token_counts.count_tokens(table(spark, folder, "documents"), model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is good and whether it meets ``QUALITY_THRESHOLD``."""
    docs = table(spark, folder, "documents")
    score = fit_quality(spark, docs, folder).score()
    scored = docs.select(
        "doc_id", expr(f"{HOLDOUT_CONDITION} AS held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what four heuristics and exact deduplication remove at each step of every ordering."""
    return FilterSet(HEURISTICS).audit(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group, linking pairs whose 3-word shingle sets have at least 85% Jaccard similarity."""
    return minhash.near_duplicate_groups(
        table(spark, folder, "documents"), MinHash(shingle_words=3, min_percent=85)
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, with digests of each example and its restored text."""
    infilling = Infilling("line", seed=7)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(infilling.restored(), 256),
    }
    return (
        infilling.transform(table(spark, folder, "documents"))
        .withColumns(digests)
        .drop("output")
    )
