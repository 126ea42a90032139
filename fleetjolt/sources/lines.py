"""Read text files as numbered lines, using input splits of bounded size."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.functions.sql import columns
from fleetjolt.operators.materialize import prepare_lookup, materialize


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Return each line's ``file_path``, ``file_name``, ``line_no`` (zero-based per file), ``text`` and ``ending``.

    Lines may end with CRLF, CR or LF. Files are split across tasks at the ``line_sep`` character, which must be CR
    for large files that contain no LF.
    """
    lines_expr = rf"regexp_extract_all(value || chr({ord(line_sep)}), r'[^\r\n]*+(?:\r\n?|\n)', 0)"
    split_key = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep=line_sep)
        .selectExpr(
            *(f"_metadata.{name}" for name in (*split_key, "file_name")),
            f"explode({lines_expr}) AS line",
        )
        .selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    # IDs are consecutive within a split, so numbering only needs the row counts of the preceding splits.
    running_total = "sum(size) OVER (PARTITION BY file_path ORDER BY file_block_start)"
    sizes = lines.groupBy(split_key).agg(*columns(size="count(*)", first_id="min(_id)"))
    return lines.join(
        prepare_lookup(
            sizes.selectExpr(*split_key, f"{running_total} - size - first_id AS _shift")
        ),
        split_key,
    ).selectExpr(
        "file_path",
        "file_name",
        "_id + _shift AS line_no",
        r"trim(TRAILING '\r\n' FROM line) AS text",
        "substr(line, length(text) + 1) AS ending",
    )
