"""Readers that parse CSV exports into string columns and flag malformed records.

Double-quoted fields may contain commas, line breaks and quotes escaped by doubling. Backslashes are literal,
whitespace is preserved, and empty fields are null whether quoted or not.

Both readers return ``record_id``, ``file_name``, ``well_formed``, the parsed fields, and ``csv_text``. Malformed
records have null fields and retain their raw text so that they can be repaired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.functions.sql import columns, pushdown_barrier, alias_expressions
from fleetjolt.layouts import to_ddl
from fleetjolt.operators.materialize import prepare_lookup, materialize
from fleetjolt.operators.ordered import aggregate_preceding
from fleetjolt.sources.lines import read_lines

LINES_PER_SLICE = 2**18

# Matches one field. An opening quote must have a matching closing quote.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'

# Within a file, the closing quote must also end the field. Otherwise it is a later record's opening quote.
_FIELD_IN_FILE = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'


def parse_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse a DataFrame with one CSV record per row, skipping headers (``record_no`` 0).

    Records are validated independently, so an unclosed quote invalidates only its own record. ``from_csv``
    silently accepts unclosed quotes, so a regex over the full record is used to detect them.
    """
    is_well_formed = rf"csv_text RLIKE r'^{_FIELD}(?:,{_FIELD}){{{len(fields) - 1}}}\z'"
    parse_expr = f"""from_csv(csv_text, '{to_ddl(dict.fromkeys(fields, "string"))}', map('escape', '"'))"""
    parsed = records.filter("record_no <> 0").selectExpr(
        "*",
        f"{pushdown_barrier(f'IF({is_well_formed}, {parse_expr}, NULL)')} AS _texts",
    )
    field_exprs = {name: f"nullif(_texts.`{name}`, '')" for name in fields}
    return parsed.selectExpr(
        "record_id",
        "file_name",
        "_texts IS NOT NULL AS well_formed",
        *alias_expressions(field_exprs),
        "csv_text",
    )


def read_files(
    spark: SparkSession, folder: str, fields: Sequence[str], split_at: str = "\n"
) -> DataFrame:
    """Read a folder of CSV files with headers, assigning record IDs in order of file name and position.

    Lines are combined into a multiline record only if the result is well formed. Every other line is a separate
    record, which preserves valid records after an unclosed quote. Empty lines are skipped. Files of any size are
    read in splits by ``read_lines``, so a task only needs enough memory for one record.
    """
    lines = read_lines(spark, folder, split_at)
    line_to_record = _find_multiline_records(lines, len(fields)).selectExpr(
        "file_path", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    tagged_lines = lines.join(
        prepare_lookup(line_to_record), ["file_path", "line_no"], "left"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(line_no, text || ending AS line))).line, '')"
    multiline_records = (
        tagged_lines.filter("first_line IS NOT NULL")
        .groupBy("file_path", "file_name", "first_line")
        .agg(*columns(csv_text=rf"trim(TRAILING '\r\n' FROM {concat_expr})"))
    )
    single_line_records = tagged_lines.filter(
        "first_line IS NULL AND text <> ''"
    ).select("file_path", "file_name", "line_no", "text")
    headers = (
        lines.filter("text <> ''")
        .groupBy("file_path")
        .agg(*columns(header_line="min(line_no)"))
    )
    records = (
        multiline_records.union(single_line_records)
        .join(prepare_lookup(headers), "file_path")
        .orderBy("file_path", "first_line")
        .selectExpr(
            "monotonically_increasing_id() AS record_id",
            "file_name",
            "first_line - header_line AS record_no",
            "csv_text",
        )
    )
    return parse_records(materialize(records), fields)


def _find_multiline_records(lines: DataFrame, field_count: int) -> DataFrame:
    """Return ``first_line`` and ``last_line`` for each multiline record that a sequential parser would find.

    Each segment (``stretch``) yields at most one record, from its first eligible start line. Its first line is
    ineligible if the previous segment's record ends there. That flag is the only state carried between segments,
    and it alternates until a segment is guaranteed to yield a record. It can therefore be derived from the parity
    of the distance to the last such segment (``last_sure``).
    """
    segments = materialize(
        _find_candidate_records(lines, field_count)
        .groupBy("file_path", "stretch", "last_line")
        .agg(
            *columns(
                line_no="min(line_no)",
                after_head="min(line_no) FILTER (WHERE NOT is_head)",
            )
        )
    )
    with_adjacency = _aggregate_preceding_lines(
        segments, "max", "stretch", "previous"
    ).selectExpr("*", "previous <=> stretch - 1 AS follows")
    guaranteed_segment_expr = "IF(after_head IS NOT NULL OR NOT follows, stretch, NULL)"
    overlaps_previous_record = "follows AND (stretch - last_sure) % 2 = 1"
    return (
        _aggregate_preceding_lines(
            with_adjacency, "max", guaranteed_segment_expr, "last_sure"
        )
        .selectExpr(
            "file_path",
            f"IF({overlaps_previous_record}, after_head, line_no) AS first_line",
            "last_line",
        )
        .filter("first_line IS NOT NULL")
    )


def _find_candidate_records(lines: DataFrame, field_count: int) -> DataFrame:
    """Return each line that could start a well-formed multiline record, with that record's ``last_line``.

    The quote state at the start of a line is unknown, so each line is parsed both inside and outside a quoted field.
    A line that cannot both start and end inside quotes begins (``is_head``) a new segment (``stretch``). A record
    that starts in one segment can therefore end only on the first line of the next. Running sums of unquoted commas
    verify its field count. Lines without quotes do not affect the result and are filtered out.
    """

    def count_delimiters(text_expr: str) -> str:
        return rf"regexp_count({text_expr}, r'\G{_FIELD_IN_FILE},')"

    def ends_with_field(field_pattern: str, text_expr: str) -> str:
        return rf"({text_expr}) RLIKE r'^(?:{_FIELD_IN_FILE},)*+{field_pattern}\z'"

    unclosed_field_pattern = r'"(?:[^"]++|"")*+'
    quote_prefixed_text = """'"' || text"""
    parse_state_exprs = {
        "own_commas": f"IF({ends_with_field(unclosed_field_pattern, 'text')}, {count_delimiters('text')}, NULL)",
        "is_head": f"NOT {ends_with_field(unclosed_field_pattern, quote_prefixed_text)}",
        "closes": ends_with_field(_FIELD_IN_FILE, quote_prefixed_text),
        "commas": count_delimiters(quote_prefixed_text),
    }
    quoted_lines = materialize(
        lines.filter("""contains(text, '"')""").selectExpr(
            "file_path", "line_no", *alias_expressions(parse_state_exprs)
        )
    )
    with_running_sums = _aggregate_preceding_lines(
        _aggregate_preceding_lines(quoted_lines, "sum", "int(is_head)", "heads"),
        "sum",
        "commas",
        "before",
    )
    segmented_lines = with_running_sums.selectExpr(
        "*",
        "coalesce(heads, 0) + int(is_head) AS stretch",
        "nvl(before, 0) + commas AS total",
    )
    start_lines = segmented_lines.filter("own_commas IS NOT NULL").selectExpr(
        "file_path",
        "stretch",
        f"total + {field_count - 1} - own_commas AS total",
        "line_no",
        "is_head",
    )
    end_lines = segmented_lines.filter("closes").selectExpr(
        "file_path", "stretch - 1 AS stretch", "total", "line_no AS last_line"
    )
    return start_lines.join(end_lines.hint("merge"), ["file_path", "stretch", "total"])


def _aggregate_preceding_lines(
    df: DataFrame, function: str, value: str, name: str
) -> DataFrame:
    ordering_options = {
        "order": "line_no",
        "slice_by": f"line_no div {LINES_PER_SLICE}",
    }
    return aggregate_preceding(
        df, ["file_path"], **ordering_options, function=function, value=value, name=name
    )
