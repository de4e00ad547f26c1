"""Read raw CSV files whose headers may differ from file to file.

Spark's CSV source detects record boundaries, using the same rules for files of any size. However,
it would apply one header to all files, and it cannot detect an extra empty field. It is therefore
only used to get each record's raw text; fields are mapped by position to their own file's header.

Because quoted fields may contain line breaks, the CSV source reads each file in a single task.
Files that are large enough to cause skew are instead read in parallel through ``csv_splits``, which
yields the same records. Compressed ones are read by one task and then repartitioned. With
``multiline=False``, files are assumed to have no multiline fields and are split normally.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from menumood.functions.fields import nullify_markers, cast_field
from menumood.functions.sql import is_in, literal, quoted
from menumood.operators import skew
from menumood.operators.grouping import aggregate_by
from menumood.schemas import FLAG_COLUMNS, POST_FIELDS, SALE_FIELDS
from menumood.session import with_settings
from menumood.sources.csv_splits import find_records
from menumood.sources.files import list_input_files
from menumood.workspace import (
    checkpoint_with_metrics,
    observe_metrics,
    get_shuffle_partitions,
)

Paths = str | list[str]

OTHER_COLUMNS = "_others"
# More distinct column names than this indicates missing headers, and is too wide for a table anyway.
MAX_COLUMNS = 10_000
# Columns required by enrichment and analysis.
REQUIRED_COLUMNS = {
    "sales": ("date", "restaurant_type", "actual_selling_price", "quantity_sold"),
    "posts": ("date", "post_text"),
}
# Matches Spark's default file open cost. Files up to this size do not justify a dedicated task to
# read the header, or multiple tasks to read the records.
SMALL_FILE_BYTES = 4 * 2**20

_RECORDS_PER_CHUNK = 1024
# Parsed records are several times larger than their text, and each task should sort without spilling.
_MAX_SPLIT_BYTES = 32 * 2**20
# Each missing field adds parsing time, so one very wide file must not determine the schema width.
_MAX_EXTRA_FIELDS = 16
_PARTITION_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
# These patterns never backtrack, so they match fields of any length in linear time.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
# A record starts on a non-empty line and ends at the next unquoted line break.
_RECORD_PATTERN = literal(
    rf"(?<![^\n])(?!\r?(?:\n|\z)){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
)
_FIELD_PATTERN = literal(rf",((?:{_QUOTED_PATTERN})?+[^,]*+)")
_BYTE_ORDER_MARK = literal("\ufeff")
_CARRIAGE_RETURN = literal("\r")
_NEEDS_QUOTES_PATTERN = literal(r'[",\r\n]')
_COMPRESSED_SUFFIX_PATTERN = literal(
    r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"
)


class CsvFiles(NamedTuple):
    """The headers (``path``, ``header``) and raw records (``path``, ``record``) of a set of files.

    ``usual`` is the most common header, and ``path_bytes`` is the total size of the path strings.
    """

    headers: DataFrame
    records: DataFrame
    usual: list[str]
    file_count: int
    path_bytes: int


def file_name(uri: str) -> str:
    """Return a SQL expression that extracts ``file_name`` from a file URI."""
    return (
        f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B')) AS file_name"
    )


def _strip_bom(content: str) -> str:
    return f"IF(startswith({content}, {_BYTE_ORDER_MARK}), substr({content}, 2), {content})"


def _strip_carriage_return(line: str) -> str:
    return f"IF(endswith({line}, {_CARRIAGE_RETURN}), left({line}, length({line}) - 1), {line})"


def _split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, keeping quotes and dropping any trailing CR."""
    line = _strip_carriage_return(record)
    regex_split = f"regexp_extract_all(concat(',', {line}), {_FIELD_PATTERN})"
    return f"""IF(contains({record}, '"'), {regex_split}, split({line}, ','))"""


def _unquote(cell: str) -> str:
    unescaped = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""IF(startswith({cell}, '"') AND endswith({cell}, '"'), {unescaped}, {cell})"""


def _fields(record: str) -> str:
    return f"transform({_split_fields(record)}, cell -> {_unquote('cell')})"


def _read_raw_records(
    spark: SparkSession, paths: Paths, width: int, **options: bool
) -> DataFrame:
    """Read the raw text of each ``record``, along with its file's ``path`` and ``size``.

    Spark returns the exact text of records that do not have ``width`` fields. Those that do are
    reassembled, which may change their quoting and drops a trailing carriage return.
    """
    fields = [f"field_{index}" for index in range(width)]
    csv_df = spark.read.csv(
        paths,
        ", ".join(f"{name} string" for name in [*fields, "record"]),
        columnNameOfCorruptRecord="record",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # A file may mix LF and CRLF. The CR left over from an empty CRLF line is skipped as a comment.
        lineSep="\n",
        comment="\r",
        **options,
    )
    values_expr = (
        f"array({', '.join([*fields[:-1], _strip_carriage_return(fields[-1])])})"
    )
    cell = f"""IF(text RLIKE {_NEEDS_QUOTES_PATTERN}, concat('"', replace(text, '"', '""'), '"'), text)"""
    return csv_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        f"coalesce(record, array_join(transform({values_expr}, text -> {cell}), ',', '')) AS record",
    )


def _read_header_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file's raw header record without scanning large files in full."""
    is_large = f"size > {SMALL_FILE_BYTES}"
    line_id_expr = "monotonically_increasing_id() AS line"
    records = _read_raw_records(spark, paths, 1, multiLine=True)
    candidates_df = records.filter(f"NOT {is_large}").selectExpr("*", line_id_expr)
    if not records.filter(is_large).isEmpty():
        per_file_df = _read_raw_records(
            with_settings(spark, _PARTITION_PER_FILE_CONF), paths, 1, multiLine=True
        )
        large_df = per_file_df.filter(is_large).selectExpr("*", line_id_expr)
        # The limit stops each task after one record but returns only one overall, so collect them
        # in an observation. This adds one entry per large file on top of Spark's own file listing.
        large_df, observation = observe_metrics(
            large_df, "collect_list(struct(path, size, record, line)) AS rows"
        )
        large_df.limit(1).write.format("noop").mode("append").save()
        candidates_df = candidates_df.union(
            spark.createDataFrame(observation.get["rows"], candidates_df.schema)
        )
    return aggregate_by(
        candidates_df, ["path", "size"], "min_by(record, line) AS record"
    )


def _split_records(spark: SparkSession, paths: Paths, chosen: list[str]) -> DataFrame:
    """Read the ``chosen`` files in parallel splits, returning ``path`` and raw ``record`` text."""
    # Pin the split settings, or Spark would recompute splits whenever executors are added or removed.
    split_conf = {
        "spark.sql.files.minPartitionNum": get_shuffle_partitions(spark),
        "spark.sql.files.maxPartitionBytes": _MAX_SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SMALL_FILE_BYTES,
    }
    lines_df = with_settings(spark, split_conf).read.text(paths, lineSep="\n")
    records_df = find_records(lines_df.filter(is_in("_metadata.file_path", chosen)))
    return records_df.selectExpr(
        "path", f"{_strip_carriage_return('record')} AS record"
    )


def _dealt_out(records: DataFrame) -> DataFrame:
    # Unlike round-robin repartitioning, this is deterministic on retry without needing a sort.
    chunked_df = records.selectExpr(
        "*", f"monotonically_increasing_id() DIV {_RECORDS_PER_CHUNK} AS n"
    )
    return chunked_df.repartition(
        get_shuffle_partitions(records.sparkSession), "n"
    ).drop("n")


def open_files(spark: SparkSession, paths: Paths, multiline: bool = True) -> CsvFiles:
    """Read the file headers eagerly and build a lazy DataFrame of the raw records."""
    headers_df, metrics = checkpoint_with_metrics(
        _read_header_records(spark, paths).selectExpr(
            "path", "size", f"{_fields('record')} AS header"
        ),
        "coalesce(mode(to_json(header)), '[]') AS usual",
        "coalesce(max(size(header)), 0) AS widest",
        "count(*) AS files",
        "coalesce(sum(octet_length(path)), 0) AS path_bytes",
        "coalesce(sum(size), 0) AS bytes",
        "coalesce(max(size), 0) AS largest",
    )
    # Records wider than every header are rejected, so all accepted ones keep their exact text.
    common_header = json.loads(metrics["usual"])
    width = min(metrics["widest"], len(common_header) + _MAX_EXTRA_FIELDS) + 1
    records = _read_raw_records(
        spark, paths, width, header=True, multiLine=multiline
    ).drop("size")
    size_threshold = max(
        SMALL_FILE_BYTES, 2 * metrics["bytes"] // get_shuffle_partitions(spark)
    )
    if multiline and metrics["largest"] > size_threshold:
        # Safe to collect: there are fewer oversized files than shuffle partitions.
        oversized = headers_df.filter(f"size > {size_threshold}")
        oversized = dict(
            oversized.selectExpr(
                "path", f"path RLIKE {_COMPRESSED_SUFFIX_PATTERN}"
            ).collect()
        )
        record_dfs = [records.filter(f"NOT {is_in('path', oversized)}")]
        if uncompressed_paths := [
            path for path, is_compressed in oversized.items() if not is_compressed
        ]:
            record_dfs.append(_split_records(spark, paths, uncompressed_paths))
        if compressed_paths := [
            path for path, is_compressed in oversized.items() if is_compressed
        ]:
            record_dfs.append(
                _dealt_out(records.filter(is_in("path", compressed_paths)))
            )
        records = reduce(DataFrame.union, record_dfs)
    file_stats = common_header, metrics["files"], metrics["path_bytes"]
    return CsvFiles(headers_df.drop("size"), records, *file_stats)


def _add_column_positions(csv_files: CsvFiles, names: Sequence[str]) -> DataFrame:
    """Add each record's header ``width`` and the 1-based positions (``places``) of ``names``.

    The lookup table stays small because it only holds files that differ from the most common layout.
    """
    position_exprs = ", ".join(
        f"int(array_position(header, {literal(name)}))" for name in names
    )
    layouts_df = csv_files.headers.selectExpr(
        "path", f"array({position_exprs}, size(header)) AS layout"
    )
    default_positions = [
        csv_files.usual.index(name) + 1 if name in csv_files.usual else 0
        for name in names
    ]
    default_layout = (
        f"array({', '.join(map(str, default_positions))}, {len(csv_files.usual)})"
    )
    overrides_df = layouts_df.filter(f"layout <> {default_layout}")
    max_lookup_bytes = csv_files.path_bytes + csv_files.file_count * 8 * (
        len(names) + 7
    )
    size_hint = (
        max_lookup_bytes if max_lookup_bytes <= skew.MAX_BROADCAST_BYTES else None
    )
    return skew.lookup_join(
        csv_files.records, overrides_df, ["path"], "left", size_hint
    ).selectExpr(
        file_name("path"),
        "record",
        f"coalesce(layout, {default_layout}) AS places",
        "element_at(places, -1) AS width",
    )


def _extract_typed_columns(
    records: DataFrame, fields: Mapping[str, str], num_other_columns: int
) -> DataFrame:
    """Extract each requested field by position, unquote it and cast it to its declared type."""
    extract_exprs = []
    unquote_exprs = []
    cast_exprs = []
    for index, (name, data_type) in enumerate(fields.items()):
        column = quoted(name)
        extract_exprs.append(f"get(cells, places[{index}] - 1) AS {column}")
        unquote_exprs.append(f"{_unquote(column)} AS {column}")
        cast_exprs.append(
            f"{cast_field(column, data_type, name in FLAG_COLUMNS)} AS {column}"
        )
    if num_other_columns:
        other_positions = f"slice(places, {len(fields) + 1}, {num_other_columns})"
        extract_exprs.append(
            f"transform({other_positions}, place -> get(cells, place - 1)) AS {OTHER_COLUMNS}"
        )
        unquote_exprs.append(
            f"transform({OTHER_COLUMNS}, cell -> {_unquote('cell')}) AS {OTHER_COLUMNS}"
        )
        cast_exprs.append(
            f"transform({OTHER_COLUMNS}, cell -> {nullify_markers('cell')}) AS {OTHER_COLUMNS}"
        )
    rejected_expr = "IF(size(cells) > width, record, NULL) AS rejected_record"
    return (
        records.selectExpr("*", f"{_split_fields('record')} AS cells")
        .selectExpr("file_name", *extract_exprs, rejected_expr)
        .selectExpr("file_name", *unquote_exprs, "rejected_record")
        .selectExpr("file_name", *cast_exprs, "rejected_record")
    )


def parse_records(
    csv_files: CsvFiles, fields: Mapping[str, str], other_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into a row with its ``file_name`` and the typed ``fields``.

    Missing columns and fields are null. Values of ``other_columns`` are returned as strings in the
    ``OTHER_COLUMNS`` array to avoid name collisions. A record with more fields than its header is
    malformed: its raw text goes in ``rejected_record``, which is null for all other records.
    """
    return _extract_typed_columns(
        _add_column_positions(csv_files, [*fields, *other_columns]),
        fields,
        len(other_columns),
    )


def read_records(
    spark: SparkSession, paths: Paths, fields: Mapping[str, str], multiline: bool = True
) -> DataFrame:
    """Read the files at ``paths`` and parse them with ``parse_records``."""
    return parse_records(open_files(spark, paths, multiline), fields)


def get_column_names(csv_files: CsvFiles) -> list[str]:
    """Return the sorted, distinct column names across all headers."""
    names = csv_files.headers.selectExpr("explode(array_remove(header, '')) AS name")
    distinct_rows = names.distinct().take(MAX_COLUMNS + 1)
    if len(distinct_rows) > MAX_COLUMNS:
        raise ValueError(f"the files have more than {MAX_COLUMNS} different columns")
    return sorted(row.name for row in distinct_rows)


def accepted(records: DataFrame) -> DataFrame:
    """Filter rejected records out of the result of ``read_records``."""
    return records.filter("rejected_record IS NULL").drop("rejected_record")


def read_sales(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the accepted records from sales files, leaving ``date`` as a string."""
    return accepted(read_records(spark, paths, SALE_FIELDS))


def read_posts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the accepted records from post files, leaving ``date`` as a string."""
    return accepted(read_records(spark, paths, POST_FIELDS))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its ``file_name`` and its raw header as ``content``."""
    # Spark's readers skip zero-byte files, but its file listing includes them.
    listing_df = list_input_files(spark.read.text(folder)).toDF("path")
    combined_df = _read_header_records(spark, folder).unionByName(
        listing_df, allowMissingColumns=True
    )
    return aggregate_by(
        combined_df, [file_name("path")], "coalesce(max(record), '') AS content"
    )


def find_missing_columns(files_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per ``file_name`` and required column missing from the header in ``content``."""
    header_expr = f"regexp_extract({_strip_bom('content')}, {_RECORD_PATTERN}, 0)"
    required_expr = f"array({', '.join(map(literal, required))})"
    return files_df.selectExpr("file_name", f"{header_expr} AS header").selectExpr(
        "file_name",
        f"explode(array_except({required_expr}, {_fields('header')})) AS missing_column",
    )
