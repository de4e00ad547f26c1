"""Parallel record extraction from large CSV files whose quoted fields may contain line breaks.

Spark's text source divides a file into line-aligned splits. Whether a line ends inside quotes
depends only on its text and its initial quote state. The first pass reduces each split to its
final state for either initial state, which determines the initial state of the next split. The
second pass then merges lines into records within each split. Only the fragments of records that
cross a split boundary are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from menumood.functions.sql import CUMULATIVE_FRAME, literal, over
from menumood.operators.grouping import aggregate_by
from menumood.operators.skew import lookup_join

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a quoted field only at the start of the field. The pattern never backtracks.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = literal(
    rf'\A(?!\r)(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_CARRIAGE_RETURN = literal("\r")
_SPLIT_KEY = "xxhash64(path, start)"
_FRAGMENT_SCHEMA = "path string, start bigint, record string, begins boolean, ends boolean, header boolean"


class _Split(NamedTuple):
    """A split's location, whether it starts ``inside`` quotes, and its ``header`` index (or -1)."""

    path: str
    start: int
    inside: bool
    header: int


def _is_non_blank_expr(text_expr: str) -> str:
    """Build a predicate for whether Spark's CSV source keeps a record with this leading text."""
    return f"({text_expr} <> '' AND NOT startswith({text_expr}, {_CARRIAGE_RETURN}))"


def _flag_quote_state(text_df: DataFrame) -> DataFrame:
    """Flag whether each line ends in quotes if it starts outside (``opens``) or in (``stays``)."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "value AS line",
        f"""contains(value, '"') AND value RLIKE {_ENDS_IN_QUOTES_PATTERN} AS opens""",
        f"""NOT contains(value, '"') OR concat('"', value) RLIKE {_ENDS_IN_QUOTES_PATTERN} AS stays""",
    ).selectExpr("*", f"{_SPLIT_KEY} AS split")


def _find_splits(lines: DataFrame) -> dict[int, _Split]:
    """Propagate quote state across each file's splits. Like Spark, keep one entry per split."""
    # Each line either sets the quote state unconditionally, toggles it, or leaves it unchanged.
    transitions = aggregate_by(
        lines.selectExpr("*", "monotonically_increasing_id() AS number"),
        ["path", "start", "split"],
        "coalesce(max(IF(opens AND stays, number, NULL)), -1) AS opened",
        "coalesce(max(IF(opens OR stays, NULL, number)), -1) AS closed",
        "collect_list(IF(opens AND NOT stays, number, NULL)) AS reversals",
        f"min(IF({_is_non_blank_expr('line')}, number, NULL)) - min(number) AS first_filled",
    ).selectExpr(
        "* EXCEPT (reversals)",
        "size(filter(reversals, number -> number > greatest(opened, closed))) % 2 = 1 AS reverses",
    )
    splits = {}
    for path, rows in groupby(sorted(transitions.collect()), lambda row: row.path):
        in_quotes = header_seen = False
        for row in rows:
            header_index = (
                -1 if header_seen or row.first_filled is None else row.first_filled
            )
            splits[row["split"]] = _Split(path, row.start, in_quotes, header_index)
            base_state = (
                in_quotes if row.opened == row.closed else row.opened > row.closed
            )
            in_quotes = base_state != row.reverses
            header_seen = header_seen or header_index >= 0
    return splits


def _ends_in_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return a mask of the consecutive lines that end inside quotes, given the initial state."""
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            starts_in_quotes,
            (opens ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )


def _merge_multiline_records(
    batches: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Merge a split's lines into records, yielding each array and whether its records end here."""

    def join_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
        offsets = pa.array(np.r_[0, end_offsets], pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        )

    buffered_lines = []
    for batch in batches:
        ends_in_quotes = _ends_in_quotes(batch, in_quotes)
        in_quotes = ends_in_quotes[-1]
        buffered_lines.append(batch["line"])
        if not ends_in_quotes.all():
            lines = pa.concat_arrays(buffered_lines)
            end_offsets = np.flatnonzero(~ends_in_quotes) + 1 + len(lines) - len(batch)
            buffered_lines = [lines[end_offsets[-1] :]]
            yield join_lines(lines, end_offsets), True
    if in_quotes:
        lines = pa.concat_arrays(buffered_lines)
        yield join_lines(lines, [len(lines)]), False


def _extract_fragments(lines: DataFrame, splits: Mapping[int, _Split]) -> DataFrame:
    """Return each split's record fragments, flagging if the record ``begins`` or ``ends`` there."""

    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch["split"].to_numpy()
            boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, split_batches in groupby(
            slice_by_split(batches), lambda batch: batch["split"][0].as_py()
        ):
            split, offset = splits[key], 0
            for fragments, ends_record in _merge_multiline_records(
                split_batches, split.inside
            ):
                indices = offset + np.arange(len(fragments))
                offset += len(fragments)
                yield pa.record_batch(
                    {
                        "path": pa.repeat(
                            pa.scalar(split.path, fragments.type), len(fragments)
                        ),
                        "start": np.full(len(fragments), split.start, np.int64),
                        "record": fragments,
                        "begins": indices >= split.inside,
                        "ends": np.full(len(fragments), ends_record),
                        "header": indices == split.header,
                    }
                )

    decoded = lines.selectExpr(
        "split", "make_valid_utf8(line) AS line", "opens", "stays"
    )
    return decoded.mapInArrow(build_fragments, _FRAGMENT_SCHEMA)


def _reassemble_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate fragmented records into their ``whole`` text, keyed by starting ``split``."""
    record_number_expr = f"count_if(begins) {over(['path'], 'start, begins', CUMULATIVE_FRAME)} AS number"
    return aggregate_by(
        fragments.filter("NOT (begins AND ends)").selectExpr("*", record_number_expr),
        ["path", "number"],
        "min(start) AS start",
        "array_join(array_sort(collect_list(struct(start, record))).record, chr(10)) AS whole",
    ).selectExpr(f"{_SPLIT_KEY} AS split", "whole")


def find_records(text_df: DataFrame) -> DataFrame:
    """Return the ``path`` and text of each non-header ``record`` in an LF-delimited text scan.

    The scan is evaluated several times and must produce the same splits each time.
    """
    lines = _flag_quote_state(text_df)
    splits = _find_splits(lines)
    records = _extract_fragments(lines, splits).filter(
        f"begins AND NOT header AND {_is_non_blank_expr('record')}"
    )
    spanned_splits = {
        key for pair in pairwise(splits) if splits[pair[1]].inside for key in pair
    }
    if not spanned_splits:
        return records.select("path", "record")
    reassembled = _reassemble_fragments(
        _extract_fragments(lines.filter(lines["split"].isin(spanned_splits)), splits)
    )
    keyed_records = records.selectExpr(
        "path", "record", f"IF(ends, NULL, {_SPLIT_KEY}) AS split"
    )
    joined = lookup_join(keyed_records, reassembled, ["split"], "left")
    return joined.selectExpr("path", "coalesce(whole, record) AS record")
