"""Fill-in-the-middle (FIM) examples, which move a middle span to the end to train infilling.

The formats follow Bavarian et al. (2022). Spark derives each document's split points and format
from a hash of its id, so results are reproducible regardless of partitioning. Tasks then split and
permute the descriptors of a ``PieceTable``; no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.sql import literal
from menumood.llm.arrays import rebatch_by_text_size
from menumood.llm.corpus import texts
from menumood.llm.piece_table import PieceTable, byte_offsets

PLAIN = "plain"
# A split document has three segments followed by their sentinels. Each format permutes these six.
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FORMS = {
    PLAIN: (PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE, SUFFIX_MARK, SUFFIX),
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}

_PERMUTATIONS = np.array(list(FORMS.values()))
_INVERSE_PERMUTATIONS = np.argsort(_PERMUTATIONS, axis=1)
_EXAMPLE_SCHEMA = """doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint,
    output string, output_sha256 string"""


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the three segments. They must not contain or overlap each other."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def check(self) -> None:
        """Raise ``ValueError`` if the sentinels cannot be located unambiguously in an output."""
        has_nested = any(a in b for a, b in permutations(self, 2))
        pairs = product(self, repeat=2)
        if has_nested or any(
            b.startswith(a[k:]) for a, b in pairs for k in range(1, len(a))
        ):
            raise ValueError(
                f"sentinels must not contain or overlap each other: {self}"
            )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    whole_lines: bool = False,
) -> DataFrame:
    """Convert each document to a FIM training example.

    Returns ``doc_id``, ``n`` (length in code points), ``form``, ``output`` and ``output_sha256``.
    ``percent`` of the documents are split into a prefix of ``prefix_chars`` code points, a middle
    of ``middle_chars`` and a suffix. ``spm_percent`` of these use the ``spm`` format (suffix,
    prefix, middle) and the rest use ``psm``, with a sentinel before each segment. Use a different
    ``seed`` for each epoch. ``whole_lines`` expands the middle to line boundaries, which suits
    source code.

    All other documents are ``plain``: unchanged, with null split lengths. Documents that are empty,
    contain a sentinel or have a null id are always ``plain``. Null text is treated as empty, texts
    are never truncated, and duplicate rows produce identical results. Other columns are ignored,
    and an empty input returns no rows.
    """
    sentinels.check()

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            original = PieceTable.of(batch["text"])
            form_indices = _form_indices(batch["form"])
            lengths = [
                batch[name].fill_null(0) for name in ("prefix_chars", "middle_chars")
            ]
            segments = original.cut(
                byte_offsets(original, np.column_stack(lengths).cumsum(axis=1))
            )
            permuted = segments.extended(sentinels, where=form_indices > 0).arranged(
                _PERMUTATIONS[form_indices]
            )
            output_batch = batch.drop_columns("text").append_column(
                "output", permuted.texts()
            )
            yield output_batch.append_column("output_sha256", permuted.digests())

    splits = _sample_splits(texts(docs), seed, percent, spm_percent, sentinels)
    return (_expand_to_line_boundaries(splits) if whole_lines else splits).mapInArrow(
        transform_partition, _EXAMPLE_SCHEMA
    )


def restore(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form``, and ``restored_sha256``.

    Existing columns with these names are overwritten. Both are null if the output is null, the
    format is unknown, or the format's sentinels are missing or out of order.
    """
    sentinels.check()
    sentinel_sizes = np.array([len(sentinel.encode()) for sentinel in sentinels])

    @F.arrow_udf("text string, sha256 string")
    def restore_text(output: pa.Array, form: pa.Array) -> pa.Array:
        output_text = output.fill_null("")
        form_indices = _form_indices(form)
        sentinel_order = _PERMUTATIONS[form_indices, ::2] - PREFIX_MARK
        sentinel_offsets = np.column_stack(
            [pc.find_substring(output_text, sentinel) for sentinel in sentinels]
        )
        starts = np.take_along_axis(sentinel_offsets, sentinel_order, axis=1)
        is_valid_fim = (
            (form_indices > 0) & (starts[:, 0] == 0) & (np.diff(starts) > 0).all(axis=1)
        )
        boundaries = np.stack(
            [starts, starts + sentinel_sizes[sentinel_order]], axis=2
        ).reshape(len(form_indices), -1)
        segments = PieceTable.of(output_text).cut(
            boundaries[:, 1:] * is_valid_fim[:, None]
        )
        restored = segments.arranged(_INVERSE_PERMUTATIONS[form_indices, :PREFIX_MARK])
        is_restorable = (is_valid_fim | (form_indices == 0)) & np.asarray(
            output.is_valid()
        )
        columns = restored.texts(), restored.digests()
        return pa.StructArray.from_arrays(
            columns, ["text", "sha256"], mask=pa.array(~is_restorable)
        )

    restored_df = examples.withColumn("restored", restore_text("output", "form"))
    return restored_df.withColumns(
        {
            "restored": F.col("restored.text"),
            "restored_sha256": F.col("restored.sha256"),
        }
    )


def _sample_splits(
    docs: DataFrame, seed: int, percent: int, spm_percent: int, sentinels: Sentinels
) -> DataFrame:
    """Add ``n``, ``form`` and the split lengths, using four 32-bit values hashed from seed and id."""
    draws = [f"bigint(conv(substr(hashed, {8 * k + 1}, 8), 16, 10))" for k in range(4)]
    split_a, split_b = (f"{draw} % (n + 1)" for draw in draws[:2])
    has_sentinel = " OR ".join(
        f"contains(text, {literal(sentinel)})" for sentinel in sentinels
    )
    form_expr = f"""CASE
        WHEN doc_id IS NULL OR n = 0 OR {draws[2]} % 100 >= {percent:d} OR {has_sentinel} THEN '{PLAIN}'
        WHEN {draws[3]} % 100 < {spm_percent:d} THEN 'spm' ELSE 'psm' END"""
    hash_expr = f"sha2('{seed:d}:' || string(doc_id), 256) AS hashed"
    return docs.selectExpr("*", hash_expr, "bigint(length(text)) AS n").selectExpr(
        "doc_id",
        "n",
        f"{form_expr} AS form",
        f"IF(form = '{PLAIN}', NULL, least({split_a}, {split_b})) AS prefix_chars",
        f"IF(form = '{PLAIN}', NULL, abs({split_a} - {split_b})) AS middle_chars",
        "text",
    )


def _expand_to_line_boundaries(splits: DataFrame) -> DataFrame:
    """Move the first split point to the start of its line, and the second past the next newline."""
    newline = literal("\n")
    start = f"prefix_chars - length(substring_index(left(text, int(prefix_chars)), {newline}, -1))"
    end = f"coalesce(nullif(locate({newline}, text, int(prefix_chars + middle_chars) + 1), 0), n)"
    split_exprs = {"prefix_chars": start, "middle_chars": f"{end} - ({start})"}
    return splits.withColumns(
        {name: F.expr(expr) for name, expr in split_exprs.items()}
    )


def _form_indices(forms: pa.Array) -> np.ndarray:
    """Return each format's index in ``FORMS``: 0 for plain, -1 for unknown."""
    return (
        pc.index_in(forms, pa.array(list(FORMS), forms.type)).fill_null(-1).to_numpy()
    )
