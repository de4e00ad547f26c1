"""Allow or block URLs using explicit rules and a learned per-host tree of path templates.

Pages are first counted by host and path shape (the path with numbers and ids replaced by
wildcards). The tree is then built level by level: segments that are rare, or whose label
distribution resembles that of their siblings, are merged into ``*`` along with their subtrees. A
template is rejected if the smoothed fraction of bad pages among its labelled pages is high.

To handle skew, large subtrees are processed with aggregations and lookup joins, so even a host
with a third of all pages is never collected into one task. Once a subtree is small enough, a
single task processes all of its remaining levels.
"""

import functools
import itertools
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menumood.functions.sql import literal
from menumood.llm.corpus import materialize_to_parquet
from menumood.operators.skew import checkpoint_with_size, lookup_join
from menumood.workspace import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
# Subtrees with at most this many path shapes run in a single task. Does not affect the result.
SHAPES_PER_TASK = 50_000
# A page is garbled if at least this fraction of its visible characters are symbols.
MAX_SYMBOL_FRACTION = 0.05

_COUNT_COLUMNS = ("pages", "labelled", "bad")
_PARENT_KEYS = ("host", "parent")
_SHAPE_SCHEMA = """host string, shape string, pages bigint, labelled bigint, bad bigint,
    segments array<string>"""


class Rule(NamedTuple):
    """A ``verdict`` for a ``host`` and its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for learning and scoring path templates.

    A segment with fewer than ``min_pages`` pages becomes a wildcard. A segment with at least
    ``min_labels`` labels is merged with its siblings unless it differs from them by more than
    ``distinct_z`` standard errors. Bad-page rates are smoothed with a pseudocount of
    ``prior_labels``: template rates towards the host rate, and host rates towards the global rate.
    A template is rejected if it has at least ``min_labels`` labels and its smoothed rate is at
    least ``min_purity``.
    """

    min_pages: int = 5
    min_labels: int = 3
    distinct_z: float = 2.0
    prior_labels: float = 2.0
    min_purity: float = 0.7


def is_garbled(html_col: str = "html") -> Column:
    """Flag pages whose visible text is empty or symbol-heavy, as a weak label for unrated pages.

    The result is null where ``html_col`` is null.
    """
    invisible_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;|\s++"
    visible_text = F.regexp_replace(html_col, invisible_pattern, "")

    def is_symbol_heavy(text: Column) -> Column:
        symbol_count = F.regexp_count(text, F.lit(r"[!#$%&*+<=>@^_|~]"))
        return symbol_count >= MAX_SYMBOL_FRACTION * F.length(text)

    return F.transform(F.array(visible_text), is_symbol_heavy)[0]


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign an allow or block verdict to each page.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for
    each input row.

    ``is_bad`` is true for unwanted pages and null for unlabelled ones. The longest matching rule
    wins, with ties broken by order in ``rules``. If no rule matches, the template sets the verdict.

    The host is parsed after the first ``://`` in ``url``, with ASCII letters lowercased. A URL that
    is null or has no ``://`` gets an empty host and path, and is allowed. Path depth is unlimited.
    Ids are passed through unchanged, and duplicate rows are each counted. Other columns are
    ignored, and empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    urls = materialize_to_parquet(
        _parse_urls(pages.select("page_id", "url", is_bad.alias("bad"))), "urls"
    )
    templates = learn_templates(urls.filter("host <> ''"), settings)
    scored_urls = lookup_join(urls, templates, ["host", "shape"], "left")
    return scored_urls.selectExpr(
        "*", f"{_matching_rule_expr(rules)} AS fit"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, IF(rejected, '{BLOCK}', '{ALLOW}')) AS verdict",
        "template",
        "purity",
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``template``, ``purity`` and ``rejected`` for each ``host`` and ``shape``."""
    count_exprs = (
        "count(*) AS pages",
        "count(bad) AS labelled",
        "count_if(bad) AS bad",
    )
    shapes = urls.groupBy("host", "shape").agg(*map(F.expr, count_exprs))
    shapes, metrics = checkpoint_with_metrics(
        shapes.selectExpr("*", "array_remove(split(shape, '/'), '') AS segments"),
        "coalesce(try_divide(sum(bad), sum(labelled)), 0) AS share",
    )
    shapes = checkpoint(_generalise_shapes(shapes, settings))
    shapes = shapes.selectExpr("*", "'/' || array_join(segments, '/') AS template")

    def smoothed_rate_expr(prior: str) -> str:
        weight = f"{float(settings.prior_labels)}D"
        return f"coalesce(try_divide(bad + {weight} * {prior}, labelled + {weight}), {prior})"

    global_rate = f"{metrics['share']}D"
    hosts = _sum_counts(shapes, "host").selectExpr(
        "host", f"{smoothed_rate_expr(global_rate)} AS host_share"
    )
    templates = lookup_join(
        _sum_counts(shapes, "host", "template"), hosts, ["host"]
    ).selectExpr(
        "host",
        "template",
        f"{smoothed_rate_expr('host_share')} AS purity",
        f"labelled >= {settings.min_labels} AND purity >= {float(settings.min_purity)}D AS rejected",
    )
    return lookup_join(
        shapes.select("host", "shape", "template"), templates, ["host", "template"]
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Extract ``host``, ``path`` and ``shape`` (the path with wildcards for ids and numbers)."""
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    hex_id_pattern = literal(
        r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{12,}+(?![0-9a-z])"
    )
    masked_path = f"regexp_replace(regexp_replace(path, {hex_id_pattern}, '<id>'), '[0-9]+', '<n>')"
    shape = f"concat_ws('/', array_remove(split({masked_path}, '/'), ''))"
    parsed = pages.selectExpr(
        "page_id", "bad", f"{lowercase_host} AS host", f"{path} AS path"
    )
    return parsed.selectExpr("*", f"{shape} AS shape")


def _matching_rule_expr(rules: Sequence[Rule]) -> str:
    """Build SQL for a struct of the longest matching ``rule`` and its ``verdict``, or null."""
    cases = [
        f"""WHEN endswith('.' || host, {literal("." + rule.host.lower())})
            AND startswith(path, {literal(rule.path)})
            THEN struct({literal(rule.host + rule.path)} AS rule, '{rule.verdict}' AS verdict)"""
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    null_struct = "CAST(NULL AS struct<rule: string, verdict: string>)"
    return f"CASE {' '.join(cases)} END" if cases else null_struct


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _should_keep_branch(
    branch_counts: Sequence[Column | int],
    parent_counts: Sequence[Column | int],
    settings: TreeSettings,
) -> Column | bool:
    """Return whether a branch should stay separate from its siblings.

    Counts are in ``_COUNT_COLUMNS`` order, and ``parent_counts`` includes the branch itself.
    """
    (pages, labelled, bad), (_, total_labelled, total_bad) = (
        branch_counts,
        parent_counts,
    )
    sibling_labelled = total_labelled - labelled
    scaled_diff = bad * total_labelled - labelled * total_bad
    # Two-proportion z-test of the branch against its siblings, rearranged to avoid division.
    scaled_variance = (
        total_bad * (total_labelled - total_bad) * labelled * sibling_labelled
    )
    is_significant = (
        total_labelled * scaled_diff * scaled_diff
        > settings.distinct_z**2 * scaled_variance
    )
    too_few_labels = (labelled < settings.min_labels) | (
        sibling_labelled < settings.min_labels
    )
    return (pages >= settings.min_pages) & (too_few_labels | is_significant)


def _generalise_shapes(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace ``segments`` that are rare or indistinguishable from their siblings with ``*``."""
    columns = shapes.columns
    completed_dfs = []
    small_subtree_dfs = []
    for level in itertools.count():
        completed_dfs.append(shapes.filter(f"size(segments) = {level}"))
        pending = shapes.filter(f"size(segments) > {level}").selectExpr(
            "*",
            f"{level} AS level",
            f"array_join(slice(segments, 1, {level}), '/') AS parent",
        )
        subtree_sizes = pending.groupBy(*_PARENT_KEYS).count()
        large_subtrees, lookup_size = checkpoint_with_size(
            subtree_sizes.filter(f"count > {SHAPES_PER_TASK}")
        )
        if not lookup_size:
            small_subtree_dfs.append(pending)
            break
        flagged = lookup_join(
            pending, large_subtrees, _PARENT_KEYS, "left", lookup_size
        )
        small_subtree_dfs.append(flagged.filter("count IS NULL").drop("count"))
        shapes = checkpoint(
            _generalise_level(flagged.filter("count IS NOT NULL"), settings).select(
                columns
            )
        )

    subtrees = functools.reduce(DataFrame.unionByName, small_subtree_dfs).groupBy(
        *_PARENT_KEYS
    )
    generalised = subtrees.applyInArrow(
        lambda group: _generalise_subtree(group, settings).select(columns),
        _SHAPE_SCHEMA,
    )
    return functools.reduce(DataFrame.union, completed_dfs, generalised)


def _generalise_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Generalise the segment at ``level`` in subtrees of any size."""
    branch_keys = [*_PARENT_KEYS, "segment"]
    total_columns = [f"all_{name}" for name in _COUNT_COLUMNS]
    with_segment = shapes.selectExpr("*", "segments[level] AS segment")
    parent_totals = _sum_counts(with_segment, *_PARENT_KEYS).toDF(
        *_PARENT_KEYS, *total_columns
    )
    counts = (
        [F.col(name).cast("double") for name in names]
        for names in (_COUNT_COLUMNS, total_columns)
    )
    kept_branches = lookup_join(
        _sum_counts(with_segment, *branch_keys), parent_totals, _PARENT_KEYS
    ).filter(_should_keep_branch(*counts, settings))
    with_segment = lookup_join(
        with_segment,
        kept_branches.selectExpr(*branch_keys, "true AS named"),
        branch_keys,
        "left",
    )
    segments_expr = (
        "transform(segments, (name, k) -> IF(k = level AND named IS NULL, '*', name))"
    )
    return with_segment.withColumn("segments", F.expr(segments_expr))


def _generalise_subtree(subtree: pa.Table, settings: TreeSettings) -> pa.Table:
    """Generalise the segments of one small subtree in memory, from its ``level`` down."""

    def sum_row_counts(group_rows: list[dict]) -> list[int]:
        return [sum(row[name] for row in group_rows) for name in _COUNT_COLUMNS]

    rows = subtree.to_pylist()
    stack = [(rows[0]["level"], rows)]
    while stack:
        level, node_rows = stack.pop()
        branches, children, parent_counts = (
            defaultdict(list),
            defaultdict(list),
            sum_row_counts(node_rows),
        )
        for row in node_rows:
            branches[row["segments"][level]].append(row)
        for segment, branch_rows in branches.items():
            new_segment = (
                segment
                if _should_keep_branch(
                    sum_row_counts(branch_rows), parent_counts, settings
                )
                else "*"
            )
            for row in branch_rows:
                row["segments"][level] = new_segment
                if len(row["segments"]) > level + 1:
                    children[new_segment].append(row)
        stack += [(level + 1, child_rows) for child_rows in children.values()]
    return pa.Table.from_pylist(rows)
