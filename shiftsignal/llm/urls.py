"""Filter pages by URL using explicit rules, falling back to a per-host tree of path templates.

The tree is built top-down:

- numbers and ids within a segment are normalized to ``{n}`` and ``{id}``;
- a segment that is rare under its parent is treated as a variable (e.g. a title) and becomes ``*``;
- frequent siblings whose bad-label rate is not significantly different from their parent's merge
  into one branch, ``~``, and their subtrees are combined. The others keep their name.

Every branch is expanded to the full depth of its paths. Each pass counts prefixes of all lengths
and resolves each path down to the first level where multiple segments merge, since only a merge
changes the counts below it. The number of passes therefore depends on the number of merges along a
path, not on its depth.

A template is blocked if its smoothed bad-label rate is high. Only DataFrame functions are used.
URLs are pre-aggregated by shape (normalized path), and every join on a host or parent is salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project, union_all
from shiftsignal.functions.joins import merge_join
from shiftsignal.functions.text import literal
from shiftsignal.llm.joins import with_totals
from shiftsignal.llm.lambdas import let, prefix_scan
from shiftsignal.sources.scratch import materialize

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_HEX_ID = literal(
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{12,}+(?![a-z])"
)

# Number of salt buckets per shape. Each bucket is counted and joined back separately to avoid skew.
_NUM_SHUFFLE_PARTITIONS = 64

_COUNT_COLUMNS = ("urls", "labelled", "bad")

_PARENT_KEY = ["host", "parent"]


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for inferring and blocking path templates.

    Attributes:
        depth: Optional maximum tree depth. Deeper segments collapse into the wildcard ``**``.
        min_urls: Segments with fewer URLs than this are treated as variables.
        significance: Standard errors by which a branch must differ from its parent to stay unmerged.
        smoothing: Weight, in pseudo-counts, of the host-level and corpus-level priors.
        reject_purity: Smoothed bad-label rate above which a template is blocked.
    """

    depth: int | None = None
    min_urls: int = 5
    significance: float = 2.5
    smoothing: float = 4.0
    reject_purity: float = 0.6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    ``pages`` has ``page_id``, ``url`` and the label ``bad``: 1, 0, or anything else for unknown.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A null URL, or one without
    ``://``, has an empty host and path. The longest matching rule applies, and ``block`` wins ties;
    ``rule`` is null when the verdict comes from the template. Without labels no template is blocked.
    Duplicate rows are counted and preserved. Empty input returns an empty result.
    """
    parsed = materialize(_parsed(pages, settings.depth))
    shapes = aggregate(
        parsed,
        ["host", "shape", "part"],
        urls="count(*)",
        labelled="count_if(bad IN (0, 1))",
        bad="count_if(bad = 1)",
    )
    templates = _infer_templates(materialize(shapes), settings)
    matched = with_columns(
        parsed.join(templates, ["host", "shape", "part"]),
        fit=_longest_matching_rule_expr(rules),
    )
    verdict = f"coalesce(fit.verdict, if(purity > {settings.reject_purity}, 'block', 'allow'))"
    return matched.selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"{verdict} AS verdict",
        "template",
        "purity",
    )


def _parsed(pages: DataFrame, depth: int | None) -> DataFrame:
    host, path = (
        f"regexp_extract(nvl(url, ''), {_HOST_AND_PATH}, {group})" for group in (1, 2)
    )
    url_parts = project(
        pages,
        "page_id",
        bad="try_cast(bad AS double)",
        host=f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
        path=path,
        part=f"pmod(hash(page_id, url), {_NUM_SHUFFLE_PARTITIONS})",
    )
    truncated = "path"
    if depth is not None:
        truncated = (
            f"regexp_replace(path, '(?s)^((?:/++[^/]++){{{depth}}})/++.+', '$1/**')"
        )
    normalized = f"regexp_replace(regexp_replace({truncated}, {_HEX_ID}, '{{id}}'), '[0-9]+', '{{n}}')"
    return with_columns(
        url_parts, shape=f"trim(BOTH '/' FROM regexp_replace({normalized}, '//+', '/'))"
    )


def _infer_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each shape's ``template`` and that template's smoothed bad-label rate."""
    corpus_bad_rate = shapes.selectExpr(
        "nvl(sum(bad) / (sum(labelled) + 1), 0D)"
    ).first()[0]
    pending = with_columns(shapes, template="''", ahead="shape")
    finished = []
    while not pending.where("ahead != ''").isEmpty():
        finished.append(pending.where("ahead = ''"))
        pending = materialize(_grown(pending, settings))
    tree = union_all([*finished, pending])

    tree = with_totals(
        tree, ["host", "template"], spread_by="shape, part", **_sum_aggregations("own")
    )
    tree = with_totals(
        tree, ["host"], spread_by="shape, part", **_sum_aggregations("host")
    )
    weight = f"{settings.smoothing}D"
    prior = f"{weight} * {corpus_bad_rate}D"
    rest_of_host_rate = (
        f"(host_bad - own_bad + {prior}) / (host_labelled - own_labelled + {weight})"
    )
    purity = f"(own_bad + {weight} * {rest_of_host_rate}) / (own_labelled + {weight})"
    return project(tree, "host", "shape", "part", "template", purity=purity)


def _grown(tree: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the shapes with unresolved segments (``ahead``), extending each to its next merge."""
    steps = _explode_segments(tree)
    with_branches = merge_join(
        steps, _assign_branches(steps, settings), [*_PARENT_KEY, "segment", "part"]
    )
    paths = aggregate(
        with_branches,
        ["host", "shape_hash", "part"],
        whole="first(whole, true)",
        branches="sort_array(collect_list(if(segment = '', NULL, struct(level, branch, merges))))",
    ).where("whole.ahead != ''")
    first_merge = "nullif(int(array_position(branches.merges, true)), 0)"
    paths = paths.selectExpr(
        "whole.*", "branches", f"nvl({first_merge}, size(branches)) AS taken"
    )
    return with_columns(
        paths,
        template="template || array_join(slice(branches.branch, 1, taken), '')",
        ahead="substring(ahead, length(substring_index(ahead, '/', taken)) + 2)",
    ).select(*tree.columns)


def _explode_segments(tree: DataFrame) -> DataFrame:
    """Explode each shape into one row per unresolved ``segment``, with its prefix hash as ``parent``.

    A sentinel row with an empty segment ends each path and carries the input row in ``whole``.
    """
    segment_hashes = (
        "transform(segments, (segment, level) -> xxhash64(start, level, segment))"
    )
    steps = let(
        "transform(segments, (segment, level) -> struct(level AS level, segment AS segment,"
        " start ^ nvl(get(hashes, level - 1), 0) AS parent))",
        segments="split(if(ahead = '', '', ahead || '/'), '/')",
        start="xxhash64(template)",
        hashes=prefix_scan("{} ^ {}", segment_hashes),
    )
    exploded = with_columns(tree, shape_hash="xxhash64(shape)").selectExpr(
        "*", f"inline({steps})"
    )
    return project(
        exploded,
        *(*_PARENT_KEY, "segment", "level", "shape_hash", "part", *_COUNT_COLUMNS),
        whole=f"if(segment = '', struct({', '.join(tree.columns)}), NULL)",
    )


def _assign_branches(steps: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each segment to a ``branch`` and flag whether it ``merges`` with its siblings."""
    segment_counts = aggregate(
        steps,
        [*_PARENT_KEY, "segment"],
        **_sum_aggregations("own"),
        parts="collect_set(part)",
    )
    totals = {f"all_{column}": f"sum(own_{column})" for column in _COUNT_COLUMNS}
    segments = with_totals(
        materialize(segment_counts), _PARENT_KEY, spread_by="segment", **totals
    )

    # Variance of the branch's bad-label count if its labels were a random sample of the parent's.
    parent_bad_rate = "try_divide(all_bad, all_labelled)"
    finite_population_correction = "(1 - try_divide(own_labelled, all_labelled))"
    variance = f"own_labelled * {parent_bad_rate} * (1 - {parent_bad_rate}) * {finite_population_correction}"
    deviation = f"abs(own_bad - own_labelled * {parent_bad_rate}) - 0.5"
    is_significant = f"{deviation} > {settings.significance} * sqrt({variance})"
    branch = f"""CASE
        WHEN segment = '' THEN ''
        WHEN own_urls < {settings.min_urls} THEN '/*'
        WHEN own_urls = all_urls OR {is_significant} THEN '/' || segment
        ELSE '/~' END"""
    # Under a branch with too few URLs every segment is a variable, whether or not subtrees merge.
    merges = f"count(*) > 1 AND sum(own_urls) >= {settings.min_urls}"
    with_branches = with_columns(segments, branch=branch)
    with_merge_flags = with_totals(
        with_branches, [*_PARENT_KEY, "branch"], spread_by="segment", merges=merges
    )
    return project(
        with_merge_flags,
        *_PARENT_KEY,
        "segment",
        "branch",
        "merges",
        part="explode(parts)",
    )


def _sum_aggregations(prefix: str) -> dict[str, str]:
    return {f"{prefix}_{column}": f"sum({column})" for column in _COUNT_COLUMNS}


def _longest_matching_rule_expr(rules: Sequence[UrlRule]) -> str:
    candidates = ["CAST(NULL AS struct<length: int, verdict: string, rule: string>)"]
    for verdict, host, path in rules:
        domain = literal(f".{host.lower()}")
        name = literal(host.lower() + path)
        is_match = (
            f"endswith('.' || host, {domain}) AND startswith(path, {literal(path)})"
        )
        rule_struct = f"struct(length({name}) AS length, {literal(verdict)} AS verdict, {name} AS rule)"
        candidates.append(f"if({is_match}, {rule_struct}, NULL)")
    return f"array_max(array({', '.join(candidates)}))"
