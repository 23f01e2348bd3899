"""Resample the sources of a corpus to target weights, using only DataFrame functions.

A word budget is allocated to sources in proportion to their weights. To avoid oversampling a small
source with a large weight, each is clamped at ``max_epochs`` times its size, and the excess is
redistributed until no source exceeds its limit. This is water-filling: all unclamped sources get
the same *level* of words per unit of weight.

A source with a target of 2.4 times its size contributes every document twice, plus a sample of 40%
of its words. The sample takes documents in seeded hash order until the target is met, so the error
is at most half a document. Bernoulli sampling could miss the target by much more.

The plan is stored as one row per source, the *recipe*. Text is scanned once to count words, and
only the counts are shuffled. No source is sorted in a single task: its hash range is split into
strata, whose totals identify the stratum where the target is reached, and only that one is sorted.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from shiftsignal.functions.arithmetic import double
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import hash_join, lookup_join
from shiftsignal.functions.text import literal
from shiftsignal.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Null-safe join key: unlike the source column, this is never null.
_SOURCE_KEY = "coalesce('=' || source, '')"

_SAMPLING_HASH_BITS = 60


@dataclass(frozen=True)
class MixSettings:
    """Configuration for the size of the mix and its oversampling limit.

    Attributes:
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum target per source, as a multiple of its size. Rounded up, this is also
            the maximum number of copies of any document.
        seed: Seed for sampling the documents of a fractional epoch.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.budget < float("inf") and 0 < self.max_epochs < float("inf")):
            raise ValueError(
                "The budget must be 0 or more, the epochs above 0, and both finite."
            )

    @property
    def draw(self) -> str:
        """SQL for a document's seeded sampling hash, reproducible on any system with MD5."""
        digest = f"md5(concat_ws(':', '{self.seed}', string(doc_id), text))"
        return f"bigint(conv(left({digest}, {_SAMPLING_HASH_BITS // 4}), 16, 10))"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines the number of copies of each document.

    Attributes:
        measured: Document sizes, as returned by ``measure_documents``.
        recipe: One row per ``source``, with its ``weight``, ``source_size`` and ``target`` in words,
            and a ``clamped`` flag. Each document gets ``whole`` copies, plus one if its sampling
            hash is below ``cutoff``.
        source_count: Number of rows in the recipe.
    """

    settings: MixSettings
    measured: DataFrame
    recipe: DataFrame
    source_count: int

    def shares(self) -> DataFrame:
        """Return each measured row's number of ``copies`` and their total word count, ``taken``."""
        joined = _join_source_stats(self.measured, self.recipe, self.source_count)
        copies = "whole + int(draw < cutoff)"
        return project(
            joined,
            *("doc_id", "size", "source_size", "target"),
            taken=f"size * ({copies})",
            copies=copies,
            source="source",
        )

    def report(self) -> DataFrame:
        """Return planned and actual totals per source, for review before writing the mix.

        ``taken`` counts words and ``copies`` counts rows, both including repeats. ``left_out``
        counts rows that are never sampled. ``epochs`` is null for a source with no words.
        """
        totals = aggregate(
            with_columns(self.shares(), source_key=_SOURCE_KEY),
            ["source_key"],
            taken="sum(taken)",
            copies="sum(copies)",
            left_out="count_if(copies = 0)",
        )
        return project(
            hash_join(self.recipe, totals, ["source_key"]),
            *("source", "weight", "source_size", "target", "clamped"),
            *("taken", "copies", "left_out"),
            epochs="try_divide(taken, source_size)",
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, one row per copy, numbered by an added or replaced ``epoch``.

        Documents from sources that were not measured are dropped. Text is only shuffled if there
        are too many sources to broadcast.
        """
        key_col, hash_col, rule_col = (
            f"{name}_{uuid4().hex}" for name in ("key", "draw", "rule")
        )
        rules = project(
            self.recipe, **{key_col: "source_key", rule_col: "struct(whole, cutoff)"}
        )
        hashed = with_columns(
            docs, **{key_col: _SOURCE_KEY, hash_col: self.settings.draw}
        )
        joined = lookup_join(
            hashed, rules, [key_col], spread_by=hash_col, lookup_rows=self.source_count
        )
        copies = f"{rule_col}.whole + int({hash_col} < {rule_col}.cutoff)"
        repeated = with_columns(
            joined.where(f"{copies} > 0"), epoch=f"explode(sequence(1, {copies}))"
        )
        return repeated.drop(key_col, hash_col, rule_col)


def measure_documents(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Materialize ``doc_id``, ``source_key``, word count (``size``) and sampling hash (``draw``).

    Words are split on ASCII whitespace, and null text has zero words. Other columns are ignored.
    """
    word_count = f"bigint(regexp_count(coalesce(text, ''), {literal(_WORD)}))"
    return materialize(
        project(
            docs, "doc_id", source_key=_SOURCE_KEY, size=word_count, draw=settings.draw
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of docs (``doc_id``, ``source``, ``text``) using weights (``source``, ``weight``).

    Null is treated as a regular source. Multiple weights for a source are summed. Null, negative
    and non-finite weights count as 0, and sources with no weight are excluded. If all remaining
    sources reach their limit, the mix stays under budget. Empty input produces an empty mix.

    Rows that match on all three columns get the same number of copies and count as one document at
    the sampling cutoff. Documents with no words are copied as usual but use none of the budget.
    """
    doc_sizes = measure_documents(docs, settings)
    valid_weights = project(
        weights, source_key=_SOURCE_KEY, weight="double(weight)"
    ).where("weight > 0 AND weight < double('inf')")
    weighted = hash_join(
        aggregate(
            doc_sizes, ["source_key"], source_size="sum(size)", documents="count(*)"
        ),
        aggregate(valid_weights, ["source_key"], weight="sum(weight)"),
        ["source_key"],
        "left",
    )
    capacity = f"{double(settings.max_epochs)} * source_size"
    sources = materialize(
        with_columns(weighted, weight="coalesce(weight, 0D)", capacity=capacity)
    )
    source_count, total_words = sources.selectExpr(
        "count(*)", "coalesce(sum(source_size), 0)"
    ).first()

    allocation = f"{double(solve_water_filling(sources, settings.budget * total_words))} * weight"
    targets = with_columns(
        sources,
        target=f"least({allocation}, capacity)",
        clamped=f"{allocation} > capacity",
    )
    targets = with_columns(
        targets, whole="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    cutoffs = _compute_cutoffs(
        doc_sizes,
        with_columns(targets, rest="target - whole * source_size"),
        source_count,
    )
    recipe = project(
        hash_join(targets, cutoffs, ["source_key"], "left"),
        "source_key",
        "if(source_key = '', NULL, substring(source_key, 2)) AS source",
        *("weight", "source_size", "target", "clamped", "whole"),
        cutoff="coalesce(cutoff, 0)",
    )
    return MixPlan(settings, doc_sizes, materialize(recipe), source_count)


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of ``weight`` that fill the budget, subject to each ``capacity``.

    Each iteration clamps the sources at capacity and redistributes the remaining budget. The level
    never decreases, and has converged once an iteration clamps no additional source.
    """
    level, num_clamped = 0.0, -1
    while True:
        at_capacity = f"{double(level)} * weight >= capacity"
        totals = aggregate(
            sources,
            [],
            clamped=f"count_if({at_capacity})",
            spent=f"sum(if({at_capacity}, capacity, 0))",
            open_weight=f"sum(if({at_capacity}, 0, weight))",
        ).first()
        if totals.clamped <= num_clamped or not totals.open_weight:
            return level
        level = max(level, (budget - totals.spent) / totals.open_weight)
        num_clamped = totals.clamped


def _compute_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, source_count: int
) -> DataFrame:
    """Return each source's hash ``cutoff``, so that the documents below it total closest to ``rest``.

    A source of n documents has about sqrt(n) strata of sqrt(n) documents, which bounds both windows.
    """
    stratum_keys = ["source_key", "stratum"]
    stratum_width = f"{1 << _SAMPLING_HASH_BITS} DIV ceil(sqrt(documents))"
    remainders = project(
        sources.where("rest > 0"), "source_key", "rest", span=stratum_width
    )
    stratified = with_columns(
        _join_source_stats(doc_sizes, remainders, source_count), stratum="draw DIV span"
    )

    strata = aggregate(stratified, stratum_keys, size="sum(size)", rest="max(rest)")
    words_needed = f"rest - {_cumulative_words_before('stratum')}"
    cutoff_strata = with_columns(strata, missing=words_needed).where(
        "missing > 0 AND missing <= size"
    )
    candidates = lookup_join(
        stratified,
        cutoff_strata.select(*stratum_keys, "missing"),
        stratum_keys,
        spread_by=None,
        lookup_rows=source_count,
    )
    sizes_by_hash = aggregate(
        candidates, ["source_key", "draw"], size="sum(size)", missing="max(missing)"
    )
    flagged = with_columns(
        sizes_by_hash, fits=f"{_cumulative_words_before('draw')} + size / 2 < missing"
    )
    cutoff = "coalesce(max(if(fits, draw + 1, NULL)), min(draw))"
    return aggregate(flagged, ["source_key"], cutoff=cutoff)


def _cumulative_words_before(order_by: str) -> str:
    return f"(sum(size) OVER (PARTITION BY source_key ORDER BY {order_by}) - size)"


def _join_source_stats(
    doc_sizes: DataFrame, source_stats: DataFrame, source_count: int
) -> DataFrame:
    return lookup_join(
        doc_sizes,
        source_stats,
        ["source_key"],
        spread_by="draw",
        lookup_rows=source_count,
    )
