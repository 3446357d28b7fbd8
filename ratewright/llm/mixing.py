"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are ordered by a seeded hash and concatenated, once per allowed epoch, into a stream that is
split into fixed-size blocks. The block budget is allocated by highest quotient, target / (2 * allocated blocks + 1),
and each source fills its quota from the start of its stream. No document is therefore repeated until its whole source
has been sampled, and at most one per source is truncated. The same rounding distributes each source's blocks across
shards, so every shard, and every prefix of the shard sequence, has the same proportions as the full mix.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ratewright.llm.corpus import WORD_PATTERN, repeated
from ratewright.operators.frames import aggregate, collect_summary, project
from ratewright.operators.joins import lookup_join
from ratewright.operators.ordering import with_running_totals
from ratewright.session import materialize
from ratewright.sources.tables import create_small_dataframe

Weights = Mapping[str | None, float]

_ROW_KEY = "struct(doc_id, xxhash64(source, text) AS content)"
_PLAN_SCHEMA = "source_no int, source string, source_size long, target double, blocks long, source_taken long"


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps how often a word is used."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 32
    shard_words: int = 2**24
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """Sampling plan for a mix of sources.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's ``source_size``
    and ``target``, the number of words ``taken`` including repeats, and their ``spans`` (``shard``, ``epoch``,
    ``first_word``, ``words``). ``quotas`` holds the number of ``blocks`` per ``source`` and ``shard``.
    """

    documents: DataFrame
    quotas: DataFrame

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat the plan's input rows once per time sampled. A truncated row counts if at least half is sampled."""
        repeat_counts = project(
            self.documents.filter("size > 0"),
            "key",
            times="(2 * taken + size) DIV (2 * size)",
        )
        return repeated(documents, _ROW_KEY, repeat_counts)


def allocate_capped_shares(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``limits`` while capacity remains."""
    shares = np.zeros(len(weights))
    has_capacity = weights > 0
    while has_capacity.any():
        shares[has_capacity] = (
            (total - shares[~has_capacity].sum())
            * weights[has_capacity]
            / weights[has_capacity].sum()
        )
        over_limit = shares > limits
        if not over_limit.any():
            break
        shares[over_limit], has_capacity[over_limit] = limits[over_limit], False
    return shares


def sainte_lague(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Allocate each seat to the highest-quotient party that is still below its limit. Ties go to the first party."""
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    # Allocate the highest quotients in bulk by rounding with a common divisor that leaves about one seat per party.
    allocated = np.minimum(
        np.ceil(votes * max(seats - len(votes), 0) / votes.sum() - 0.5).astype(
            np.int64
        ),
        limits,
    )

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = sorted(
        map(make_heap_entry, np.flatnonzero((allocated < limits) & (votes > 0)))
    )
    for _ in range(min(seats, limits[votes > 0].sum()) - allocated.sum()):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Plan a mix of ``documents`` by ``source``. The plan is deterministic for a given seed, regardless of row order.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources (sorted by code
    point, nulls last). Null is treated as a regular source, and sources without a weight are not sampled. Null and
    blank texts have size 0 and are skipped. A long text may span blocks and shards. Duplicate rows and rows with null
    or duplicate ids each count as a document. Empty input returns no rows, and extra columns are ignored.
    """
    size_expr = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0))"
    rows = project(
        documents,
        key=_ROW_KEY,
        row_no="monotonically_increasing_id()",
        source="string(source)",
        size=size_expr,
    )
    doc_sizes = materialize(rows)
    budgets = _allocate_source_budgets(
        dict(collect_summary(aggregate(doc_sizes, "source", size="sum(size)"))),
        weights,
        settings,
    )
    n_shards = max(
        1,
        math.ceil(
            sum(row["blocks"] for row in budgets)
            * settings.block_words
            / settings.shard_words
        ),
    )
    plan = create_small_dataframe(documents.sparkSession, budgets, _PLAN_SCHEMA)

    # Wrap the join key in a struct to make the join null-safe.
    with_sort_key = project(
        doc_sizes,
        "key",
        "row_no",
        "size",
        origin="struct(source)",
        draw=f"xxhash64({settings.seed}, key)",
    )
    with_plan = lookup_join(
        with_sort_key, project(plan, "*", origin="struct(source)"), ["origin"], "draw"
    ).drop("origin")
    with_offsets = with_running_totals(
        with_plan, ["source_no"], ["draw", "key", "row_no"], end="size"
    )
    with_spans = project(
        with_offsets, "*", doc_id="key.doc_id", spans=_spans(n_shards, settings)
    )
    taken_expr = "aggregate(spans, 0L, (total, span) -> total + span.words)"
    source_shards = project(
        plan, "source", "blocks", shard=f"explode(sequence(0L, {n_shards - 1}))"
    )
    quota_expr = (
        f"{_blocks_before('shard + 1', n_shards)} - {_blocks_before('shard', n_shards)}"
    )
    return Mix(
        project(
            with_spans,
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "spans",
            "key",
            taken=taken_expr,
        ),
        project(source_shards, "source", "shard", blocks=quota_expr),
    )


def _allocate_source_budgets(
    sizes: dict[str | None, int],
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    settings: MixSettings,
) -> list[dict]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    capacities = (
        np.array([sizes[source] for source in sources], np.int64) * settings.max_epochs
    )
    source_weights = np.array([weights.get(source, 0) for source in sources], float)
    targets = allocate_capped_shares(
        source_weights, capacities, settings.budget * sum(sizes.values())
    )
    blocks = sainte_lague(
        targets,
        round(targets.sum() / settings.block_words),
        -(-capacities // settings.block_words),
    )
    sampled_words = np.minimum(blocks * settings.block_words, capacities)
    columns = ("source_no", "source", "source_size", "target", "blocks", "source_taken")
    rows = zip(
        range(len(sources)),
        sources,
        map(sizes.get, sources),
        targets,
        blocks,
        sampled_words,
    )
    return [dict(zip(columns, row)) for row in rows]


def _blocks_before(shard: str, n_shards: int) -> str:
    """Build SQL for the number of a source's ``blocks`` that precede ``shard`` under a rounded even split."""
    return f"((2 * blocks * ({shard}) + {n_shards - 1}) DIV {2 * n_shards})"


def _spans(n_shards: int, settings: MixSettings) -> str:
    """Build SQL for the spans where a document ending at word offset ``end`` overlaps its source's blocks per shard."""
    start = "(epoch * source_size + end - size)"
    stop = f"least({start} + size, source_taken)"

    def shard_expr(offset: str) -> str:
        return f"(2 * (({offset}) DIV {settings.block_words}) + 1) * {n_shards} DIV (2 * blocks)"

    span_start = f"greatest({start}, {settings.block_words} * {_blocks_before('shard', n_shards)})"
    span_stop = f"least({stop}, {settings.block_words} * {_blocks_before('shard + 1', n_shards)})"
    span = f"struct(shard AS shard, epoch AS epoch, {span_start} - {start} AS first_word, {span_stop} - {span_start} AS words)"
    epoch_spans = f"transform(sequence({shard_expr(start)}, {shard_expr(f'{stop} - 1')}), shard -> {span})"
    epochs = (
        f"filter(sequence(0, {settings.max_epochs - 1}), epoch -> {start} < {stop})"
    )
    return f"filter(flatten(transform({epochs}, epoch -> {epoch_spans})), span -> span.words > 0)"
