"""Jaccard similarity self-join of documents on word n-grams, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each distinct text is
embedded as a fixed-length signature of MinHash tokens. A bucket samples a few signature positions and assigns each of
its sets to child buckets by its tokens at those positions, so similar sets tend to follow the same path. Buckets are
split until they are small or their sets are already similar, then compared by brute force, first on signatures and then
exactly. Deeper splitting requires more repetitions to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    label_components,
    expand_ranges,
    splitmix64,
    rebatch_by_size,
)
from ratewright.llm.components import connected_components
from ratewright.llm.corpus import (
    PLAIN_TEXT,
    text_digest,
    with_ordered_id,
    repeated,
    with_texts,
)
from ratewright.llm.overlap import find_links_in_tiles
from ratewright.llm.shingles import (
    SLAB_BYTES,
    to_shingle_sets,
    hash_words,
    compute_minhashes,
    compute_shingles,
)
from ratewright.llm.tiles import build_tiling
from ratewright.operators.frames import aggregate, project, union_all
from ratewright.operators.joins import lookup_join, salted_join
from ratewright.session import Store, materialize, temporary_tables

# Number of splits a task applies before Spark counts bucket sizes. Few sets reach the later passes.
_FIRST_SPLITS, _LATER_SPLITS = 4, 8
_NUM_PROBES = 8
_CELL_SCHEMA = "cell long, set_id long, members long, least long"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    ``recall`` is the probability of finding a pair whose similarity is exactly ``threshold``; it is higher for more
    similar pairs. ``tokens`` is the MinHash signature length. Buckets of up to ``small_bucket`` sets are not split
    further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    tokens: int = 128
    small_bucket: int = 250
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold matches on 0, 1, 2, ... tokens."""
        n, p = self.tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a pair to be verified exactly. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed for a pair to collide after ``depth`` splits, within half the false negative budget."""
        match_rates = np.arange(self.least_agreement, self.tokens + 1) / self.tokens
        pmf = self._agreement_odds()[self.least_agreement :]
        num_positions, p_extra = divmod(1 / self.threshold, 1)
        p_collision = np.ones(len(match_rates))
        for _ in range(depth):
            p_miss = 1 - match_rates * p_collision
            p_collision = 1 - p_miss**num_positions * (1 - p_extra + p_extra * p_miss)
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - (1 - p_collision) ** runs) >= (1 + self.recall) / 2
        )


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their lower-cased word n-gram sets meets the threshold.
    ``n_links`` counts a document's links, including exact duplicates. A class is a connected component, identified by
    its smallest ``doc_id``.

    A text with too few words is a single n-gram, so null, empty and blank texts form one class. Texts are not
    truncated. Repeated rows count as exact duplicates. Rows with a null or duplicate id are still matched on their
    text, and a class with only null ids has a null ``class_id``. Empty input returns no rows, and other columns are
    ignored.
    """
    return _cluster_documents(documents, settings, count_links=True).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` class, with all columns. Ties keep one row."""
    representatives = _cluster_documents(documents, settings, count_links=False).filter(
        "is_first"
    )
    keep_counts = project(
        representatives, key="struct(doc_id, digest)", times="1"
    ).distinct()
    return repeated(
        documents, f"struct(doc_id, {text_digest('text')} AS digest)", keep_counts
    )


def _cluster_documents(
    documents: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    with temporary_tables(documents.sparkSession, "jaccard-join") as store:
        signatures = store(_embed_documents(documents, settings))
        deduped = aggregate(
            signatures,
            "digest",
            copies="count(*)",
            doc_id="min(doc_id)",
            tokens="first(tokens)",
        )
        texts = store(with_ordered_id(deduped, "set_id", F.desc("copies"), "digest"))

        cells = store(
            _find_candidate_cells(texts.select("set_id", "tokens"), settings, store)
        )
        candidates = texts.join(cells.select("set_id").distinct(), "set_id").select(
            "digest", "set_id", "copies"
        )
        shingle_sets = store(
            _build_shingle_sets(with_texts(candidates, documents), settings)
        )
        tiles, known_edges = build_tiling(
            cells, shingle_sets, store, None if count_links else settings.threshold
        )
        links = store(find_links_in_tiles(tiles, settings.threshold))
        components = connected_components(
            known_edges.union(links.select("a", "b")), store
        ).toDF("set_id", "component")

        link_counts = aggregate(
            project(links, "links", set_id="b"), "set_id", links="sum(links)"
        )
        joined = (
            texts.drop("tokens")
            .join(components, "set_id", "left")
            .join(link_counts, "set_id", "left")
        )
        members = store(
            joined.withColumn("component", F.coalesce("component", "set_id"))
        )
        return materialize(
            _label_documents(signatures.select("doc_id", "digest"), members)
        )


def _label_documents(doc_digests: DataFrame, members: DataFrame) -> DataFrame:
    """Join the cluster assignments of the distinct texts back to the documents."""
    classes = aggregate(
        members,
        "component",
        class_size="sum(copies)",
        first="min(struct(doc_id IS NULL, doc_id, digest))",
    )
    text_labels = salted_join(members, classes, ["component"], "set_id").drop("doc_id")
    return project(
        salted_join(doc_digests, text_labels, ["digest"], "doc_id"),
        "doc_id",
        "digest",
        "class_size",
        class_id="first.doc_id",
        n_links="coalesce(links, 0) + copies - 1",
        is_first="doc_id <=> first.doc_id AND digest = first.digest",
    )


def _text_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    return compute_shingles(
        words.hashes, words.text_bounds[:-1], np.diff(words.text_bounds), shingle_words
    )


def _embed_documents(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLAB_BYTES):
            minhashes = compute_minhashes(
                *_text_shingles(batch["text"], settings.shingle_words),
                settings.tokens,
                settings.seed,
            )
            tokens = (splitmix64(minhashes.ravel().astype(np.uint64)) >> 48).astype(
                np.int16
            )
            offsets = np.arange(len(batch) + 1) * settings.tokens
            yield batch.drop_columns("text").append_column(
                "tokens", to_list_array(tokens, offsets)
            )

    texts = project(
        documents, doc_id="bigint(doc_id)", digest=text_digest("text"), text=PLAIN_TEXT
    )
    return texts.mapInArrow(
        embed_partition, "doc_id long, digest binary, tokens array<short>"
    )


def _build_shingle_sets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLAB_BYTES):
            elements = to_shingle_sets(
                *_text_shingles(batch["text"], settings.shingle_words)
            )
            yield batch.select(["set_id", "copies"]).append_column("elements", elements)

    return texts.mapInArrow(
        shingle_partition, "set_id long, copies long, elements array<long>"
    )


def _find_candidate_cells(
    sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Find the cells: groups of candidate sets that need exact verification.

    The initial runs are enough for pairs whose buckets are not split again. Sets in buckets that are split again get
    additional runs, depending on the depth reached.
    """
    cell_dfs, runs_done, depth = [], 0, _FIRST_SPLITS
    while runs_done < (runs_needed := settings.runs_needed(depth)):
        cells, run_depth, resplit_sets = _run_repetitions(
            sets, range(runs_done, runs_needed), settings, store
        )
        sets = sets if cell_dfs else resplit_sets
        cell_dfs = [*cell_dfs, cells]
        runs_done = runs_needed
        depth = max(depth, run_depth)
    return union_all(cell_dfs).distinct()


def _run_repetitions(
    sets: DataFrame, runs: range, settings: JoinSettings, store: Store
) -> tuple[DataFrame, int, DataFrame]:
    """Execute ``runs`` together. Return their cells, the depth reached, and the sets split beyond the first pass."""
    roots_expr = f"transform(sequence({runs[0]}, {runs[-1]}), run -> xxhash64({settings.seed}, run))"
    members = _find_shared_buckets(
        _split_buckets(project(sets, "*", buckets=roots_expr), _FIRST_SPLITS, settings),
        store,
    )
    sets = store(sets.join(members.select("set_id").distinct(), "set_id"))
    small_buckets = []
    similar_cells = []
    resplit_dfs = []
    while True:
        small_buckets.append(members.filter(f"members <= {settings.small_bucket}"))
        large_buckets = members.filter(f"members > {settings.small_bucket}")
        if large_buckets.isEmpty():
            break
        probes = store(_probe_large_buckets(large_buckets, sets, settings))
        probed_members = salted_join(large_buckets, probes, ["bucket"], "set_id")
        similar_cells.append(
            project(
                probed_members.filter("alike"),
                "set_id",
                "members",
                "least",
                cell="bucket",
            )
        )
        if probes.filter("NOT alike").isEmpty():
            break
        resplit_dfs.append(_with_buckets(sets, probed_members.filter("NOT alike")))
        members = _find_shared_buckets(
            _split_buckets(resplit_dfs[-1], _LATER_SPLITS, settings), store
        )
    cells = union_all(
        [
            _brute_force_small_buckets(union_all(small_buckets), sets, settings),
            *similar_cells,
        ]
    )
    return (
        cells,
        _FIRST_SPLITS + len(resplit_dfs) * _LATER_SPLITS,
        resplit_dfs[0].drop("buckets") if resplit_dfs else sets.limit(0),
    )


def _with_buckets(sets: DataFrame, members: DataFrame) -> DataFrame:
    return sets.join(
        aggregate(members, "set_id", buckets="collect_list(bucket)"), "set_id"
    )


def _split_buckets(
    bucketed_sets: DataFrame, num_splits: int, settings: JoinSettings
) -> DataFrame:
    """Reassign each set to descendants of its ``buckets``. A bucket samples 1 / threshold positions on average."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = (
                from_list_array(batch["tokens"])[0]
                .view(np.uint16)
                .reshape(-1, settings.tokens)
            )
            buckets, offsets = from_list_array(batch["buckets"])
            buckets = buckets.view(np.uint64)
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            for _ in range(num_splits):
                fanouts = (1 / settings.threshold + (buckets >> 11) / 2**53).astype(
                    np.int64
                )
                child_indices = expand_ranges(np.ones_like(fanouts), fanouts).view(
                    np.uint64
                )
                hashes = splitmix64(np.repeat(buckets, fanouts) + child_indices)
                rows = np.repeat(rows, fanouts)
                buckets = splitmix64(hashes + tokens[rows, hashes % settings.tokens])
            new_buckets = to_list_array(
                buckets.view(np.int64),
                lengths_to_offsets(np.bincount(rows, minlength=len(batch))),
            )
            yield pa.record_batch({"set_id": batch["set_id"], "buckets": new_buckets})

    return bucketed_sets.mapInArrow(assign_buckets, "set_id long, buckets array<long>")


def _find_shared_buckets(bucketed_sets: DataFrame, store: Store) -> DataFrame:
    """Return one row per set and bucket, with the bucket size as ``members``. Singleton buckets are dropped."""
    assignments = project(store(bucketed_sets), "set_id", bucket="explode(buckets)")
    shared_buckets = aggregate(assignments, "bucket", members="count(*)").filter(
        "members > 1"
    )
    return store(lookup_join(assignments, shared_buckets, ["bucket"], "set_id"))


def _probe_large_buckets(
    large_buckets: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Sample a few sets from each large bucket and flag it as ``alike`` (not worth splitting) if any two are similar.

    The probability of being flagged scales with the fraction of similar pairs, so the expected brute-force cost scales
    with their number.
    """
    samples_sql = ", ".join(
        f"min_by(set_id, xxhash64({i}, bucket, set_id))" for i in range(_NUM_PROBES)
    )
    samples = aggregate(
        large_buckets,
        "bucket",
        least="min(set_id)",
        ids=f"array_distinct(array({samples_sql}))",
    )
    probes = project(samples, "bucket", "least", set_id="explode(ids)").join(
        sets, "set_id"
    )
    is_match = f"size(filter(x, (token, place) -> token = y[place])) >= {settings.least_agreement}"
    has_match = f"exists(probes, x -> size(filter(probes, y -> {is_match})) > 1)"
    return project(
        aggregate(probes, "bucket", "least", probes="collect_list(tokens)"),
        "bucket",
        "least",
        alike=has_match,
    )


def _brute_force_small_buckets(
    small_buckets: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare signatures pairwise in each distinct small bucket. Each connected component of matches becomes a cell."""
    min_matches = settings.least_agreement

    def cluster_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("set_id")
        ids = bucket["set_id"].to_numpy()
        tokens = from_list_array(bucket["tokens"].combine_chunks())[0].reshape(
            len(ids), -1
        )
        match_counts = (tokens[:, None] == tokens).sum(axis=2, dtype=np.int16)
        labels = label_components(len(ids), *np.nonzero(match_counts >= min_matches))
        cell_ids = np.zeros(len(ids), np.int64)
        np.add.at(cell_ids, labels, splitmix64(~ids.view(np.uint64)).view(np.int64))
        cell_sizes = np.bincount(labels)[labels]
        cells = pa.table(
            {
                "cell": cell_ids[labels],
                "set_id": ids,
                "members": cell_sizes,
                "least": ids[labels],
            }
        )
        return cells.filter(cell_sizes > 1)

    id_lists = (
        aggregate(small_buckets, "bucket", ids="sort_array(collect_list(set_id))")
        .select("ids")
        .distinct()
    )
    members = project(
        project(id_lists, "ids", bucket="xxhash64(ids)"),
        "bucket",
        set_id="explode(ids)",
    )
    return (
        members.join(sets, "set_id")
        .groupBy("bucket")
        .applyInArrow(cluster_bucket, _CELL_SCHEMA)
    )
