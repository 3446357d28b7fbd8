"""Cross-document passage deduplication using MinHash LSH on paragraphs.

Paragraphs (lines) that share an LSH bucket are candidates and are verified by exact Jaccard similarity. Each
connected component of similar paragraphs is kept only in its earliest document.

A short paragraph is hashed with the following ones as a *run*: the shortest sequence that reaches ``min_words``. Runs
overlap, so connected components would transitively link unrelated text. A run is therefore removed only if it directly
matches a run or paragraph in an earlier document. Its leading and trailing paragraphs are kept if they share no
shingle with that match.

Paragraph similarity misses duplicates that start or end mid-paragraph. To catch these, each sliding window of
``min_words`` words also gets a single-value MinHash fingerprint (``mark``). Adjacent windows usually share a
fingerprint, so there are few to store. Windows with colliding fingerprints are checked for equality, and duplicates
are likewise kept only in their earliest document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ratewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    slice_by_size,
    expand_ranges,
    splitmix64,
    rebatch_by_size,
)
from ratewright.llm.components import connected_components
from ratewright.llm.corpus import (
    PLAIN_TEXT,
    text_digest,
    with_ordered_id,
    restore_columns,
    join_results_by_digest,
    with_texts,
)
from ratewright.llm.overlap import find_earliest_matches_in_tiles, find_links_in_tiles
from ratewright.llm.shingles import (
    SLAB_BYTES,
    HashedWords,
    to_shingle_sets,
    hash_words,
    compute_minhashes,
    rolling_hashes,
    compute_shingles,
    reduce_sliding_windows,
)
from ratewright.llm.tiles import build_tiling
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import find_hot_keys, lookup_join, salted_join
from ratewright.session import Store, temporary_tables

_WORD_REGEX = re.compile(r"[^ \t-\r]+")
# Runs overlap, so their total length can be many times that of the input batch.
_WORDS_PER_BATCH = 2**17
_IS_PARAGRAPH = "size(breaks) = 0"


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication settings. Passages under ``min_words`` words are ignored, however many paragraphs they span.

    ``recall`` is the target collision probability for two paragraphs with similarity exactly ``threshold``, and
    ``max_hashes`` caps the number of MinHash values used to reach it. Exact duplicates are always found.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    max_hashes: int = 64
    seed: int = 42

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and rows per band, maximizing rows per band to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            bands = (
                math.ceil(
                    math.log(1 - self.recall) / math.log1p(-(self.threshold**rows))
                )
                if miss_prob
                else 1
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def remove_duplicate_passages(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return every document with duplicate passages removed from ``text`` and three columns added.

    ``repeats`` lists the spans that also occur in other documents: ``first_word`` (zero-based), ``words``, whether the
    span was ``removed`` here, and the document it is ``kept_in``. Spans may overlap. ``repeated_words`` and
    ``removed_words`` count each word once.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Passages repeated only
    within one document are kept. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by ascending digest. Empty input returns no rows.
    """
    spark = documents.sparkSession
    with temporary_tables(spark, "substring-dedup") as store:
        # Band hashes dominate storage, so drop them as soon as their collisions are known.
        with temporary_tables(spark, "substring-bands") as scratch_store:
            texts = scratch_store(_fingerprint_distinct_texts(documents, settings))
            runs = texts.selectExpr("text_id", "doc_id", "inline(runs)")
            unique_paragraphs = scratch_store(
                _deduplicate_paragraphs(runs.filter(_IS_PARAGRAPH))
            )
            cells = store(
                _find_collisions(
                    project(unique_paragraphs, "set_id", cell="explode(bands)"),
                    "cell",
                    "set_id",
                )
            )
            run_sets, run_cells = _find_colliding_runs(runs, store, scratch_store)
            texts, runs, unique_paragraphs = (
                store(texts.drop("runs")),
                store(runs.drop("bands")),
                store(unique_paragraphs.drop("bands")),
            )
        paragraphs = runs.filter(_IS_PARAGRAPH).drop("breaks")
        fingerprints = _find_collisions(
            project(texts, "text_id", mark="explode(array_distinct(marks))"),
            "mark",
            "text_id",
        )

        candidates = unique_paragraphs.join(cells.select("set_id").distinct(), "set_id")
        features = store(
            _evidence(
                with_texts(
                    _select_candidate_texts(texts, candidates, run_sets, fingerprints),
                    documents,
                ),
                settings,
            )
        )
        components = _cluster_paragraphs(
            cells, features.selectExpr("inline(sets)"), settings, store
        )
        similar_spans = _find_similar_paragraphs(
            paragraphs, unique_paragraphs, components, store
        )
        matches = _match_runs(
            run_sets,
            run_cells,
            features.selectExpr("text_id", "inline(runs)"),
            settings,
            store,
        )
        similar_spans = similar_spans.unionByName(
            _find_similar_run_spans(runs, matches, settings.min_words)
        )
        spans = similar_spans.unionByName(
            _find_exact_duplicate_spans(features, settings.min_words)
        )
        return _cut(documents, _collect_duplicate_spans(texts, spans, settings))


def _fingerprint_distinct_texts(
    documents: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Compute LSH bands and window fingerprints per distinct text, and assign ``text_id`` in document order."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLAB_BYTES):
            words = hash_words(batch["text"])
            rows, _, fingerprints = _fingerprint_windows(words, settings)
            is_new = (np.diff(rows, prepend=-1) != 0) | (
                fingerprints != np.roll(fingerprints, 1)
            )
            fingerprints = to_list_array(
                fingerprints[is_new],
                lengths_to_offsets(np.bincount(rows[is_new], minlength=len(batch))),
            )
            columns = {
                "n_words": np.diff(words.text_bounds),
                "runs": _compute_lsh_bands(words, settings),
                "marks": fingerprints,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"], **columns}
            )

    schema = """doc_id long, digest binary, n_words long,
        runs array<struct<first_word: long, words: long, breaks: array<long>, wording: binary, bands: array<long>>>,
        marks array<long>"""
    texts = project(
        documents, doc_id="bigint(doc_id)", digest=text_digest("text"), text=PLAIN_TEXT
    )
    unique_texts = aggregate(
        texts.mapInArrow(fingerprint_batches, schema),
        "digest",
        doc_id="min(doc_id)",
        is_copied="coalesce(min(doc_id) < max(doc_id), FALSE) OR count(doc_id) BETWEEN 1 AND count(*) - 1",
        **{name: f"first({name})" for name in ("n_words", "runs", "marks")},
    )
    return with_ordered_id(
        unique_texts, "text_id", F.asc_nulls_last("doc_id"), "digest"
    )


def _find_paragraph_runs(
    words: HashedWords, min_words: int
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return each run's start, length and the relative offsets of its internal paragraph breaks.

    A long paragraph forms its own run. A text's last run is also emitted extended over any trailing paragraphs.
    """
    bounds = np.unique(words.line_bounds)
    first = np.arange(len(bounds) - 1)
    stop = np.searchsorted(bounds, bounds[first] + min_words)
    text_end = np.searchsorted(
        bounds,
        words.text_bounds[np.searchsorted(words.text_bounds, bounds[first], "right")],
    )
    first, stop, text_end = (
        indices[stop <= text_end] for indices in (first, stop, text_end)
    )
    extended = np.flatnonzero((np.diff(text_end, append=-1) != 0) & (stop < text_end))
    first, stop = np.insert(first, extended, first[extended]), np.insert(
        stop, extended, text_end[extended]
    )
    starts = bounds[first]
    break_counts = stop - first - 1
    breaks = bounds[expand_ranges(first + 1, break_counts)] - np.repeat(
        starts, break_counts
    )
    return (
        starts,
        bounds[stop] - starts,
        to_list_array(breaks, lengths_to_offsets(break_counts)),
    )


def _compute_lsh_bands(words: HashedWords, settings: DedupSettings) -> pa.ListArray:
    """Return each text's runs with a content digest (``wording``) and one hash per LSH band."""
    starts, lengths, breaks = _find_paragraph_runs(words, settings.min_words)
    bands, rows = settings.banding()
    signatures = np.empty((len(starts), bands, rows), np.uint32)
    for batch_slice in slice_by_size(lengths, _WORDS_PER_BATCH):
        shingles = compute_shingles(
            words.hashes,
            starts[batch_slice],
            lengths[batch_slice],
            settings.shingle_words,
        )
        signatures[batch_slice] = compute_minhashes(
            *shingles, bands * rows, settings.seed
        ).reshape(-1, bands, rows)
    band_hashes = np.arange(bands, dtype=np.uint64) << 32
    for row in range(rows):
        band_hashes = splitmix64(band_hashes + signatures[:, :, row])
    digests = [
        xxh3_128_digest(words.hashes[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    bounds = np.searchsorted(starts, words.text_bounds)
    fields = {
        "first_word": starts - np.repeat(words.text_bounds[:-1], np.diff(bounds)),
        "words": lengths,
        "breaks": breaks,
        "wording": pa.array(digests, pa.binary()),
        "bands": to_list_array(
            band_hashes.ravel().view(np.int64), np.arange(len(starts) + 1) * bands
        ),
    }
    return to_list_array(pa.record_batch(fields).to_struct_array(), bounds)


def _fingerprint_windows(
    words: HashedWords, settings: DedupSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and fingerprint of each sliding window."""
    # A single-value band needs longer shingles to avoid collisions on common phrases.
    width = min(2 * settings.shingle_words, settings.min_words)
    fingerprints = reduce_sliding_windows(
        rolling_hashes(words.hashes, width), settings.min_words - width + 1, np.minimum
    )
    counts = np.maximum(np.diff(words.text_bounds) - settings.min_words + 1, 0)
    starts = expand_ranges(words.text_bounds[:-1], counts)
    return (
        np.repeat(np.arange(len(counts)), counts),
        starts,
        fingerprints[starts].view(np.int64),
    )


def _deduplicate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    unique_paragraphs = aggregate(
        paragraphs,
        "wording",
        copies="count(*)",
        bands="first(bands)",
        place="min(struct(text_id, first_word, words))",
    )
    # The most frequent paragraph in a cluster is usually the original, so it best represents its near-duplicates.
    return (
        with_ordered_id(unique_paragraphs, "set_id", F.desc("copies"), "wording")
        .select("*", "place.*")
        .drop("place")
    )


def _find_collisions(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return rows that share a ``key``, with the group size as ``members`` and the minimum id as ``least``."""
    shared_keys = aggregate(
        rows, key, members="count(*)", least=f"min({id_column})"
    ).filter("members > 1")
    return lookup_join(rows, shared_keys, [key], id_column)


def _find_colliding_runs(
    runs: DataFrame, store: Store, scratch_store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct run that shares an LSH bucket with another text, and those buckets.

    ``set_id`` follows occurrence order. Buckets with only single paragraphs are handled by paragraph clustering.
    """
    first_occurrence = "min(struct(text_id, first_word, words, breaks, doc_id))"
    unique_runs = aggregate(
        runs,
        "wording",
        bands="first(bands)",
        is_broken="max(size(breaks) > 0)",
        place=first_occurrence,
    )
    unique_runs = scratch_store(unique_runs.select("*", "place.*").drop("place"))
    entries = project(
        unique_runs, "wording", "text_id", "is_broken", cell="explode(bands)"
    )
    shared_cells = aggregate(
        entries, "cell", is_wanted="min(text_id) < max(text_id) AND max(is_broken)"
    ).filter("is_wanted")
    collisions = lookup_join(
        entries.select("wording", "cell"),
        shared_cells.select("cell"),
        ["cell"],
        "wording",
    )
    candidates = unique_runs.drop("bands").join(
        aggregate(collisions, "wording", cells="collect_list(cell)"), "wording"
    )
    sets = store(
        with_ordered_id(
            scratch_store(candidates),
            "set_id",
            "text_id",
            "first_word",
            F.desc("words"),
        )
    )
    return sets, store(
        _find_collisions(
            project(sets, "set_id", cell="explode(cells)"), "cell", "set_id"
        )
    )


def _select_candidate_texts(
    texts: DataFrame, paragraphs: DataFrame, runs: DataFrame, marks: DataFrame
) -> DataFrame:
    """Select the texts to re-read for verification, with their colliding ``paragraphs``, ``runs`` and ``marks``."""
    candidates = aggregate(
        paragraphs,
        "text_id",
        paragraphs="collect_list(struct(set_id, copies, first_word, words))",
    )
    runs_by_text = aggregate(
        runs, "text_id", runs="collect_list(struct(set_id, first_word, words))"
    )
    candidates = candidates.join(runs_by_text, "text_id", "full")
    candidates = candidates.join(
        aggregate(marks, "text_id", marks="collect_list(mark)"), "text_id", "full"
    )
    return texts.select("text_id", "doc_id", "digest").join(candidates, "text_id")


def _evidence(candidate_texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """Compute verification features: paragraph shingle ``sets``, ordered shingles of ``runs`` and hashed ``windows``."""

    def shingle_ranges(
        words: HashedWords, ranges: pa.ListArray
    ) -> tuple[pa.RecordBatch, tuple, np.ndarray]:
        counts = ranges.value_lengths().fill_null(0).to_numpy()
        candidates = pa.RecordBatch.from_struct_array(ranges.flatten())
        starts = (
            np.repeat(words.text_bounds[:-1], counts)
            + candidates["first_word"].to_numpy()
        )
        shingles = compute_shingles(
            words.hashes, starts, candidates["words"].to_numpy(), settings.shingle_words
        )
        return candidates, shingles, lengths_to_offsets(counts)

    def shingle_paragraphs(
        words: HashedWords, paragraphs: pa.ListArray
    ) -> pa.ListArray:
        candidates, shingles, bounds = shingle_ranges(words, paragraphs)
        sets = candidates.select(["set_id", "copies"]).append_column(
            "elements", to_shingle_sets(*shingles)
        )
        return to_list_array(sets.to_struct_array(), bounds)

    def shingle_runs(words: HashedWords, runs: pa.ListArray) -> pa.ListArray:
        candidates, (shingles, offsets), bounds = shingle_ranges(words, runs)
        run_shingles = candidates.select(["set_id"]).append_column(
            "shingles", to_list_array(shingles.view(np.int64), offsets)
        )
        return to_list_array(run_shingles.to_struct_array(), bounds)

    def hash_windows(
        words: HashedWords, colliding_fingerprints: pa.ListArray
    ) -> pa.ListArray:
        rows, starts, fingerprints = _fingerprint_windows(words, settings)
        is_candidate = np.isin(fingerprints, from_list_array(colliding_fingerprints)[0])
        rows = rows[is_candidate]
        starts = starts[is_candidate]
        fields = {
            "first_word": starts - words.text_bounds[rows],
            "mark": fingerprints[is_candidate],
            "wording": rolling_hashes(words.hashes, settings.min_words)[starts].view(
                np.int64
            ),
        }
        bounds = lengths_to_offsets(
            np.bincount(rows, minlength=len(colliding_fingerprints))
        )
        return to_list_array(pa.record_batch(fields).to_struct_array(), bounds)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLAB_BYTES):
            words = hash_words(batch["text"])
            columns = {
                "sets": shingle_paragraphs(words, batch["paragraphs"]),
                "windows": hash_windows(words, batch["marks"]),
            }
            columns["runs"] = shingle_runs(words, batch["runs"])
            yield pa.record_batch(
                {"text_id": batch["text_id"], "doc_id": batch["doc_id"], **columns}
            )

    schema = """text_id long, doc_id long, sets array<struct<set_id: long, copies: long, elements: array<long>>>,
        windows array<struct<first_word: long, mark: long, wording: long>>,
        runs array<struct<set_id: long, shingles: array<long>>>"""
    return candidate_texts.mapInArrow(extract_features, schema)


def _cluster_paragraphs(
    cells: DataFrame, sets: DataFrame, settings: DedupSettings, store: Store
) -> DataFrame:
    with temporary_tables(cells.sparkSession, "substring-tiles") as scratch_store:
        tiles, direct_edges = build_tiling(
            cells, sets, scratch_store, settle_at=settings.threshold
        )
        edges = direct_edges.union(
            find_links_in_tiles(tiles, settings.threshold).select("a", "b")
        )
        return store(
            connected_components(edges, scratch_store).toDF("set_id", "component")
        )


def _with_canonical_text(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Keep occurrences shared by multiple texts, adding the earliest text (``keeper``) and document (``kept_in``)."""
    canonical = aggregate(
        occurrences,
        *keys,
        keeper="min(text_id)",
        last="max(text_id)",
        kept_in="min(doc_id)",
    )
    return salted_join(
        occurrences.drop("doc_id"),
        canonical.filter("keeper < last").drop("last"),
        keys,
        "text_id",
    )


def _find_similar_paragraphs(
    paragraphs: DataFrame,
    unique_paragraphs: DataFrame,
    components: DataFrame,
    store: Store,
) -> DataFrame:
    duplicates = unique_paragraphs.join(components, "set_id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clusters = project(duplicates, "wording", cluster="coalesce(component, set_id)")
    clustered = store(
        lookup_join(paragraphs, clusters, ["wording"], "text_id").drop("wording")
    )
    return _with_canonical_text(clustered, "cluster").drop("cluster")


def _match_runs(
    sets: DataFrame,
    cells: DataFrame,
    shingles: DataFrame,
    settings: DedupSettings,
    store: Store,
) -> DataFrame:
    """Match each run digest (``wording``) to its ``source``, the earliest similar run in an earlier text.

    On each side of a match, the word offsets ``start`` and ``stop`` bound the shared shingles.
    """
    shingle_sets = project(
        shingles, "set_id", "text_id", elements="array_distinct(shingles)"
    )
    with temporary_tables(cells.sparkSession, "substring-tiles") as scratch_store:
        # A representative is the earliest of the sets linked directly to it, so they need no pairwise comparison.
        tiles, direct_edges = build_tiling(
            cells, shingle_sets, scratch_store, settle_at=settings.threshold
        )
        edges = direct_edges.union(
            find_earliest_matches_in_tiles(tiles, settings.threshold)
        ).filter("a < b")
        pairs = store(
            aggregate(edges, "b", a="min(a)").withColumnRenamed("b", "set_id")
        )

    shingled_runs = sets.join(shingles.drop("text_id"), "set_id")
    sources = project(
        shingled_runs,
        a="set_id",
        theirs="shingles",
        place="struct(text_id, doc_id, first_word, words, breaks)",
    )
    duplicates = shingled_runs.select("set_id", "wording", "shingles").join(
        pairs, "set_id"
    )
    matched = salted_join(
        duplicates, sources, ["a"], "set_id", salting=find_hot_keys(pairs, ["a"])
    )

    def build_bounds_expr(left: str, right: str) -> str:
        prefix_len, suffix_len = (
            f"array_position({s}, array_intersect({s}, {right})[0]) - 1"
            for s in (left, f"reverse({left})")
        )
        return f"{prefix_len} AS start, size({left}) + {settings.shingle_words - 1} - ({suffix_len}) AS stop"

    run_bounds = build_bounds_expr("shingles", "theirs")
    source_bounds = build_bounds_expr("theirs", "shingles")
    return project(
        matched,
        "wording",
        own=f"struct({run_bounds})",
        source=f"struct(place.*, {source_bounds})",
    )


def _find_similar_run_spans(
    runs: DataFrame, matches: DataFrame, min_words: int
) -> DataFrame:
    """Return the overlap of matching runs as paragraph-aligned spans in both the later text and its source."""

    def build_span_expr(prefix: str, overlap: str) -> str:
        start = f"coalesce(array_max(filter({prefix}breaks, place -> place <= {overlap}.start)), 0)"
        stop = f"coalesce(array_min(filter({prefix}breaks, place -> place >= {overlap}.stop)), {prefix}words)"
        return f"struct({prefix}text_id AS text_id, {prefix}first_word + {start} AS first_word, {stop} - {start} AS words)"

    matched = lookup_join(runs, matches, ["wording"], "text_id")
    duplicates = matched.filter(
        "source.text_id < text_id AND size(breaks) + size(source.breaks) > 0"
    )
    spans_expr = (
        f"array({build_span_expr('', 'own')}, {build_span_expr('source.', 'source')})"
    )
    span_pairs = project_once(
        duplicates, keeper="source.text_id", kept_in="source.doc_id", spans=spans_expr
    )
    return span_pairs.filter(f"spans[0].words >= {min_words}").selectExpr(
        "keeper", "kept_in", "inline(spans)"
    )


def _find_exact_duplicate_spans(features: DataFrame, min_words: int) -> DataFrame:
    """Merge consecutive duplicate windows with the same canonical text into spans."""
    windows = _with_canonical_text(
        features.selectExpr("text_id", "doc_id", "inline(windows)"), "mark", "wording"
    )
    group_key = (
        "first_word - row_number() OVER (PARTITION BY text_id ORDER BY first_word)"
    )
    return aggregate(
        project(windows, "text_id", "keeper", "kept_in", "first_word", run=group_key),
        *("text_id", "keeper", "kept_in", "run"),
        first_word="min(first_word)",
        words=f"count(*) + {min_words - 1}",
    ).drop("run")


def _collect_duplicate_spans(
    texts: DataFrame, spans: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Collect duplicate spans per ``digest``, plus the word count if multiple documents share the entire text."""
    span_expr = "struct(first_word, words, text_id <> keeper AS removed, kept_in)"
    spans_by_text = aggregate(spans, "text_id", spans=f"collect_set({span_expr})")
    copied_words = f"IF(is_copied AND n_words >= {settings.min_words}, n_words, NULL)"
    metadata = project(
        texts, "text_id", "digest", original="doc_id", copied_words=copied_words
    )
    return (
        metadata.join(spans_by_text, "text_id", "left")
        .filter("spans IS NOT NULL OR copied_words IS NOT NULL")
        .drop("text_id")
    )


def _remove_spans(text: str, spans: list[dict]) -> dict:
    """Delete spans flagged as ``removed``, keeping the adjacent whitespace from the side with more line breaks."""
    words = [word.span() for word in _WORD_REGEX.finditer(text)]
    repeated, removed = np.zeros((2, len(words)), bool)
    for span in spans:
        word_slice = slice(span["first_word"], span["first_word"] + span["words"])
        repeated[word_slice] = True
        removed[word_slice] |= span["removed"]
    fragments, position = [], 0
    for first, stop in np.flatnonzero(
        np.diff(removed, prepend=False, append=False)
    ).reshape(-1, 2):
        start = words[first - 1][1] if first else 0
        end = words[stop][0] if stop < len(words) else len(text)
        fragments.append(text[position:start])
        if first and stop < len(words):
            separators = text[start : words[first][0]], text[words[stop - 1][1] : end]
            fragments.append(
                max(separators, key=lambda separator: separator.count("\n"))
            )
        position = end
    return {
        "text": "".join(fragments) + text[position:],
        "repeated": int(repeated.sum()),
        "removed": int(removed.sum()),
    }


def _cut(documents: DataFrame, findings: DataFrame) -> DataFrame:
    @F.arrow_udf("text string, repeated long, removed long")
    def remove_spans_udf(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), duplicate_spans.to_pylist())
        results = [
            _remove_spans(text, spans) if spans else None for text, spans in rows
        ]
        return pa.array(
            results,
            pa.struct(
                {"text": pa.string(), "repeated": pa.int64(), "removed": pa.int64()}
            ),
        )

    full_span = "struct(0L AS first_word, copied_words AS words, NOT doc_id <=> original AS removed, original AS kept_in)"
    spans_expr = f"array_union(coalesce(spans, array()), IF(copied_words IS NULL, array(), array({full_span})))"
    annotated = project(
        join_results_by_digest(documents, findings),
        "*",
        repeats=f"sort_array({spans_expr})",
    )
    return restore_columns(
        annotated.withColumn(
            "edit",
            remove_spans_udf(
                F.expr(f"IF(size(repeats) > 0, {PLAIN_TEXT}, NULL)"), "repeats"
            ),
        ),
        documents,
        text="coalesce(edit.text, text)",
        repeated_words="coalesce(edit.repeated, 0)",
        removed_words="coalesce(edit.removed, 0)",
        repeats="repeats",
    )
