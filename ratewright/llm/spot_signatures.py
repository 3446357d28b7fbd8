"""Document fingerprinting with spot signatures, using only DataFrame operations.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). Stopwords are common in prose but rare in menus and banners. Each one *anchors* a signature made
of the stopword and a chain of the content words after it. A fingerprint is the set of a text's signatures. Similar
sets must have similar sizes, which is used to partition the search and prune comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.sql import is_in, quoted
from ratewright.llm.components import connected_components
from ratewright.llm.corpus import with_ordered_id, restore_columns, stash_columns
from ratewright.llm.tiles import jaccard, build_tiling
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import salted_join
from ratewright.session import Store, materialize, temporary_tables

# Articles, forms of "to be" and "to have", and the most common prepositions and conjunctions.
STOPWORDS = {
    "de": "der die das den dem des ein eine ist sind war hat und in im von zu mit auf für als sich nicht",
    "en": "the a an is are was were be been have has had and of to in that it for on with as this by at from",
    "es": "el la los las un una es son ha y de del en que por con para al se su no lo",
    "fr": "le la les un une est sont et de des du en que qui pour dans au sur par pas avec",
}


@dataclass(frozen=True)
class SpotSettings:
    """SpotSigs settings. Fingerprints match if their Jaccard similarity is at least ``threshold``.

    A chain consists of ``chain`` content words taken at a stride of ``distance``. A text's spots are *sparse* if it
    has more than ``chains_per_spot`` distinct content-word chains per spot.
    """

    anchors: frozenset[str] = frozenset(" ".join(STOPWORDS.values()).split())
    chain: int = 3
    distance: int = 1
    threshold: float = 0.8
    chains_per_spot: int = 10

    def length_class(self, signatures: str) -> str:
        """Build SQL for a fingerprint's length bucket. Matches always fall in the same or adjacent buckets."""
        log_bucket_width = max(-math.log(self.threshold), 0.01) + 1e-9
        return f"int(ln(size({signatures})) / {log_bucket_width}D)"

    def matches(self, left: str, right: str) -> str:
        """Build a SQL predicate for whether two fingerprints match. Length filters run before the intersection."""
        size_ratio = f"least(size({left}), size({right})) / greatest(size({left}), size({right}))"
        return f"""(abs({self.length_class(left)} - {self.length_class(right)}) <= 1
            AND {size_ratio} >= {self.threshold}D AND {jaccard(left, right)} >= {self.threshold}D)"""


def with_signatures(
    documents: DataFrame,
    settings: SpotSettings = SpotSettings(),
    text_col: str = "text",
    name: str = "signatures",
) -> DataFrame:
    """Add column ``name`` with the fingerprint of the full text in ``text_col``, as a sorted array of 64-bit hashes.

    Words are lowercased runs of letters and digits. Chains are truncated at the end of the text. If spots are sparse
    or absent, every content word also anchors a chain, so that a few words do not represent the whole text. A text
    without content words, including a null or empty one, gets a single hash of the full text, so fingerprints are
    never empty. Rows are processed independently, regardless of their other columns. Empty input returns no rows.
    """
    is_anchor = is_in("word", sorted(settings.anchors))
    texts = stash_columns(documents, whole=f"coalesce(string({quoted(text_col)}), '')")
    tokenized = project_once(
        texts, "*", words=r"regexp_extract_all(lower(whole), r'[\p{L}\p{M}\p{N}]+', 0)"
    )
    with_anchors = project_once(
        tokenized,
        "*",
        content=f"filter(words, word -> NOT {is_anchor})",
        anchors=f"array_remove(transform(words, (word, place) -> IF({is_anchor}, place, -1)), -1)",
    )

    def signature_expr(anchor: str, content_offset: str) -> str:
        steps = range(
            settings.distance - 1, settings.distance * settings.chain, settings.distance
        )
        return f"xxhash64({anchor}, {', '.join(f'get(content, {content_offset} + {step})' for step in steps)})"

    # Anchor n is preceded by n other anchors, so its position minus n is the number of preceding content words.
    spots = f"filter(anchors, (place, n) -> place - n + {settings.distance} <= size(content))"
    spot_hashes = f"array_distinct(transform({spots}, (place, n) -> {signature_expr('words[place]', 'place - n')}))"
    word_hashes = f"array_distinct(transform(content, (word, place) -> {signature_expr('word', 'place + 1')}))"
    sparse_threshold = f"{settings.chains_per_spot}L * size(at_spots)"
    with_spots = project_once(with_anchors, "*", at_spots=spot_hashes)
    with_chains = project_once(
        with_spots,
        "*",
        at_words=f"IF(size(content) > {sparse_threshold}, {word_hashes}, array())",
    )
    hashes_expr = f"""CASE
        WHEN size(at_words) > {sparse_threshold} THEN array_union(at_spots, at_words)
        WHEN size(at_spots) > 0 THEN at_spots
        ELSE array(xxhash64(whole)) END"""
    fingerprinted = project_once(with_chains, "*", hashes=f"sort_array({hashes_expr})")
    return restore_columns(fingerprinted, documents, **{name: "hashes"})


def cluster_by_signatures(
    documents: DataFrame, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the minimum id in its connected component of matches.

    No match is missed. Texts are fingerprinted by ``with_signatures``, so null and empty texts form one cluster. Rows
    with null or duplicate ids are still clustered by text, and a cluster with only null ids has a null ``class_id``.
    """
    with temporary_tables(documents.sparkSession, "spot-signatures") as store:
        fingerprinted = with_signatures(
            documents.select("doc_id", "text"), settings, name="elements"
        )
        rows = store(
            project(
                fingerprinted,
                "doc_id",
                "elements",
                key="array(xxhash64(elements), xxhash64(1, elements))",
            )
        )
        deduplicated = aggregate(
            rows,
            "key",
            copies="count(*)",
            doc_id="min(doc_id)",
            elements="first(elements)",
        )
        fingerprints = store(
            with_ordered_id(deduplicated, "set_id", F.desc("copies"), "key")
        )

        sets = fingerprints.select("set_id", "elements")
        tiles, confirmed_edges = build_tiling(
            store(_find_candidate_cells(sets, settings, store)),
            sets,
            store,
            settle_at=settings.threshold,
        )
        edges = confirmed_edges.union(_find_matches_in_tiles(store(tiles), settings))
        with_components = fingerprints.join(
            connected_components(edges, store).toDF("set_id", "component"),
            "set_id",
            "left",
        )
        members = store(
            project(
                with_components,
                "key",
                "doc_id",
                component="coalesce(component, set_id)",
            )
        )
        clusters = salted_join(
            members,
            aggregate(members, "component", class_id="min(doc_id)"),
            ["component"],
            "key",
        )
        labelled = salted_join(
            rows.drop("elements"), clusters.select("key", "class_id"), ["key"], "doc_id"
        )
        return materialize(labelled.drop("key"))


def _find_candidate_cells(
    sets: DataFrame, settings: SpotSettings, store: Store
) -> DataFrame:
    """Build an inverted index per length bucket that also includes the sets from the next larger bucket.

    Prefix filtering keeps only each set's rarest signatures, enough that any match must share at least one.
    """
    postings = project(sets, "set_id", signature="explode(elements)")
    with_counts = salted_join(
        postings,
        aggregate(postings, "signature", holders="count(*)"),
        ["signature"],
        "set_id",
    )
    ordered = aggregate(
        with_counts,
        "set_id",
        rarest="sort_array(collect_list(struct(holders, signature)))",
    )
    prefix_length = f"size(rarest) - int(ceil({settings.threshold} * size(rarest))) + 1"
    prefix_expr = f"filter(slice(rarest, 1, {prefix_length}), entry -> entry.holders > 1).signature"
    pruned = project(
        ordered,
        "set_id",
        length_class=settings.length_class("rarest"),
        signature=f"explode({prefix_expr})",
    )
    cell_keys = "array(xxhash64(signature, length_class), xxhash64(signature, length_class - 1))"
    entries = store(project(pruned, "set_id", cell=f"explode({cell_keys})"))
    cells = aggregate(entries, "cell", members="count(*)", least="min(set_id)").filter(
        "members > 1"
    )
    return salted_join(entries, cells, ["cell"], "set_id")


def _find_matches_in_tiles(tiles: DataFrame, settings: SpotSettings) -> DataFrame:
    low = project(
        tiles.filter("block = low"), "low", "high", a="set_id", of_a="elements"
    )
    high = project(
        tiles.filter("block = high"), "low", "high", b="set_id", of_b="elements"
    )
    is_match = f"IF(low <> high OR a < b, {settings.matches('of_a', 'of_b')}, FALSE)"
    return low.join(high, ["low", "high"]).filter(is_match).select("a", "b")
