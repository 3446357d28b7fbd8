"""Boilerplate line removal based on log template mining, using only DataFrame operations.

Based on He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017). Tokens that look like values
(containing a digit, ``@`` or ``://``) are masked. Each line is then routed to a *leaf* of the parse tree by its token
count and leading tokens. Within a leaf, tokens shared with many other lines are fixed and the rest are variable.
Frequency counts replace the paper's incremental clustering, so the templates do not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratewright.llm.corpus import (
    WORD_PATTERN,
    text_digest,
    restore_columns,
    join_results_by_digest,
)
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import lookup_join, salted_join
from ratewright.session import Store, materialize, temporary_tables

_WILDCARD = "'<*>'"


@dataclass(frozen=True)
class TemplateSettings:
    """Template mining settings. A template is recurring if it appears in at least ``min_texts`` distinct texts.

    The first ``leading_tokens`` tokens select the leaf. Lines are generalised only if they match on a ``similarity``
    fraction of their tokens and on at least ``min_fixed_tokens``, which prevents accidental matches in short prose.

    Near-duplicate documents also share lines and would all lose them. Set ``copy_share`` to leave them to a separate
    deduplication step: a text counts as a copy if recurring lines make up at least that fraction of its characters.
    A template is then dropped if it appears in ``min_texts`` non-copies, regardless of the number of copies, or if at
    least half of its texts are non-copies. A copy retains such lines only if they form its *body*, meaning that they
    appear mostly in copies and make up most of its text.
    """

    min_texts: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6
    min_fixed_tokens: int = 4
    copy_share: float | None = None


def find_recurring_templates(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each ``template`` that would be dropped (``<*>`` marks variables) and its count of distinct ``texts``."""
    with temporary_tables(documents.sparkSession, "line-templates") as store:
        lines, templates = _parse_lines(documents, settings, store)
        distinct_templates = templates.select("template_key", "template").distinct()
        counts = (
            _find_lines_to_drop(lines, settings, store)
            .select("template_key", "texts")
            .distinct()
        )
        return materialize(
            distinct_templates.join(counts, "template_key").drop("template_key")
        )


def drop_template_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines that match recurring templates, adding ``n_lines`` (the original count) and ``removed_lines``.

    Texts are split on line feeds and tokenized into words. Blank lines are always kept. Null and empty texts have no
    lines and are returned unchanged; a text that loses every line becomes empty. Lines and texts are never truncated.
    Identical texts get the same result, even with null or duplicate ids. Empty input returns no rows.
    """
    with temporary_tables(documents.sparkSession, "line-templates") as store:
        lines, _ = _parse_lines(documents, settings, store)
        to_drop = _find_lines_to_drop(lines, settings, store)
        joined = join_results_by_digest(
            documents,
            aggregate(to_drop, "digest", dropped="flatten(collect_list(line_nos))"),
        )
    with_lines = project_once(
        joined, "*", lines=r"split(nullif(string(text), ''), '\n')"
    )
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return restore_columns(
        with_lines,
        documents,
        text=rf"IF(dropped IS NULL, text, array_join({retained_expr}, '\n'))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        removed_lines="bigint(coalesce(array_size(dropped), 0))",
    )


def _tokenize_line(line: str) -> str:
    return f"regexp_extract_all({line}, {WORD_PATTERN}, 0)"


def _mask_variable_tokens(tokens: str) -> str:
    return f"transform({tokens}, token -> IF(token RLIKE '[0-9@]|://', {_WILDCARD}, token))"


def _parse_lines(
    documents: DataFrame, settings: TemplateSettings, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the ``line_nos`` per text and ``template_key``, and the template of each distinct line.

    Leaves with too few lines to produce a recurring template are filtered out.
    """
    texts = project_once(
        documents,
        "doc_id",
        "text",
        digest=text_digest("text"),
        text_size="length(text)",
    )
    lines = texts.selectExpr(
        "*", r"posexplode(split(text, '\n')) AS (line_no, line)"
    ).drop("text")
    leaf_expr = f"xxhash64(size(tokens), {_mask_variable_tokens(f'slice(tokens, 1, {settings.leading_tokens})')})"
    tokenized = project_once(lines, "*", tokens=_tokenize_line("line")).filter(
        "size(tokens) > 0"
    )
    with_leaf = project_once(tokenized, *lines.columns, leaf=leaf_expr)
    frequent_leaves = (
        aggregate(with_leaf, "leaf", lines="count(*)")
        .filter(f"lines >= {settings.min_texts}")
        .select("leaf")
    )
    candidates = store(
        project(
            lookup_join(with_leaf, frequent_leaves, ["leaf"], "doc_id"),
            "*",
            line_key=text_digest("line"),
        )
    )

    distinct_lines = candidates.select("line_key", "leaf", "line").distinct()
    variants = store(
        project(distinct_lines, "*", variant="monotonically_increasing_id()")
    )
    templates = store(_extract_templates(variants, settings))
    matched = salted_join(
        candidates, templates.drop("template"), ["line_key"], "doc_id"
    )
    shares = project(
        matched, "digest", "template_key", "line_no", share="length(line) / text_size"
    ).distinct()
    by_text = aggregate(
        shares,
        "digest",
        "template_key",
        line_nos="collect_list(line_no)",
        share="sum(share)",
    )
    return store(by_text), templates


def _extract_templates(variants: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Derive the ``template`` of each distinct line.

    A token's *support* is the number of distinct lines in its leaf that contain it at the same position. Each line's
    top-k tokens are selected by support, where k is the number required for similarity. Tokens with at most half the
    support of the k-th become wildcards. A line that would be mostly wildcards is used as its own template.
    """
    tokens = variants.selectExpr(
        "variant",
        "leaf",
        f"posexplode({_mask_variable_tokens(_tokenize_line('line'))}) AS (place, token)",
    )
    slots = project(tokens, "variant", "place", slot="xxhash64(leaf, place, token)")
    shared_slots = aggregate(slots, "slot", support="count(*)").filter("support > 1")
    with_support = lookup_join(slots, shared_slots, ["slot"], "variant")
    ranked = aggregate(
        with_support,
        "variant",
        ranked="sort_array(collect_list(struct(support, place)), FALSE)",
    )

    lines = project_once(
        variants.join(ranked, "variant", "left"),
        "line_key",
        "ranked",
        tokens=_tokenize_line("line"),
    )
    top_k = f"greatest({settings.min_fixed_tokens}, int(ceil({settings.similarity} * size(tokens))))"
    lines = project_once(
        lines,
        "*",
        masked=_mask_variable_tokens("tokens"),
        weakest=f"try_element_at(ranked, {top_k}).support",
    )
    positions = "sequence(0, size(tokens) - 1)"
    fixed_positions = f"IF(weakest IS NULL, {positions}, filter(ranked, slot -> 2 * slot.support > weakest).place)"
    parts_expr = f"""sort_array(concat(
        transform({fixed_positions}, place -> struct(place AS place, masked[place] AS token)),
        transform(array_except({positions}, {fixed_positions}), place -> struct(place AS place, {_WILDCARD} AS token)))).token"""
    lines = project_once(lines, "line_key", "tokens", parts=parts_expr)
    template_expr = f"array_join(IF(2 * size(array_remove(parts, {_WILDCARD})) >= size(parts), parts, tokens), ' ')"
    return project(
        project(lines, "line_key", template=template_expr),
        "*",
        template_key=text_digest("template"),
    )


def _find_lines_to_drop(
    lines: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """Return the rows of ``lines`` to drop, each with the number of ``texts`` that contain its template."""
    recurring = aggregate(lines, "template_key", texts="count(*)").filter(
        f"texts >= {settings.min_texts}"
    )
    matched = salted_join(lines, recurring, ["template_key"], "digest")
    if settings.copy_share is None:
        return matched
    text_window = "OVER (PARTITION BY digest)"
    matched = store(
        project(
            matched,
            "*",
            is_copy=f"round(sum(share) {text_window}, 9) >= {settings.copy_share}",
        )
    )
    text_counts = aggregate(
        matched,
        "template_key",
        copies="count_if(is_copy)",
        others="count_if(NOT is_copy)",
    )
    boilerplate = text_counts.filter(f"others >= least({settings.min_texts}, copies)")
    candidates = salted_join(matched, boilerplate, ["template_key"], "digest")
    # Large near-duplicate clusters have members too heavily edited to count as copies. Keep the body of the others.
    is_body = f"is_copy AND copies > others AND round(sum(IF(copies > others, share, 0)) {text_window}, 9) > 0.5"
    return project(candidates, "*", is_body=is_body).filter("NOT is_body")
