"""Rule-based URL filtering of pages and their aliases, using only DataFrame operations.

A blocked page may be reachable at other URLs. Redirects and canonical links form an alias graph, and a block
propagates to the entire connected component. Only an allow rule matching the URL itself overrides a propagated block.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from ratewright.llm.components import connected_components
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import lookup_join, salted_join
from ratewright.session import materialize, temporary_tables

RULE_SCHEMA = "host string, path string, verdict string"

_COMMENT_OR_SCRIPT = r"r'(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)'"
_CANONICAL_TAG = (
    r"""r'(?i)<link\b(?=[^<>]*\srel\s*=\s*["\x27]?\s*canonical\b)[^<>]*>'"""
)
_REFRESH_TAG = (
    r"""r'(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["\x27]?\s*refresh\b)[^<>]*>'"""
)
_HREF = r"""r'(?i)\shref\s*=\s*["\x27]?\s*([^"\x27\s>]+)'"""
_REFRESH_URL = r"""r'(?i)[;,\s]url\s*=\s*["\x27]?\s*([^"\x27\s>]+)'"""


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host and all subdomains by path prefix. The longest
    matching rule applies, and allow wins ties. A page with no matching rule is blocked if it is connected to a URL
    that a rule blocks, even one not in ``pages``. The lexicographically smallest such URL is its ``blocked_alias``.

    Edges come from canonical links and meta refresh tags in each page's ``html``, and from ``redirects`` (``url``,
    ``target``). URLs that differ only in scheme, fragment or host case are treated as equal.

    A URL that is null or lacks ``://`` has an empty host and path, no edges and no rule, and is allowed. Null ``html``
    produces no edges, and long HTML is searched in full. Rules with a null field are ignored. Every row is classified,
    including duplicates and rows with a null id. Empty input returns no rows, and extra columns are ignored.
    """
    with temporary_tables(pages.sparkSession, "url-filter") as store:
        parsed = store(
            project(
                pages,
                "page_id",
                url="string(url)",
                **_parts("url"),
                targets=_extract_alias_targets("html"),
            )
        )
        links = project(parsed, "url", target="explode(targets)")
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        aliases = connected_components(_build_alias_edges(links), store)
        aliases_with_rules = _with_matching_rule(
            store(project(aliases, "*", **_parts("'://' || node"))), rules, "node"
        )
        blocked_components = aggregate(
            aliases_with_rules.filter("ruling.verdict = 'block'"),
            "component",
            blocked_alias="min(node)",
        )
        blocked_aliases = salted_join(
            aliases, blocked_components, ["component"], "node"
        ).drop("component")

        pages_with_rules = project(
            _with_matching_rule(parsed.drop("targets"), rules, "page_id"),
            "*",
            node=_normalize_url("url"),
        )
        verdicts = project(
            lookup_join(pages_with_rules, blocked_aliases, ["node"], "page_id", "left"),
            *("page_id", "url", "host", "path"),
            rule="ruling.name",
            verdict="coalesce(ruling.verdict, IF(blocked_alias IS NULL, 'allow', 'block'))",
            blocked_alias="IF(ruling IS NULL, blocked_alias, NULL)",
        )
        return materialize(verdicts)


def _lower_ascii(value: str) -> str:
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _part(url: str, group_index: int) -> str:
    """Build SQL to extract a URL component: 1 for the raw host, 2 for the path, 3 for the query including ``?``."""
    return f"coalesce(regexp_extract({url}, '://([^/?#]*)([^?#]*)([^#]*)', {group_index}), '')"


def _parts(url: str) -> dict[str, str]:
    return {"host": _lower_ascii(_part(url, 1)), "path": _part(url, 2)}


def _normalize_url(url: str) -> str:
    """Build SQL to normalize a URL to its node id in the alias graph, or null if it has no host."""
    host, path = _parts(url).values()
    return f"nullif({host}, '') || coalesce(nullif({path}, ''), '/') || {_part(url, 3)}"


def _extract_alias_targets(html: str) -> str:
    """Build SQL to extract the target URLs of canonical links and meta refresh tags, ignoring comments and scripts."""
    patterns = ((_CANONICAL_TAG, _HREF), (_REFRESH_TAG, _REFRESH_URL))
    target_exprs = (
        f"""IF({html} RLIKE {tag_pattern}, transform(
            regexp_extract_all(regexp_replace({html}, {_COMMENT_OR_SCRIPT}, ''), {tag_pattern}, 0),
            tag -> replace(regexp_extract(tag, {url_pattern}, 1), '&amp;', '&')), array())"""
        for tag_pattern, url_pattern in patterns
    )
    return f"array_remove(concat({', '.join(target_exprs)}), '')"


def _build_alias_edges(links: DataFrame) -> DataFrame:
    """Resolve each ``target`` against its ``url`` and return edges between the normalized URLs."""
    host, path = _parts("url").values()
    absolute_url = f"""CASE
        WHEN target RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' THEN target
        WHEN target RLIKE '^([A-Za-z][A-Za-z0-9+.-]*:|#|$)' THEN NULL
        WHEN startswith(target, '//') THEN ':' || target
        WHEN startswith(target, '/') THEN '://' || {host} || target
        WHEN startswith(target, '?') THEN '://' || {host} || {path} || target
        ELSE '://' || {host} || regexp_replace({path}, '/[^/]*$', '') || '/' || target END"""
    resolved = project_once(links, a=_normalize_url("url"), target=absolute_url)
    host, path = _parts("target").values()
    segments = rf"split(regexp_replace(substr({path}, 2), r'(^|/)\.\.?$', '$0/'), '/')"
    normalized_segments = f"""aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> CASE segment
        WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
        ELSE array_append(kept, segment) END)"""
    normalized_path = f"IF(contains({path}, '/.'), array_join({normalized_segments}, '/'), substr({path}, 2))"
    return project_once(
        resolved,
        "a",
        b=f"nullif({host}, '') || '/' || {normalized_path} || {_part('target', 3)}",
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame, id_column: str) -> DataFrame:
    """Add the best matching rule as ``ruling``. Rules are joined to distinct hosts to support rule lists of any size."""
    verdict_expr = "IF(verdict IN ('allow', 'block'), verdict, raise_error('unknown verdict: ' || verdict))"
    non_null_rules = project(
        rules.dropna(subset=["host", "path", "verdict"]),
        "path",
        "verdict",
        domain=_lower_ascii("host"),
    )
    rule_expr = f"""struct(length(domain || path) AS size, verdict = 'allow' AS allows, domain || path AS name,
        path, {verdict_expr} AS verdict)"""
    host_labels = project_once(
        urls.select("host").distinct().filter("host <> ''"),
        "host",
        labels=r"split(host, r'\.')",
    )
    domain_suffixes = "explode(transform(labels, (label, place) -> substring_index(host, '.', -place - 1)))"
    candidate_rules = project(host_labels, "host", domain=domain_suffixes).join(
        project(non_null_rules, "domain", rule=rule_expr), "domain"
    )
    rules_by_host = aggregate(candidate_rules, "host", rules="collect_set(rule)")
    best_match = "array_max(filter(rules, rule -> startswith(path, rule.path)))"
    return project(
        lookup_join(urls, rules_by_host, ["host"], id_column, "left"),
        *urls.columns,
        ruling=best_match,
    )
