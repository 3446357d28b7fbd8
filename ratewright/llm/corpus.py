"""Document DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ratewright.functions.sql import alias_expressions, quoted
from ratewright.operators.frames import aggregate, project
from ratewright.operators.joins import lookup_join

WORD_PATTERN = r"r'[^ \t-\r]+'"
# Sanitized text passed to tasks: nulls become empty strings and invalid UTF-8 is replaced.
PLAIN_TEXT = "make_valid_utf8(coalesce(string(text), ''))"


def text_digest(text_expr: str) -> str:
    """Return the SQL expression for a 128-bit text digest, used as a join key. Null is treated as empty."""
    return f"unhex(md5(coalesce(string({text_expr}), '')))"


def with_ordered_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Add an id that increases with the unique sort key ``order_by``. Materialize the result before reusing it."""
    return project(
        df.orderBy(*order_by), "*", **{id_col: "monotonically_increasing_id()"}
    )


def with_texts(digests: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text`` from ``documents`` to each row of ``digests``, whose ``digest`` column must be unique."""
    texts = project(documents, "text", digest=text_digest("text"), holder="doc_id")
    matched = (
        lookup_join(texts, digests, ["digest"], "holder")
        .drop("holder")
        .dropDuplicates(["digest"])
    )
    return project(matched, *digests.columns, text=PLAIN_TEXT)


def stash_columns(documents: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Select the working columns, followed by all original columns aliased by position to avoid name collisions."""
    stashed = {f"_{i}": quoted(name) for i, name in enumerate(documents.columns)}
    return project(documents, *columns, **expressions, **stashed)


def restore_columns(df: DataFrame, documents: DataFrame, **results: str) -> DataFrame:
    """Restore the stashed columns of ``documents``. ``results`` replace columns of the same name or are appended."""
    stashed = {name: f"_{i}" for i, name in enumerate(documents.columns)}
    restored = {
        name.lower() if name.lower() in results else name: column
        for name, column in stashed.items()
    }
    return df.selectExpr(*alias_expressions(restored | results))


def join_results_by_digest(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``documents`` to ``results`` on ``digest``, keeping ``doc_id``, ``text`` and the stashed columns."""
    stashed = stash_columns(documents, "doc_id", "text", digest=text_digest("text"))
    return lookup_join(stashed, results, ["digest"], "doc_id", "left")


def repeated(documents: DataFrame, key_expr: str, counts: DataFrame) -> DataFrame:
    """Deduplicate documents by ``key_expr``, then replicate each one by its key's total in ``counts``.

    ``counts`` has the columns ``key`` and ``times``.
    """
    totals = aggregate(counts, "key", times="sum(times)").filter("times > 0")
    deduped = stash_columns(documents, key=key_expr).dropDuplicates(["key"])
    return restore_columns(
        project(deduped.join(totals, "key"), "*", turn="explode(sequence(1, times))"),
        documents,
    )
