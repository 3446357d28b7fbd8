import math
import re
from collections import Counter, defaultdict

from ratewright.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    find_recurring_templates,
)
from ratewright.llm.queries import without_template_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_words,
    sort_rows,
    generate_text,
    words_of,
)


def compute_expected_texts(rows):
    """Return each row's ID and its text after removing template lines with the default settings."""
    texts = {row[1] for row in rows if row[1]}
    masked_tokens = {
        line: [
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in words_of(line)
        ]
        for text in texts
        for line in text.split("\n")
    }

    def get_token_keys(tokens):
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    support = Counter(
        key for tokens in masked_tokens.values() for key in get_token_keys(tokens)
    )

    def get_template(line):
        tokens = masked_tokens[line]
        counts = [support[key] for key in get_token_keys(tokens)]
        min_tokens = max(4, math.ceil(len(tokens) * 3 / 5))
        support_cutoff = sorted(counts)[-min_tokens] if min_tokens <= len(tokens) else 0
        template = [
            token if 2 * count > support_cutoff else "<*>"
            for token, count in zip(tokens, counts)
        ]
        return tuple(
            template if 2 * template.count("<*>") <= len(template) else words_of(line)
        )

    texts_by_template = defaultdict(set)
    for text in texts:
        for line in filter(words_of, text.split("\n")):
            texts_by_template[get_template(line)].add(text)
    return [
        (
            row[0],
            row[1]
            and "\n".join(
                line
                for line in row[1].split("\n")
                if len(texts_by_template[get_template(line)]) < 5
            ),
        )
        for row in rows
    ]


def generate_templated_docs(count):
    template = (
        "{body}\nSigned in as {user} from {place} today\n\nPage {n} of 9\n{n} 2 3"
    )
    return [
        (
            100 + n,
            template.format(
                body=generate_text(n, 12),
                user=generate_text(-n, 1),
                place=generate_text(n + 0.5, 1),
                n=n,
            ),
        )
        for n in range(count)
    ]


def test_input_documents_match_brute_force(spark, delivered, delivered_rows):
    actual = without_template_lines(spark, delivered).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        compute_expected_texts(delivered_rows)
    )
    assert any(row.removed_lines for row in actual)


def test_variable_fields_become_wildcards(spark):
    actual = find_recurring_templates(
        corpus(spark, generate_templated_docs(6) + generate_templated_docs(6))
    ).collect()
    assert dict(actual) == {"Signed in as <*> from <*> today": 6, "Page <*> of <*>": 6}


def test_handles_edge_cases_and_skewed_template(spark, as_if_large):
    non_template_row = (20, "Signed in blood and sealed with wax")
    rows = [
        *EDGE_CASE_ROWS,
        *generate_templated_docs(40),
        non_template_row,
        (21, "Page 1 of 2\r\n" * 5000),
        (22, "Page 7 of 7"),
    ]
    rows += [(30 + n, "copied six times") for n in range(6)]
    actual = drop_template_lines(corpus(spark, rows, clashing=True)).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        compute_expected_texts(rows)
    )
    by_id = {row.doc_id: (row.text, row.n_lines, row.removed_lines) for row in actual}
    assert by_id[100] == (f"{generate_text(0, 12)}\n\n0 2 3", 5, 2)
    assert [by_id[n] for n in (1, 2, 20)] == [
        (None, 0, 0),
        ("", 0, 0),
        (non_template_row[1], 1, 0),
    ]
    assert [by_id[n] for n in (21, 22)] == [("", 5001, 5000), ("", 1, 1)]
    assert by_id[30][0] == "copied six times"
    assert all(row.lines == row.dropped == {"own": 1} for row in actual)


def test_copy_share_preserves_near_duplicate_content(spark):
    text = "\n".join(generate_text(f"line {n}", 30) for n in range(8))
    rows = [
        (n, mutate_words(text, n, 1) + "\nPage 1 of 9") for n in range(8)
    ] + generate_templated_docs(10)
    removed_counts = [
        dict(
            drop_template_lines(corpus(spark, rows), settings)
            .select("doc_id", "removed_lines")
            .collect()
        )
        for settings in (TemplateSettings(), TemplateSettings(copy_share=0.8))
    ]
    assert all(
        removed_counts[0][n] >= 7 and removed_counts[1][n] == 1 for n in range(8)
    )
    assert removed_counts[0][100] == removed_counts[1][100] == 2


def test_removes_footer_despite_many_near_duplicates(spark, as_if_large):
    text = "\n".join(generate_text(f"line {n}", 30) for n in range(12))
    footer = "\n" + generate_text("footer", 9)
    near_duplicates = [
        (n, f"{text}\n{generate_text(f'own {n}', 3)}") for n in range(200)
    ]
    unrelated = [(1000 + n, generate_text(n, 80)) for n in range(5)]
    rows = [(doc_id, body + footer) for doc_id, body in near_duplicates + unrelated]
    actual = drop_template_lines(
        corpus(spark, rows), TemplateSettings(copy_share=0.8)
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        near_duplicates + unrelated
    )


def test_preserves_near_duplicates_despite_heavily_edited_copies(spark):
    text = "\n".join(generate_text(f"line {n}", 30) for n in range(8))
    near_duplicates = [
        (n, f"{text}\n{generate_text(f'own {n}', 3)}") for n in range(40)
    ]
    unique_suffixes = [(100 + n, generate_text(n, 120)) for n in range(6)]
    rows = near_duplicates + [
        (doc_id, f"{text}\n{suffix}") for doc_id, suffix in unique_suffixes
    ]
    actual = drop_template_lines(
        corpus(spark, rows), TemplateSettings(copy_share=0.8)
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        near_duplicates + unique_suffixes
    )


def test_empty_table(spark):
    assert drop_template_lines(corpus(spark, [])).collect() == []
