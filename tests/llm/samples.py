"""Sample corpora and reference implementations for the operator tests. All text here is synthetic."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest document key _salt set_id text_id tokens lines size ids score words signatures guess edit dropped spans "
    "repeats n_lines class_id host path square group times"
).split()


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def mutate_words(text, seed, num_changes):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_text(rng.random(), 1, "qrstuvwxyz")
    return " ".join(words)


def generate_tokenizer_edge_cases(count):
    """Generate short texts that stress tokenizers: whitespace runs, contractions, digits and non-Latin scripts."""
    fragments = [
        *"   \n\t\r'.,-aaest01\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000é«—ß語あ٣\u0301\U0001f600",
        "'ll",
        "the",
        "  ",
    ]
    return [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(count)
    ]


LONG_TEXT = "\n".join(generate_text(f"long {line}", 300) for line in range(200))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "one"),
    (5, "12 + 34"),
    (
        6,
        "naïve 日本語 \U0001f600\u00a0x\u2003 y\x1c z <|endoftext|> İ it's  two   spaces \n \n",
    ),
    (7, LONG_TEXT),
    (8, generate_text("twice", 70)),
    (8, generate_text("twice", 70)),
    (9, generate_text("one id", 60)),
    (9, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), "x" * 20_000),
]


def corpus(spark, rows, clashing=False):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    df = spark.createDataFrame(padded_rows, SCHEMA)
    return (
        df.selectExpr(
            "*",
            *(f"map('own', 1) AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        )
        if clashing
        else df
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(text, width=5):
    words = words_of((text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_similar_sets(sets, threshold):
    """For each set, return the indices of the other sets with Jaccard similarity of at least ``threshold``."""
    return [
        [
            j
            for j, right in enumerate(sets)
            if j != i and jaccard(left, right) >= threshold
        ]
        for i, left in enumerate(sets)
    ]


def find_connected_components(neighbours):
    """Return the connected component of each node, given an adjacency list."""
    component_by_node = {}
    for start in range(len(neighbours)):
        component, stack = set(), [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = component
                component.add(node)
                stack += neighbours[node]
    return [component_by_node[node] for node in range(len(neighbours))]


def get_min_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)
