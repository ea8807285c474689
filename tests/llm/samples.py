"""Synthetic test texts and pure-Python reference implementations of several operators."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, width=5):
    words = split_words(text)
    return [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]


def make_random_text(seed, n_words):
    """Generate random words that are very unlikely to share a phrase with another seed's output."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "en",
        "fu",
        "gal",
        "hi",
        "or",
        "sta",
        "tion",
        "ul",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(1000)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


# Characters on tokenizer rule boundaries: whitespace variants, contractions, digits and symbols.
TRICKY_CHARACTERS = " \n\t\r'stdl1aé日.!🙂" + "".join(
    map(chr, (0x1C, 0x85, 0xA0, 0x2028, 0x3000))
)

# Synthetic edge-case texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one two three four",
    "  spaces   before,\n\n\nbetween \n and after  ",
    "it's we'll THEY'RE 'tis ''s 1234567 x2",
    "naïve Größe 日本語 テキスト 🙂🙂 e" + chr(0x301),
    "".join(
        f"a{chr(code)} b {chr(code)}\n c" for code in (0x1C, 0x85, 0xA0, 0x2003, 0x3000)
    ),
    "nul\x00 nul\x00\x00 nul <|endoftext|> </s> # * $ % & |",
    "same line\r\nsame line\r\nsame line\n\n \n \nsame line",
    "x" * 30_000,
    "ab " * 3_000,
    make_random_text("long", 60_000),
]


def make_edge_case_documents(spark):
    """Return the edge-case texts plus a duplicate row, a duplicate id and an all-null row."""
    rows = [(i, text, "en", f"s{i % 2}") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[4],
        (3, "another text under a used id", None, None),
        (None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)
