"""Small test corpora. All texts are synthetic."""

import random

from docvec.sources.literals import create_local_dataframe
from docvec.sources.tables import LONG, STRING, columns

DOCUMENT_SCHEMA = columns(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id variant part path digest rank set size label draw epoch weight shard position data"
    " start features odds key host _range"
).split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, where shorter words recur more often."""
    rng = random.Random(seed)
    syllables = "ta re mo ki lu sen dar pe vo ni é ßa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.08 else word for word in words)


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def build_edge_case_rows():
    """Return edge cases: null/duplicate IDs, duplicate rows and null/empty/blank/long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, generate_text("long", 30_000)),
        (9005, "z" * 20_000),
        (9006, generate_text("twice", 40)),
        (9006, generate_text("twice", 40)),
        (9007, generate_text("one of two", 40)),
        (9007, generate_text("two of two", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text) tuples, optionally followed by language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "'mine' AS `dotted.name`")
