"""Synthetic documents for tests."""

from __future__ import annotations

import random

import pyarrow as pa

# Output and intermediate column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = """id block shard size set row key piece length start offset ids n_words n_shingles
    component_id score kept hits items contaminated secrets toxic label whole a.b""".split()


def prose(seed, num_words):
    """Generate sentences of random synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ba ne ri to lu ka mé so di vo".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        generate_word() + rng.choice(separators) for _ in range(num_words)
    ).strip()


def replace_random_words(text, seed, changes=1):
    """Return the text with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), changes):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows():
    """Return (id, text) rows with nulls, blanks, special characters, long texts and duplicates."""
    story = prose("story", 80)
    long_text = prose("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "Word"),
        (5, "word"),
        (6, "Ünï code 東京 \U0001f600 a\x00b\x1cc ÉTÉ été"),
        (7, story),
        (7, story),
        (8, story.upper()),
        (9, replace_random_words(story, 9)),
        (10, prose("one", 50)),
        (10, prose("other", 50)),
        (None, prose("nameless", 40)),
        (None, story.replace(" ", "\t ")),
        (None, None),
        (-3, long_text),
        (2**62, replace_random_words(long_text, 3, changes=30)),
        (11, "again " * 300),
        (12, "x" * 70_000 + " " + "x" * 69_999 + "y"),
    ]


def documents(spark, rows, text_column="text"):
    """Build a DataFrame of ``doc_id``, text and partly null columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        text_column: pa.array([text for _, text in rows], pa.string()),
    }
    extra = pa.array(
        [None if i % 2 else "extra" for i in range(len(rows))], pa.string()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra))
    )


def sort_rows(rows):
    """Rows as sorted tuples, as :func:`tests.support.compare.tuples` gives them."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def places(spans):
    """Return the set of positions covered by the spans."""
    return {position for span in spans for position in range(span.start, span.end)}
