"""Synthetic texts and rows for the corpus tests."""

import random

# Names of the operators' intermediate and output columns, including one in a different case and one that needs quoting.
CLASHING_NAMES = "address block bucket content digest fields group id key label length page part place row Salt strength a.b".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate words from random syllables, so that repeated word 5-grams are unlikely."""
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "ün")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and blank texts, a very long text and word, ties, duplicates and extreme IDs."""
    rng = random.Random(7)
    duplicate_row_text = random_text(rng, 30)
    shared_text = random_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, duplicate_row_text),
        (4, duplicate_row_text),
        (5, shared_text),
        (6, shared_text.replace(" ", "\n\t")),
        (7, random_text(rng, 60_000)),
        (8, "z" * 20_000),
        (9, "😀 no break \x00 ▁marker  two   three <|endoftext|> 漢字。 trailing "),
        (9, "another text under the same id"),
        (None, shared_text),
        (None, random_text(rng, 20)),
        (None, None),
        (-(2**63), "least"),
        (2**62, "greatest"),
    ]
