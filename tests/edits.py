"""Helpers for generating typos and computing edit distance."""

from random import Random


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def mistyped(text: str, num_edits: int, alphabet: str, rng: Random) -> str:
    """Return ``text`` after ``num_edits`` random insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text
