"""Plain and slow versions of the operators, to compare them with."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def edit_distance(left: str, right: str) -> int:
    above = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(above[column] + (a != b), above[column + 1] + 1, current[-1] + 1)
            )
        above = current
    return above[-1]


def removed_lines(
    texts: dict[int, str], max_edits: int, min_length: int
) -> dict[int, list[int]]:
    def repeats(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return comparable and edit_distance(line, other) <= max_edits

    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        removed[doc_id] = []
        for number, line in enumerate(text.split("\n")):
            if WORD_PATTERN.search(line):
                if line in seen or any(repeats(line, other) for other in seen):
                    removed[doc_id].append(number)
                seen.add(line)
    return removed


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD_PATTERN.findall(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return frozenset(
        tuple(words[at : at + width])
        for at in range(max(len(words) - width + 1, bool(words)))
    )


def cluster_similar_documents(
    rows: list[tuple], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` from comparing all pairs."""
    sets = [shingles(row[1], width) for row in rows]
    neighbours = defaultdict(set)
    least = Fraction(threshold)
    for (one, left), (other, right) in combinations(enumerate(sets), 2):
        if not left.isdisjoint(right) and len(left & right) >= least * len(
            left | right
        ):
            neighbours[one].add(other)
            neighbours[other].add(one)

    def smallest_id(start: int) -> int | None:
        reached, waiting = {start}, [start]
        while waiting:
            new = neighbours[waiting.pop()] - reached
            reached |= new
            waiting += new
        return min(
            (rows[at][0] for at in reached if rows[at][0] is not None), default=None
        )

    return [
        (row[0], len(sets[at]), smallest_id(at), len(neighbours[at]))
        for at, row in enumerate(rows)
    ]
