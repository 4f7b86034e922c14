"""Synthetic texts and brute-force reference implementations shared by the corpus tests."""

import random
from collections.abc import Hashable, Iterable

import numpy as np

# Synthetic edge cases: null or empty text, unusual whitespace, non-ASCII characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's  two\n\nlines,  don't  stop .\n ",
    "x <|endoftext|>\n\n<|endoftext|>y<|endoftext|",
    "naïve café  dün   世界。 📚📚 é \x00\x1c \x85x",
    "new letters: a՘b \U00011de0 3",
    "=" * 301 + " " * 77 + "a" * 5000,
    "One more sentence. " * 4000,
]


def make_random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
