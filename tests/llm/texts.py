"""Synthetic test texts and a reference word tokenizer."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "é😀 É", "a\x00b c\x0bd"]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri é"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)
