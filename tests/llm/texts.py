"""Synthetic edge-case texts and reference implementations of helpers shared by several operators."""

import hashlib
import random
import re

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  It's what they'll say:\r\n\r\n'twas 1999, naïve ÉCOLE 中文 😀\x00\x1c\x85 end  ",
    "<|endoftext|> # * $ % & | < >",
    "again\nagain\n \nagain\n \n",
    "la " * 200,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of `num_words` random words, each with two to four syllables."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (10 + rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
