"""Synthetic text generation for tests, using words made of random letters."""

import random
from itertools import accumulate


class SyntheticLanguage:
    """A seeded text generator with a Zipf-distributed vocabulary."""

    def __init__(
        self, seed: int = 0, alphabet: str = "aeioustnrhl", n_words: int = 2000
    ):
        self.random = random.Random(seed)
        lengths = (2 + rank.bit_length() // 2 for rank in range(n_words))
        self._words = ["".join(self.random.choices(alphabet, k=n)) for n in lengths]
        self._weights = list(accumulate(1 / rank for rank in range(1, n_words + 1)))

    def words(self, n: int) -> list[str]:
        return self.random.choices(self._words, cum_weights=self._weights, k=n)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = f"edit{self.random.randrange(10**6)}"
        return " ".join(words)

    def junk(self, n_words: int) -> list[str]:
        """Generate four low-quality texts: all caps, symbol spam, keywords and repeated words."""
        return [
            " ".join(f"{word.upper()}!!" for word in self.words(n_words)),
            " ".join(
                word + self.random.choice("#*$") * 3 for word in self.words(n_words)
            ),
            " | ".join(self.random.choices(self._words[200:], k=n_words // 2)),
            " ".join(word for word in self.words(4) for _ in range(n_words // 4)),
        ]
