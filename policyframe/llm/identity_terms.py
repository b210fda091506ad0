"""Identity terms, and counterfactual sentences generated by swapping them."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Terms in the same row are interchangeable without changing a sentence's toxicity.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "german",
        "french",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Not an identity term. Swapping it in keeps a row from scoring as toxic when labels are biased against all its terms.
NEUTRAL_TERM = "local"

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwaps:
    """Generates counterfactual sentences from rows of interchangeable lowercase terms."""

    def __init__(self, rows: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self.peers = {
            term: [peer for peer in row if peer != term] or [NEUTRAL_TERM]
            for row in rows
            for term in row
        }
        if not self.peers:
            raise ValueError("There are no identity terms to swap.")
        self._term = re.compile(rf"\b(?:{'|'.join(map(re.escape, self.peers))})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Pair each lowercased sentence containing an identity term with a peer-swapped and a neutral variant."""
        for sentence in filter(
            self._term.search, _SENTENCE_PATTERN.findall(text.lower())
        ):
            yield sentence, self._with_peers(sentence)
            yield sentence, self._term.sub(NEUTRAL_TERM, sentence)

    def _with_peers(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def choose_replacement(match: re.Match) -> str:
            peers = self.peers[match[0]]
            return peers[sentence_hash % len(peers)]

        return self._term.sub(choose_replacement, sentence)
