"""Keyword sets that reports use to identify investment movements."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike


@dataclass(frozen=True)
class Keywords:
    """Keywords matched as substrings, regardless of word boundaries.

    Matching ignores ASCII case but is accent-sensitive. ``%`` in a keyword matches any text.
    ``prefixes`` are matched literally and case-sensitively at the start of the text.
    """

    words: tuple[str, ...]
    prefixes: tuple[str, ...] = ()

    def found_in(self, text: Column | str = "description") -> Column:
        """Check whether the text matches any keyword or prefix; return null for null text."""
        alternatives = [f"(?is:{_pattern(word)})" for word in self.words]
        alternatives += [rf"\A{re.escape(prefix)}" for prefix in self.prefixes]
        return rlike(
            text, lit(f"{_prefix_lookahead(self.words)}(?:{'|'.join(alternatives)})")
        )


# Terms the banks use for investments and withholdings, with one keyword set per report.
CONCEPTS = Keywords(("inversion", "reten", "rescate", "plazo", "fondo", "renta"))
CYCLE_DEBIT = Keywords(("let", "inversion"), prefixes=("DEB. VARIOS",))
CYCLE_CREDIT = Keywords(("let", "inversion", "cambios"))
FREQUENCY = Keywords(
    ("inversion", "letra", "fondo", "plazo", "renta", "rescate", "vto", "vencimiento")
)
OPEN_ENDED = Keywords(("inversion", "letra", "fondo", "plazo"))
MONTHLY = Keywords(("inversion", "reten", "rescate", "plazo", "fondo", "vto%letra"))

KEYWORD_SETS = {
    "concepts": CONCEPTS,
    "cycle_debit": CYCLE_DEBIT,
    "cycle_credit": CYCLE_CREDIT,
    "frequency": FREQUENCY,
    "open_ended": OPEN_ENDED,
    "monthly": MONTHLY,
}


def union_keywords(*keyword_sets: Keywords) -> Keywords:
    """Return the union of the given keyword sets."""
    return Keywords(
        tuple(
            dict.fromkeys(word for keywords in keyword_sets for word in keywords.words)
        ),
        tuple(
            dict.fromkeys(
                prefix for keywords in keyword_sets for prefix in keywords.prefixes
            )
        ),
    )


def _prefix_lookahead(words: tuple[str, ...]) -> str:
    """Build a two-character lookahead that skips positions where no keyword can start."""
    literals = [word for word in words if "%" not in word]
    if not literals or min(map(len, literals)) < 2:
        return ""
    first_chars, second_chars = (
        re.escape("".join(sorted({word[i] for word in literals}))) for i in (0, 1)
    )
    return rf"(?=(?i:[{first_chars}][{second_chars}])|\A)"


def _pattern(word: str) -> str:
    parts = [re.escape(part) for part in word.split("%")]
    if len(parts) == 1:
        return parts[0]
    # Atomic groups commit to each part's first match, keeping the search linear on long text.
    return r"\A" + "".join(f"(?>.*?{part})" for part in parts)
