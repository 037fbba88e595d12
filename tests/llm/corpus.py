"""Helpers for building small test corpora. All generated texts, addresses and numbers are synthetic."""

import os
import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from ledgerloom.session import create_local_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    digest _digest __digest _word _bits row key block item _item terms _terms _spans _keeper _leads
    chosen measured kept score n_tokens n_words n_shingles component_id Length piece copies token
    address _address _winner file match directory notices place state position witness count
""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (None, "A text without an id, and with ÄÖ Ü, 漢字 and 🙂 in it"),
    (904, "the very same row comes twice in this table"),
    (904, "the very same row comes twice in this table"),
    (905, "one id with a first text"),
    (905, "one id with quite another\x0btext\x00 here"),
    (-1, "x" * 5000),
]


def documents(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(3)


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed, n_words):
    """Generate deterministic text that mixes common stop words with rare pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba be bo ca cho da di fe ga hi ja ke lo mu ña pé qui ra su ti vo wu xa zo".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def split_words(text, fold=True):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0d]+", lowercased if fold else text or "")


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def to_sorted_tuples(rows, *columns):
    """Return the rows of a DataFrame or list as sorted tuples for order-independent comparison."""
    if not isinstance(rows, list):
        rows = rows.select(*columns or rows.columns).collect()
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
