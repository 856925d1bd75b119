"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from tenorlake.session import create_small_df

COLUMNS = "doc_id long, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that for it was with".split(),
    "fr": "de la le et les des en un du une que est".split(),
}
SYLLABLES = (
    "ba be bi bo ka ke ki ko la lé li lo ma me mi mo ra re ri ro ta te ti to".split()
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row row_key key hash content rank serial count size length path order owner cut lines range "
    "node kept label features labels n_tokens ids piece start budget host"
).split()


def generate_prose(seed, n_words=120, lang="en"):
    """Generate sentences from stop words and random synthetic words."""
    rng = random.Random(seed)
    stop_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(stop_words) + 1)]
    words = []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choices(stop_words, weights)[0] if rng.random() < 0.35 else word
        words.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


def replace_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def split_words(text):
    """Split text on ASCII whitespace, as a reference implementation of word splitting."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents(spark, rows):
    """Create a two-partition DataFrame from texts, or tuples with optional language and source."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_df(spark, rows_with_defaults, COLUMNS).coalesce(2)


def with_clashing_columns(docs_df):
    """Add columns that collide with internal column names, a dotted name and a map column."""
    extra_columns = dict.fromkeys([*INTERNAL_COLUMN_NAMES, "with.dot"], F.lit("mine"))
    return docs_df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long text, ties and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, generate_prose(4), None, None),
        (5, generate_prose(5)),
        (5, generate_prose(5)),
        (6, generate_prose(6)),
        (6, generate_prose(60)),
        (None, generate_prose(7)),
        (None, generate_prose(4)),
        (-8, generate_prose(8, 40_000)),
        (9, "naïve\xa0café 😀\x00 ▁ <|endoftext|> </s>"),
    ]
