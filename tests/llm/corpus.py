"""Synthetic documents and shared test helpers."""

import os
import random
import string
from collections import Counter

from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlewatch.llm.jobs import TOKENIZER

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Texts that exercise the special splitting rules of a byte-level tokenizer.
_WHITESPACE = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
_TEXT_FRAGMENTS = [
    "a",
    "the",
    "tion",
    "é",
    "😀",
    "日本",
    "—",
    "7",
    "00",
    ".",
    "'",
    "'s",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(_WHITESPACE + _TEXT_FRAGMENTS), max_size=25
).map("".join)


def load_reference_tokenizer():
    """Load the jobs' vocabulary with the reference ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def words(seed, count):
    """Generate random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def lines(seed, count, width=10):
    """Generate ``count`` lines of ``width`` random words each."""
    all_words = words(seed, count * width)
    return [
        " ".join(all_words[start : start + width])
        for start in range(0, len(all_words), width)
    ]


def make_random_text(seed, n_words):
    """Generate random text with ten words per line."""
    return "\n".join(lines(seed, n_words // 10))


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def collect_multiset(df):
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def new_session_with_partitions(spark, n_partitions):
    """Create a separate session with the given number of shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return session
