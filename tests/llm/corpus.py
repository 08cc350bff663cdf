"""Synthetic test documents and plain-Python helpers to read and tokenize them."""

import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import INT, LONG, TEXT

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket count doc end epoch fold held_out ids key kind label length n_shingles n_tokens "
    "offset owner place rank rejected_id row score size spans start target turn weight word _range"
).split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_TO_LOWER))


def generate_text(seed, n_words, vocab_size=3000):
    """Generate synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka to ri me su na lo vi".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{n:o}") for n in word_ids
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(4)}"
    return " ".join(tokens)


@cache
def odd_texts():
    base = generate_text(0, 120)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "one two",
        "one two three",
        "É one",
        "é one",
    ]
    texts += [
        "a\u00a0b a\u2003b \x1cc\x85 😀 e\u0301 \u0301x ΑΣ",
        "<|endoftext|> it's <|ENDOFTEXT|>\0",
    ]
    texts += [
        "x " * 50,
        "x x x",
        "y" * 30_000,
        generate_text(1, 30_000),
        apply_random_edits(generate_text(1, 30_000), 0, 40),
    ]
    texts += [base] * 4 + [apply_random_edits(base, n, n % 4 + 1) for n in range(12)]
    texts += [generate_text(n, 5 + 3 * n) for n in range(2, 40)]
    return dict(zip(range(-50, 10_000, 25), texts)) | {2**62: "the last one"}


def source_of(doc_id):
    return [None, "", "big", "big", "big", "Z", "é"][doc_id % 7]


def make_documents_table(texts, source_fn=source_of):
    rows = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=None,
            source=source_fn(doc_id),
            n_chars=len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    schema = pa.schema(
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
    )
    return pa.Table.from_pylist(rows, schema)


def add_dirty_data(table):
    """Return the table with duplicate rows, a null-ID row and conflicting column names added."""
    null_id_row = table.slice(len(table) - 1).set_column(
        0, table.field(0), pa.nulls(1, LONG)
    )
    table = pa.concat_tables([table, table.slice(0, 20), null_id_row])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("?", len(table)))
    return table


def make_labels_table(labels):
    return pa.table(
        {
            "doc_id": pa.array(labels.keys(), LONG),
            "toxic": pa.array(labels.values(), INT),
        }
    )


def write_tables(data_dir, **tables):
    for table_name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{table_name}.parquet"))
    return str(data_dir)


def read_column_by_id(data_dir, table_name, column):
    """Read a column into a dict keyed by the table's first (ID) column, skipping null IDs."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    pairs = zip(table.column(0).to_pylist(), table[column].to_pylist())
    return {key: value for key, value in pairs if key is not None}


def read_texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")
