"""Small test corpora and helpers. All texts, addresses and vectors here are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketcast.sources.tables import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key key_ copies place found saved score size queue ids block start node root first digest "
    "salt payload vector lines document variant fingerprint draw bucket parts links"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two words",
    "ÉCOLE école × 3÷4, naïve.\nÜber\n\n 漢字 かな。 🙂 é   x\x00y ΟΔΟΣ. İ",
    "it's <|endoftext|>  <|endoftext|>\n<|startoftext|>'ll .,., a\n",
    "x" * 5000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

_SYLLABLES = "ka lo mi ren tus vé öl an ber sha ti on".split()
_STOP_WORDS = "the of and to a in is".split()


def generate_text(seed, num_words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    parts, capitalize_next = [], True
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def make_documents(spark, texts, sources=("web", "books", None)):
    """Create one document per text, with ids starting at 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return (
        create_local_table(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(3)
    )


def read_table_rows(folder, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def decode_token_ids(content):
    """Decode a binary column value into a list of token ids."""
    return np.frombuffer(content, "<u4").tolist()


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def junk(seed):
    """Generate low-quality text, using the seed to select the type of corruption."""
    words = generate_text(seed, 120).split()
    variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words[:30]] * 4,
        [f"{word} |" for word in words],
        [words[1]] * 60 + [words[2]] * 60,
    ]
    return " ".join(variants[seed % len(variants)])
