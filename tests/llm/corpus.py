"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vo", "zu", "pé", "ñi", "dö"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "it's they'll we'RE 'tis ''s !'d don't",
    "no break em\u0085next\x1cfile​zero",
    "é É İstanbul ΟΔΟΣ ß ＡＢ１２ ٣٤ ½",
    "漢字かな交じり文 🙂👩‍👩‍👧 \U0001d54f",
    "nul\x00inside ﻿mark <|endoftext|> x<|startoftext|>y",
    "a" * 700,
    " " * 300 + "b" + "\n" * 300,
]


def prose(seed: int, num_words: int) -> str:
    """Generate seeded random text in which word sequences rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    long_text = prose(1, 30_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (51, "twin"),
        (51, "other"),
        (None, "stray"),
        (None, None),
    ]


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame with `doc_id` and `text` columns."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for source, target in edges:
        min_root, max_root = sorted((find_root(source), find_root(target)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
