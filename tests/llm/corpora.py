"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rank count doc cut lines line line_no cell topic kept keep_id score predicted fingerprint component_id "
    "probability n_tokens length offset start piece sequence_id _digest"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    rng = random.Random(f"change {seed}")
    tokens = text.split(" ")
    for word in words(rng, num_replacements):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from a doc_id-to-text mapping or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        dict(zip(DOCUMENTS.names, row, strict=False))
        for row in getattr(texts, "items", lambda: texts)()
    ]
    rows = [
        {"lang": "en", "source": "web", "n_chars": len(row["text"] or "")} | row
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))


LONG_TEXT = "\n".join(generate_text(seed, 400) for seed in range(100, 160))
# Covers nulls in every column, empty, blank and long texts, a duplicate row, and an id shared by two texts.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\r\x0b\x0c", "de", None),
    (4, generate_text(4, 30), None, "books"),
    (4, generate_text(4, 30), None, "books"),
    (5, "apple pie", "en", "web"),
    (5, "zebra crossing", "en", "web"),
    (None, "a text without an id", "en", "web"),
    (
        -7,
        "Ünïcödé ΟΔΥΣΣΕΥΣ 漢字 🙂 e\N{COMBINING ACUTE ACCENT} \xa0 <|endoftext|> İ\x00\x1c",
        "el",
        "web",
    ),
    (2**63 - 1, LONG_TEXT, "en", "books"),
]
# Those rows as every operator interprets them: null ids dropped, one text per id, null text as empty.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}


def reference_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Node) -> Node:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
