"""Helpers for small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "doc",
    "key",
    "score",
    "rate",
    "copies",
    "count",
    "kind",
    "size",
    "_salt",
    "a.b`c",
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdkmnprstv", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_docs_from_rows(spark, *rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source), adding `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_docs_from_texts(spark, *texts):
    return make_docs_from_rows(spark, *enumerate(texts))


def collect_sorted_by_id(df):
    """Collect the rows, sorted by the first column."""
    return df.orderBy(df.columns[0]).collect()


def find_connected_components(num_nodes, has_edge):
    """Label each node with the smallest ID in its connected component, by brute force over all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
