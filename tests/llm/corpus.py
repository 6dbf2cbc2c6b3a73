"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    block buckets cell column_0 content copies count data decoded digest first group hash kept key
    label matches n_tokens n_words node predicted removed root row salt score size slices start
    target token_ids weight
""".split() + ["with.dot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "it's we'll they're I'M 'tis 12345 3.14!!  twice   spaced\n\n\nlines \n end ",
    "no  break  em　 wide\u0085 next  ogham  math\x1c separator",
    "déjà vu à côté 日本語のテキスト 🙂🙂 é İstanbul ǅ",
    "nul\x00inside \x00\x00\x00",
    "before<|endoftext|>after",
    "a" * 3000,
    "ab" * 700 + " " * 900 + "!?" * 400,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ra se ti vu wa yo zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_arrow_table(
    name: str, rows: list[tuple], add_conflicts: bool = False
) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, r)) for r in rows], SCHEMAS[name]
    )
    for column in CONFLICTING_COLUMNS if add_conflicts else ():
        table = table.append_column(column, pa.array([column] * len(rows), pa.string()))
    return table


def make_dataframe(
    spark, rows: list[tuple], name: str = "documents", add_conflicts: bool = True
):
    return spark.createDataFrame(make_arrow_table(name, rows, add_conflicts))


def write_tables(data_dir, add_conflicts: bool = False, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []), add_conflicts)
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to its component's smallest node by relaxing edges until convergence."""
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots
