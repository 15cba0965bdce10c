"""Small test corpora. All texts, addresses and numbers are synthetic."""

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
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

_SYLLABLES = "ka lo mi nu pe ra si to vu wé ße ña".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["one", "two", generate_text(rng.random(), 1)]
        )
    return " ".join(words)


def document(doc_id, text, source="site"):
    return doc_id, text, "xx", source, None if text is None else len(text)


def arrow(table, rows):
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table].names, row, strict=True)) for row in rows],
        TABLE_SCHEMAS[table],
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(arrow(table, rows))


def documents(spark, texts):
    return make_df(
        spark, "documents", [document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def write_data_dir(data_dir, **tables):
    """Write each table as two Parquet files and return the directory path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        (data_dir / f"{table}.parquet").mkdir()
        for part in range(2):
            rows = list(tables.get(table, ()))[part::2]
            pq.write_table(
                arrow(table, rows),
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


BENCHMARK_ITEM = generate_text("item", 30)
LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(1300))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa\u00a0b éa\u2003c \x1c \x00 \x85 😀😀 ▁ ▁x  two  spaces ",
    "a b c d",
    "a  b\nc\td",
    "a b c d e",
    "la " * 400,
    "x" * 70_000,
    "7" * 9_000 + ".1.1.1 " + "1 " * 5_000,
    "same line here\n\nsame line here\n same line here\n  \n  \nsame line here\r\n#*$%&|<>",
    "😀 write to Ann.Lee+x@mail.example.org, a@b.c@d.e @x.y q@@z.io or 10.0.0.256, 010.0.0.0001.7",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (555) 010-0199. or +49 30 12, +4111111111111111",
    f"{generate_text(1, 40)} {BENCHMARK_ITEM.upper()}, {generate_text(2, 40)}",
    f"{generate_text(3, 400)} {' '.join(BENCHMARK_ITEM.split()[:13])}",
    f"{generate_text(4, 30)} {' '.join(BENCHMARK_ITEM.split()[:12])}; short item, 42",
    generate_text(5, 200),
    apply_random_edits(generate_text(5, 200), 1, 2),
    LONG_TEXT,
]

EDGE_CASE_DOCUMENTS = [
    *(
        document(100 - index, text, ["a", None][index % 2])
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[document(7, generate_text(6, 60))] * 3,
    document(7, generate_text(7, 60)),
    document(None, generate_text(6, 60)),
    *[document(None, generate_text(8, 60))] * 2,
    (None, None, None, None, None),
    document(-5, generate_text(5, 200)),
]

EDGE_CASE_BENCHMARK = [
    (10, BENCHMARK_ITEM),
    (10, BENCHMARK_ITEM),
    (9, " ".join(BENCHMARK_ITEM.split()[5:25])),
    (2, "Short item: 42!"),
    (3, "la " * 30),
    (4, None),
    (5, "?!"),
    (None, " ".join(generate_text(7, 60).split()[10:30])),
]

EDGE_CASE_LABELS = [
    (100, 0),
    (99, 0),
    (82, 1),
    (82, 1),
    (81, 1),
    (81, 0),
    (7, 1),
    (None, 1),
    (80, None),
    (12345, 1),
]

EDGE_CASE_PAGES = [
    (5, "https://www.Example.NET/en/a?x=1#top", "<p>Same &amp; equal</p>"),
    (3, "http://example.net/EN/", "<p>Same &amp; equal</p>"),
    (3, "http://example.net/EN/", "<p>Same &amp; equal</p>"),
    (None, "http://a.example.com/de/", "<p>Same &amp; equal</p>"),
    (None, "http://a.example.com/de", "<p>No id"),
    (6, None, None),
    (7, "", ""),
    (8, "example.net/en/", "WARC/1.1\r\n\r\n\x00 é"),
    (9, "x://net/ a\r\nWARC-Type: b", "<"),
    (10, "http://notexample.com/de/?u=http://net/", "<p><b>Open<br>tags<p>left"),
    (11, "http://example.net:80/en/", "<script>only()"),
    (12, "http://ÄB.org/fr/login", f"<article>{LONG_TEXT}</article>"),
    (13, "http://example.net", "<div>" * 3000 + "deep"),
    (13, "http://internet/cart?id=1", "&#" + "9" * 5000 + ";"),
]
