"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from methylgrid.runtime import create_local_table
from tests.helpers import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "kept",
        "digest",
        "rank",
        "lane",
        "slot",
        "position",
        "count",
        "ids",
        "score",
    ),
    *(
        "report",
        "line_nos",
        "n_lines",
        "held_out",
        "component_id",
        "payload",
        "a.b",
        "merit",
    ),
)
_SYLLABLES = "ka lo mi ne su ta ri vo be da fu gé hi jö ung ter ch st an el".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z and leave all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic sentences and lines with a compression ratio similar to real text."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or "." in words[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        words.append((word.title() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), split_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, texts, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts (ids start at 0) or full ``(doc_id, text, source)`` rows."""
    rows = [
        text if isinstance(text, tuple) else (i, text, "web")
        for i, text in enumerate(texts)
    ]
    return create_local_table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, and duplicate rows, ids and texts."""
    texts = [
        generate_text(i, 30 + 7 * i) + "\nAll rights reserved." * (i % 2)
        for i in range(24)
    ]
    texts += [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n",
        "one",
        "ONE",
        "É é x y\x1cz\x85",
        "\0 a\0b",
    ]
    texts += [
        "▁mark ▁ 😀 漢字かな 𐍈 é  two  spaces ",
        "<|endoftext|> <s> it's İ ΟΔΟΣ END",
    ]
    texts += [
        texts[3],
        texts[3].replace(" ", "  "),
        texts[4].upper(),
        replace_random_words(texts[20], 1, 0),
    ]
    texts += [
        generate_text(99, 40_000),
        "x" * 20_000,
        "again and " * 3_000,
        "9" * 6_000,
    ]
    texts += [
        f"{generate_text(50)} ann@mail.example or +1 (555) 555-0100 at 10.0.0.1, 4111 1111 1111 1111"
    ]
    rows = [(3 * i - 10, text, f"site{i % 7}") for i, text in enumerate(texts)]
    rows += [
        rows[1],
        rows[1],
        (rows[2][0], generate_text(70), "site0"),
        (500, texts[5], None),
    ]
    return rows + [
        (None, generate_text(71), "site1"),
        (None, texts[6], "site1"),
        (None, None, None),
    ]


def edge_case_pages() -> list[tuple]:
    """Return duplicate payloads around the WARC revisit size threshold, plus edge cases as above."""
    large = generate_text(1, 400)
    at_threshold = "é" * 500
    small = "x" * 999
    htmls = [
        large,
        large,
        large,
        at_threshold,
        at_threshold,
        small,
        small,
        None,
        "",
        generate_text(2, 60_000),
    ]
    htmls += ["WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n"]
    rows = [(i - 2, f"https://site.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[0],
        rows[2],
        (20, None, at_threshold),
        (21, "https://ü.example/a b\r\nPage-ID: 9", "x"),
    ]
    return rows + [(None, "", large), (None, None, None)]


def write_corpus(corpus_dir: Path, docs: list[tuple], pages: list[tuple]) -> str:
    """Write the documents and pages tables, adding ``CONFLICTING_COLUMN_NAMES`` to each."""
    corpus_dir.mkdir()
    table_columns = {
        "documents": ("doc_id", "text", "source"),
        "pages": ("page_id", "url", "html"),
    }
    for (table, columns), rows in zip(
        table_columns.items(), (docs, pages), strict=True
    ):
        schema = pa.schema(
            [(columns[0], pa.int64()), *((c, pa.string()) for c in columns[1:])]
        )
        data = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
        for name in CONFLICTING_COLUMN_NAMES:
            data = data.append_column(name, pa.array([name] * len(rows), pa.string()))
        (corpus_dir / f"{table}.parquet").mkdir()
        for part in range(3):
            row_indices = pa.array(range(part, len(rows), 3), pa.int64())
            pq.write_table(
                data.take(row_indices),
                corpus_dir / f"{table}.parquet" / f"{part}.parquet",
            )
    return str(corpus_dir)


def read_corpus_rows(
    corpus_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    """Read the given columns (all by default) of a corpus table without using Spark."""
    data = pq.read_table(
        Path(corpus_dir) / f"{table}.parquet", columns=list(columns) or None
    )
    return list(zip(*(column.to_pylist() for column in data.columns), strict=True))


def assert_matches_sql(df: DataFrame, corpus_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.from_arrow(
            pq.read_table(Path(corpus_dir) / f"{name}.parquet")
        ).create(name)
    expected = connection.execute(query)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
