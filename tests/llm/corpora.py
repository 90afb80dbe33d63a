"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clustercost.sources.tables import table_path

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\ufeffÉté İstanbul ΣΟΦΟΣ 漢字 🙂🙂 e\u0301 no\u00a0break\u2003em \x00 \x1c \x85 end\n",
)

_DOCUMENTS_SCHEMA = pyarrow.schema(
    {"doc_id": pyarrow.int64(), "text": pyarrow.string()}
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return spark.createDataFrame(pyarrow.Table.from_pylist(records, _DOCUMENTS_SCHEMA))


def write_documents(data_dir, rows: Iterable[tuple[int | None, str | None]]) -> str:
    """Write rows to the documents table, adding source and n_chars, and return data_dir."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": f"s{i % 5}",
            "n_chars": len(text or ""),
        }
        for i, (doc_id, text) in enumerate(rows)
    ]
    extra_fields = pyarrow.schema(
        {"source": pyarrow.string(), "n_chars": pyarrow.int64()}
    )
    table = pyarrow.Table.from_pylist(
        records, pyarrow.schema([*_DOCUMENTS_SCHEMA, *extra_fields])
    )
    pyarrow.parquet.write_table(table, table_path(data_dir, "documents"))
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple[int, str]]:
    """Read (doc_id, text) rows from a sample dataset's documents table."""
    table = pyarrow.parquet.read_table(table_path(data_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts and append edge-case texts, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def with_placeholder_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values are their own column names."""
    return docs.withColumns({name: lit(name) for name in names})


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid shared n-grams across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=5)) for _ in range(length)
    ]


def generate_random_texts(
    fragments: Iterable[str], count: int, max_fragments: int
) -> list[str]:
    """Concatenate random fragments to generate texts with adjacent and overlapping patterns."""
    rng, fragments = random.Random(0), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]
