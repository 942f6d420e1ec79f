"""Test helpers for generating synthetic documents and reading and writing corpus tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

SCHEMAS = {
    "documents": f"{TEXT_SCHEMA}, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra shi vo pe da".split(),
    "bb": "brä und sch eit zün ger pf ach ung heit".split(),
    "cc": "при вет ни ко ла да ско жи мо ту".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, very short, duplicate, very long and non-ASCII texts."""
    return [
        None,
        "",
        " \t\r\n ",
        "a",
        "Two words",
        "12345 !!!",
        "ÉCOLE\u00a0 İstanbul\u2003 \u212a 😀  中文\x00 it's\n\n  done \n",
        generate_text(40, 1),
        generate_text(40, 1),
        generate_text(60_000, 2),
    ]


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_table(corpus_dir: str, name: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
