"""Small test corpora and helpers. All texts defined here are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from casetally.llm.queries import get_reference_sql
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "\n\nTwo  words\r\n",
    "ΟΔΥΣΣΕΥΣ İstanbul straße é ﬁn 日本語のテキスト 👩‍💻 ½",
    "no break line\x1cfile\x85next\x00nul",
    "it's <|endoftext|>x<|startoftext|> <s> </s> <unk> 2024 ▁ </w>",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words, where shorter words recur more often."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to the sentinel ``mine`` to test for name collisions in an operator."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def column(df: DataFrame, name: str, sort_key: str = "doc_id") -> list:
    """Collect one column as a list, ordered by ``sort_key``."""
    return df.toArrow().sort_by(sort_key)[name].to_pylist()


def sample(sf_dir: Path, table_name: str) -> pa.Table:
    return pq.read_table(sf_dir / f"{table_name}.parquet")


def expected(report: str, **tables: pa.Table) -> pa.Table:
    """Run the report's reference SQL against the given tables in DuckDB."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(get_reference_sql(report)).to_arrow_table()
