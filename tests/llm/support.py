"""Helpers for building small corpora."""

import random
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq

from callsift.llm.tables import CORPUS_SCHEMAS
from tests.support import to_arrow


def write_corpus(corpus_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def run_definition(corpus_dir, query_name):
    """Run a packaged reference SQL query on the corpus in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        statement = (files("callsift.llm") / "sql" / f"{query_name}.sql").read_text()
        return connection.sql(statement).to_arrow_table()


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
