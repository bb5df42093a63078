"""Equivalent DuckDB SQL for the queries that can be expressed in plain SQL."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text()
SIMILAR_DOCUMENTS_SQL = (_SQL_DIR / "similar_documents.sql").read_text()
FILTER_INTERACTIONS_SQL = (_SQL_DIR / "filter_interactions.sql").read_text()
