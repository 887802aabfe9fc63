"""Check that corpus queries with a SQL equivalent return the same results as that SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldlake.llm import queries
from fieldlake.plans.statements import load_query_sql
from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_key
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.deduplicated_passages]
)
def test_query_matches_reference_sql(spark, corpus_dir, tmp_path, query):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_column_by_key(corpus_dir, "documents", "text").values(),
        *EDGE_CASE_TEXTS,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = duckdb.connect().register("documents", table).sql(load_query_sql(query))
    actual_df = query(spark, str(tmp_path))
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())
