"""Test that the text queries match their reference SQL and handle edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from embergrid.llm import queries
from embergrid.llm.statements import get_query_sql
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_rows

CONTENT_COLUMNS = {"documents": "text", "benchmark": "text", "pages": "url"}
QUERIES_WITH_SQL = ("url_verdicts", "benchmark_overlap", "jaccard_components")
QUERIES_WITHOUT_SQL = (
    "bpe_round_trip",
    "host_quality",
    "paragraph_token_counts",
    "fused_languages",
    "jump_shards",
)


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark, tiny_dir, tmp_path_factory):
    data_dirs = {kind: tmp_path_factory.mktemp(kind) for kind in ("awkward", "empty")}
    for name, column in CONTENT_COLUMNS.items():
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        edge_case_rows = [
            {table.column_names[0]: -i, column: text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ]
        edge_case_table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(edge_case_table, data_dirs["awkward"] / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), data_dirs["empty"] / f"{name}.parquet")

    def check_query(name: str, tables: str) -> None:
        result_df = getattr(queries, name)(spark, str(data_dirs[tables]))
        rows = collect_rows(result_df)
        assert bool(rows) == (tables == "awkward")
        if name in QUERIES_WITH_SQL:
            with duckdb.connect() as connection:
                for table in CONTENT_COLUMNS:
                    connection.execute(
                        f"CREATE VIEW {table} AS FROM '{data_dirs[tables]}/{table}.parquet'"
                    )
                expected = connection.sql(get_query_sql(name))
                assert result_df.columns == expected.columns
                assert_same_rows(rows, expected.fetchall())

    return side_by_side(test_query, check_query)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query(request, outcomes, name, tables):
    outcomes[request.node.callspec.id].result()
