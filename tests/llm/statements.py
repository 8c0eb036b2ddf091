"""Compare a query over a table of pages with its SQL statement."""

import duckdb

from tests.support import assert_same_rows


def assert_matches_page_sql(query, statement, pages, folder):
    pages.write.parquet(str(folder / "pages.parquet"))
    result = query(pages.sparkSession, str(folder))
    with duckdb.connect() as database:
        database.execute(
            f"CREATE VIEW pages AS FROM '{folder}/pages.parquet/*.parquet'"
        )
        expected = database.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
