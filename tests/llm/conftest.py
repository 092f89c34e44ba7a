import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write the small corpus tables, including edge-case rows, and return their directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in corpus.tables().items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory that adds columns colliding with the operators' internal names."""

    def create_df(rows, schema="doc_id bigint, text string"):
        colliding_names = (
            "count digest key original row size lines dropped block score".split()
        )
        extra_columns = [
            f"'mine' AS `{name}`" for name in (*colliding_names, "dotted.name")
        ]
        column_names = [column.split()[0] for column in schema.split(",")]
        table = pa.table(
            {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
        )
        return (
            spark.createDataFrame(table, schema)
            .coalesce(3)
            .selectExpr("*", *extra_columns)
        )

    return create_df
