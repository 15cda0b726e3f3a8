"""A directory of Parquet input tables, readable from Spark, DuckDB and pure Python."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


class Lake:
    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def write(self, name: str, rows: list[dict], schema: pa.Schema) -> "Lake":
        self.folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), self.folder / f"{name}.parquet"
        )
        return self

    def deliver(self, name: str, batch: pa.Table) -> None:
        """Append a batch to a directory-backed table as a new part file."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            batch, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
            relation = connection.sql(statement)
            return [
                dict(zip(relation.columns, row, strict=True))
                for row in relation.fetchall()
            ]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a stream failing between writing and committing a micro-batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        *commits_dir.glob(str(last_batch_id)),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ):
        file.unlink()
