from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import get_data_dir

SHARED_PAGE = f"<p>{generate_text(1, 300)}</p>"
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 9001},
        {"doc_id": 9002, "text": ""},
        {"doc_id": 9003, "text": "\n \t"},
        {"doc_id": 9004, "text": generate_text(2, 3000)},
        {"doc_id": 9005, "text": generate_text(2, 3000).replace(" ", "\n ")},
        {"doc_id": -9006, "text": generate_text(2, 3001)},
    ],
    "pages": [
        {"page_id": 9001},
        {"page_id": 9002, "html": ""},
        *(
            {"page_id": page_id, "url": "x", "html": SHARED_PAGE}
            for page_id in (9005, 9003, 9004)
        ),
    ],
    "labels": [
        {"doc_id": 9001, "quality": 0, "toxic": 0},
        {"doc_id": 9002},
        {"doc_id": 9999},
    ],
    "benchmark": [{"item_id": 9001}, {"item_id": 9002, "text": "?!"}],
}


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a directory of the smallest corpus tables, each with synthetic edge cases added."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for table_name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(Path(get_data_dir("sf0.001"), f"{table_name}.parquet"))
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)
