import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ["generators", "invoice_feed", "ledger", "portal_pages", "invoice_pdfs", "receipts", "unit_runs", "search_requests"]


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / name)


@pytest.fixture(scope="session")
def spark():
    from conciliar.session import local_session

    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(app="conciliar-tests", cores=4, checkpoint_dir=ckpt)
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
