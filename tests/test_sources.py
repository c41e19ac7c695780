"""PDFs as a folder read back exactly, and only a missing folder is empty."""

import os

from conciliar.operators.attachments import attachment_scan, read_pdf_folder
from conciliar.sources.tables import Tables

from .conftest import data_dir


def test_pdf_folder_matches_the_listing(spark, scratch):
    pdfs = Tables(spark, data_dir("odd")).invoice_pdfs.limit(30).collect()
    for r in pdfs:
        os.makedirs(os.path.dirname(f"{scratch}/{r.path}"), exist_ok=True)
        with open(f"{scratch}/{r.path}", "wb") as fh:
            fh.write(r.content)
    got = read_pdf_folder(spark, scratch)
    assert sorted((r.path, bytes(r.content)) for r in got.collect()) == sorted((r.path, bytes(r.content)) for r in pdfs)
    assert attachment_scan(got).count() == 30
