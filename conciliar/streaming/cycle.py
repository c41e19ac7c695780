"""The reconciliation cycle run incrementally as feed files land.

Each micro-batch of landed fetches is one cycle: it is ingested, gated
against the ledger as earlier batches left it, reconciled, settled, and
written as changes to runs and ledger. The batch's clock is the latest fetch
seen so far, so a late older fetch neither turns it back nor overrules what
newer ones said, and a replayed batch finds its changes already recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..plans.run import clock_of, run_cycle
from ..sources import outbox as ob
from ..sources.state import StateStore
from .streams import read_log, read_stream, run_available, write_batch

_COUNTS = schemas.StructType(
    [
        schemas.StructField("gen", schemas.S, True),
        schemas.StructField("tipo_operacao", schemas.S, True),
        schemas.StructField("n", schemas.L, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def cycle_batch(tables_dir: str, state_root: str, force: bool = False, transport: ob.Transport | None = None):
    def fn(batch: DataFrame, batch_id: int) -> None:
        as_of = clock_of(batch, StateStore(batch.sparkSession, state_root))
        if as_of is None:
            return
        batch = batch.persist()
        try:
            cycle = run_cycle(
                batch.sparkSession, tables_dir, state_root, as_of, force=force,
                transport=transport, feed=batch, lote=f"stream-{batch_id}",
            )
            write_batch(cycle.operation_counts(), f"{state_root}/cycle_counts", batch_id)
        finally:
            batch.unpersist()

    return fn


def incremental_cycle(
    spark: SparkSession,
    source: str,
    tables_dir: str,
    state_root: str,
    glob: str | None = None,
    max_files: int | None = None,
    force: bool = False,
    transport: ob.Transport | None = None,
) -> DataFrame:
    """Run a cycle per landed micro-batch of feed files; returns decisions per batch.

    ``tables_dir`` supplies the pages, PDFs, registry and (until the state
    holds one) the starting ledger; ``source`` is where feed files land.
    """
    run_available(
        read_stream(spark, source, schemas.INVOICE_FEED, glob, max_files),
        cycle_batch(tables_dir, state_root, force, transport),
        f"{state_root}/_checkpoint",
    )
    return read_log(spark, f"{state_root}/cycle_counts", _COUNTS)
