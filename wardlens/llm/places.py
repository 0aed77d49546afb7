"""Join per-row decisions back to their source rows without shuffling those rows.

Each row of a Parquet table has a stable *row address* (the ``place`` column): its file and row index, independent of
scan splits. An operator computes decisions on a narrow projection that includes the address. The decisions are written
to shared storage, one file per *block* of consecutive rows (the ``stretch`` field), and a second scan of the table
loads the decisions for the blocks it reads.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import run_start_mask
from wardlens.llm.execution import map_groups, store
from wardlens.llm.files import create_empty_dir, open_file, publish_file
from wardlens.runtime import new_scratch_dir

# The number of rows per block equals the number of bits in a Spark bitmap.
ROW_BLOCK_BITS = 15
NULL_ROW_ADDRESS = "CAST(NULL AS struct<stretch: bigint, row: int>)"
DECISION_DTYPE = np.dtype([("row", "<u2"), ("decision", "<i8")])


def row_address(df: DataFrame) -> Column:
    """Return each row's address, or null if ``df`` is not read from Parquet files.

    The address is stable only if ``df`` just filters and projects its source table. After ``dropDuplicates``, for
    example, two scans may retain different copies of a row.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        fields = df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return F.expr(NULL_ROW_ADDRESS)
    if "row_index" not in fields:
        return F.expr(NULL_ROW_ADDRESS)
    block_id = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], ROW_BLOCK_BITS)
    )
    return F.struct(
        block_id.alias("stretch"),
        (metadata["row_index"] % 2**ROW_BLOCK_BITS).cast("int").alias("row"),
    )


def has_unique_row_addresses(df: DataFrame) -> bool:
    """Return whether every row has a non-null, unique address in ``place``."""
    has_invalid_addresses = F.expr(
        "count(*) > bitmap_count(bitmap_construct_agg(place.row)) AS crowded"
    )
    return (
        df.groupBy("place.stretch")
        .agg(has_invalid_addresses)
        .where("crowded")
        .isEmpty()
    )


def _write_block_decisions(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[dict]:
    block = pa.concat_batches(list(batches))
    decisions = block.drop_null()
    with publish_file(f"{folder}/{block['stretch'][0].as_py()}") as stream:
        stream.write(
            np.rec.fromarrays(
                [decisions[name].to_numpy() for name in DECISION_DTYPE.names],
                DECISION_DTYPE,
            ).tobytes()
        )
    yield {"stretch": block["stretch"][:1]}


def _read_block_decisions(folder: str, block_id: int, rows: pa.Array) -> pa.Array:
    with open_file(f"{folder}/{block_id}") as file:
        decisions = np.frombuffer(file.read(), DECISION_DTYPE)
    return pa.array(decisions["decision"].copy()).take(
        pc.index_in(rows, pa.array(decisions["row"].astype(np.int32)))
    )


def lookup_decision(
    address: Column, addresses: DataFrame, decisions: DataFrame
) -> Column:
    """Look up the bigint ``decision`` for ``address`` in ``decisions``, returning null if there is none.

    ``addresses`` lists the addresses of all rows and must satisfy :func:`has_unique_row_addresses`. A file is written
    for every block, so a missing file raises an error instead of being mistaken for rows without a decision.
    """
    folder = create_empty_dir(
        addresses.sparkSession, new_scratch_dir(addresses.sparkSession, "decisions")
    )
    blocks = addresses.select("place.stretch").distinct()
    entries = decisions.select("place.*", "decision").unionByName(
        blocks, allowMissingColumns=True
    )
    store(
        map_groups(
            entries,
            ["stretch"],
            partial(_write_block_decisions, folder=folder),
            "stretch bigint",
        ),
        "stretches",
    )

    def read_decisions(block_ids: pa.Array, rows: pa.Array) -> pa.Array:
        run_starts = np.flatnonzero(run_start_mask(block_ids.to_numpy())).tolist()
        runs = zip(run_starts, [*run_starts[1:], len(rows)])
        results = [
            _read_block_decisions(folder, block_ids[start].as_py(), rows[start:end])
            for start, end in runs
        ]
        return pa.chunked_array(results, pa.int64()).combine_chunks()

    return F.arrow_udf(read_decisions, "bigint")(address["stretch"], address["row"])
