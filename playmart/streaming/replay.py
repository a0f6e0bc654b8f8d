"""Replay historical data through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from playmart import filesystem, scratch
from playmart.operators.joins import union_all
from playmart.session import in_background
from playmart.streaming.job import StreamJob, read_parquet_stream

NUM_DELIVERIES = 3

# Small row groups let many tasks read a delivery in parallel even when it has few files.
_FEED_OPTIONS = {
    **scratch.COMPACT_PARQUET_OPTIONS,
    "parquet.block.size": str(4 * 1024 * 1024),
}


def build_delivery_filters(
    dfs: Sequence[DataFrame], order_col: Column, count: int = NUM_DELIVERIES
) -> list[Column]:
    """Build range filters for deliveries of roughly equal size. `order_col` must be a non-null integer."""
    positions_df = union_all(df.select(order_col.alias("position")) for df in dfs)
    boundaries = positions_df.approxQuantile(
        "position", [i / count for i in range(1, count)], 0.01
    )
    above_boundary = [
        lit(True),
        *[order_col > int(boundary) for boundary in boundaries],
        lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in zip(above_boundary, above_boundary[1:])
    ]


def replay(
    job: StreamJob,
    dfs: Sequence[DataFrame],
    order_col: Column,
    num_deliveries: int = NUM_DELIVERIES,
    combine: Callable[..., DataFrame] = lambda stream_df: stream_df,
) -> DataFrame:
    """Replay DataFrames by `order_col` as Parquet file streams, which `combine` merges into the job's input."""
    spark = job.warehouse.spark
    filters = build_delivery_filters(dfs, order_col, num_deliveries)
    with scratch.temporary_folder(spark) as folder:
        sources = {f"{folder}/{i}": df for i, df in enumerate(dfs)}
        for path in sources:
            filesystem.make_folder(spark, f"{path}/landed")
        streams = [
            read_parquet_stream(spark, f"{path}/landed", df.schema)
            for path, df in sources.items()
        ]

        def stage_delivery(index: int) -> None:
            for path, df in sources.items():
                df.filter(filters[index]).write.options(**_FEED_OPTIONS).parquet(
                    f"{path}/waiting/{index}"
                )

        with in_background(
            spark, [partial(stage_delivery, i) for i in range(len(filters))]
        ) as staging_futures:

            def deliver(index: int) -> None:
                staging_futures[index].result()
                for path in sources:
                    filesystem.rename(
                        spark, f"{path}/waiting/{index}", f"{path}/landed/{index}"
                    )

            return run_deliveries(
                job,
                combine(*streams),
                [partial(deliver, i) for i in range(len(filters))],
            )


def run_deliveries(
    job: StreamJob, stream_df: DataFrame, deliveries: Sequence[Callable[[], object]]
) -> DataFrame:
    """Run each delivery callback and resume the job from its checkpoint to catch up. Return the final result."""
    with scratch.temporary_folder(job.warehouse.spark) as checkpoint:
        for deliver in deliveries:
            deliver()
            job.start(stream_df, checkpoint).awaitTermination()
    return job.result()
