"""Keep the desk and allocation marts current as trades land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ..plans import trading as T
from ..plans.desk_mart import PnlMarts
from .batches import file_stream, run_batches, table_source

TRADE_BOOK_SCHEMA = StructType([*T.TRADE_SCHEMA, StructField("booked_at", TimestampNTZType())])


class PnlMartStream(PnlMarts):
    """Each micro-batch adds its trades to the stored sums and refreshes the mart rows that they touch."""

    def run(self, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
            until_caught_up: bool = True):
        stream = file_stream(self.spark, source_dir, TRADE_BOOK_SCHEMA, glob, max_files_per_trigger)
        return run_batches(stream, self.apply, f"{self.root}/_checkpoint", until_caught_up)


def pnl_mart_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..session import read_table, work_dir
    job = PnlMartStream(spark, work_dir(spark, "pnl_mart_stream"),
                        T.stage_stock_prices(read_table(spark, tables_dir, "stock_quotes")),
                        T.stage_fx_rates(read_table(spark, tables_dir, "fx_quotes")),
                        T.stage_weights(read_table(spark, tables_dir, "desk_targets")))
    job.run(*table_source(spark, tables_dir, "trade_book"))
    return job.desk_mart()
