"""The incremental customer load as a Structured Streaming query.

Staged change files land in a folder, and a change batch may be spread over several files that
arrive in different micro-batches. So arriving rows are first kept beside the stream's checkpoint, and
a batch is applied only once it is complete: when a higher batch id has arrived, or the input has
ended. Batches go through the same all-or-nothing merge as in the batch job, in ascending order.

The dimension's commits record which batches were applied, so a restarted stream neither repeats nor
skips one. Rows that arrive for a batch already processed can't take effect any more; the dimension's
log then has a row with status ``late`` for that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.merge import BATCH_SCHEMA, BatchRejected, handle_batch, last_processed_batch, waiting_batches
from strata.sources.catalog import TableStore


def merge_change_stream(
    spark: SparkSession,
    store: TableStore,
    layer: str,
    name: str,
    landing_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    schema: str = BATCH_SCHEMA,
    input_ended: bool = True,
) -> DataFrame:
    """Read all change files available in ``landing_dir`` as a stream, merge the complete batches
    into ``layer.name``, and return the dimension.

    With ``input_ended`` false, more files may follow in a later call: the highest batch then waits
    for them. Rows without a batch id are ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    kept = f"{checkpoint_location}/arrived"

    def batch_ids(rows: DataFrame) -> list[int]:
        ids = rows.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().orderBy("batch_id")
        return [int(r[0]) for r in ids.collect()]

    def apply_complete(all_arrived: bool) -> None:
        rows = spark.read.schema(f"{schema}, epoch bigint").parquet(kept).drop("epoch")
        done = last_processed_batch(store, layer, name)
        # Earlier batches are complete; the highest may still grow.
        ids = [b for b in waiting_batches(store, layer, name, rows) if done is None or b > done]
        for b in ids if all_arrived else ids[:-1]:
            try:
                handle_batch(store, layer, name, rows, b)
            except BatchRejected:
                pass

    def keep_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        done = last_processed_batch(store, layer, name)
        if done is not None:
            noted = {(r["properties"].get("batch_id"), r["properties"].get("epoch")) for r in store.history(layer, name)}
            for b in batch_ids(rows.where(F.col("batch_id") <= done)):
                if (b, epoch_id) not in noted:
                    reason = "rows arrived after the batch was processed"
                    store.mark(layer, name, {"batch_id": b, "status": "late", "reason": reason, "epoch": epoch_id})
        # A replayed micro-batch writes the same folder again.
        rows.write.mode("overwrite").parquet(f"{kept}/epoch={epoch_id}")
        apply_complete(False)

    query = (
        stream.writeStream.foreachBatch(keep_micro_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    folder = spark._jvm.org.apache.hadoop.fs.Path(kept)
    if input_ended and folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        apply_complete(True)
    return store.read(layer, name)
