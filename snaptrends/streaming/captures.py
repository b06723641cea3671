"""Capture-document streams: counters parsed as pages arrive, and streaming ingest."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snaptrends.functions.text import ntz_literal
from snaptrends.operators import extract
from snaptrends.operators.captures import DEFAULT_LAYOUT, CaptureLayout, capture_runs
from snaptrends.operators.ingest import ingest_batch
from snaptrends.operators.windows import DAY
from snaptrends.schemas import CAPTURES, LISTING_STATS
from snaptrends.sources.layered import LayeredStore
from snaptrends.streaming.state import RunTable, batch_runs

PAGE_ROWS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("category_pos", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("supply", T.IntegerType()),
    T.StructField("demand", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
])
STAGED = T.StructType(CAPTURES.fields + [T.StructField("body_hash", T.LongType())])


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_capture_observations(spark: SparkSession, capture_stream: DataFrame, crawl_runs: DataFrame,
                               state_dir: str, checkpoint: str, categories: Sequence[int] | None = None,
                               layout: CaptureLayout = DEFAULT_LAYOUT, available_now: bool = True) -> StreamingQuery:
    """Parse listing pages as capture documents stream in, keeping the first valid row per listing and run.

    Valid page rows are merged into ``<state_dir>/page_rows`` keyed by (run, page,
    row); each batch re-picks the first row in visiting order for the runs it
    touched, so a page arriving after pages of later runs still lands in place.
    """
    rows_table = RunTable(spark, f"{state_dir}/page_rows", PAGE_ROWS)
    observations = RunTable(spark, f"{state_dir}/observations", LISTING_STATS)
    stored_runs = crawl_runs.select("run_id")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        docs = batch.join(stored_runs, "run_id", "left_anti")
        runs = batch_runs(docs)
        if not runs:
            return
        valid = extract.listing_row_candidates(docs, categories, layout).where(F.col("reject").isNull())
        rows_table.merge(valid.select(*PAGE_ROWS.fieldNames()), ["run_id", "url", "row_no"], runs)
        observations.replace(extract.first_valid_rows(rows_table.read(runs).withColumn("reject", F.lit(None))))

    return _start(capture_stream, handle, checkpoint, available_now)


def capture_observations(spark: SparkSession, state_dir: str) -> DataFrame:
    return RunTable(spark, f"{state_dir}/observations", LISTING_STATS).read().select(
        "listing_id", "run_id", "supply", "demand")


def start_ingest_stream(spark: SparkSession, capture_stream: DataFrame, store: LayeredStore, state_dir: str,
                        checkpoint: str, categories: Sequence[int] | None = None,
                        layout: CaptureLayout = DEFAULT_LAYOUT, available_now: bool = True,
                        delay: dt.timedelta = DAY) -> StreamingQuery:
    """Ingest capture runs as their documents arrive, in run order, each once it is settled.

    Nothing in a run's documents tells that all have arrived, and a fetch that failed may
    succeed in a later run.  So a run counts as settled when a document of a run started more
    than ``delay`` after it has arrived, like a watermark.  Documents are merged into
    ``<state_dir>/captures`` and parsed only when their run is ingested.  Call
    :func:`flush_ingest` once the input is known to be finished to ingest the rest.  The store
    then equals that of :func:`~snaptrends.operators.ingest.ingest_batch` over the same
    documents, unless some arrived later than ``delay``.
    """
    staged = RunTable(spark, f"{state_dir}/captures", STAGED)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        runs = batch_runs(batch)
        if not runs:
            return
        keyed = batch.withColumn("body_hash", F.xxhash64(F.coalesce("body", F.lit("\u0000null"))))
        staged.merge(keyed.dropDuplicates(["run_id", "url", "body_hash"]), ["run_id", "url", "body_hash"], runs)
        ingest_settled(spark, store, staged.read().drop("body_hash"), delay, categories, layout)

    return _start(capture_stream, handle, checkpoint, available_now)


def ingest_settled(spark: SparkSession, store: LayeredStore, staged: DataFrame, delay: dt.timedelta = DAY,
                   categories: Sequence[int] | None = None, layout: CaptureLayout = DEFAULT_LAYOUT,
                   everything: bool = False) -> None:
    """Ingest the pending runs started more than ``delay`` before the newest document, or all of them."""
    pending = capture_runs(staged, store.registered_runs()).orderBy("run_id").collect()
    if not pending:
        return
    newest = staged.agg(F.max("taken_at")).first()[0]
    ready = list(itertools.takewhile(lambda run: everything or run.taken_at < newest - delay, pending))
    if ready:
        # Detail pages and metadata may lie in neighbouring runs, stored or still pending.
        near = staged.where(F.col("taken_at") >= ntz_literal(min(run.taken_at for run in ready) - delay))
        ingest_batch(spark, store, near, categories, layout=layout, only=[run.run_id for run in ready])


def flush_ingest(spark: SparkSession, store: LayeredStore, state_dir: str, delay: dt.timedelta = DAY,
                 categories: Sequence[int] | None = None, layout: CaptureLayout = DEFAULT_LAYOUT) -> None:
    """Ingest every staged run that is still pending (use when the input has ended)."""
    staged = RunTable(spark, f"{state_dir}/captures", STAGED).read().drop("body_hash")
    ingest_settled(spark, store, staged, delay, categories, layout, everything=True)
