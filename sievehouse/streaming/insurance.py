"""Streaming jobs for insurance deliveries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.functions.means import MEAN_STATE_SCHEMA, finalize_mean
from sievehouse.functions.times import hour_start
from sievehouse.operators.envelope import with_file_columns
from sievehouse.operators.joins import Lookup
from sievehouse.operators.line_classes import (
    ACCEPTED,
    RAGGED,
    count_lines,
    filter_by_line_class,
)
from sievehouse.operators.running import running_sum, with_preceding_aggregates
from sievehouse.plans import master
from sievehouse.plans.curation import derive_facts
from sievehouse.plans.deliveries import (
    classify_by_position,
    parse_insurance_records,
    text_field,
)
from sievehouse.plans.kpis import join_age_sums, count_state_names, sum_ages
from sievehouse.runtime.actions import (
    WriteMetrics,
    run_concurrently,
    collect_values_if_small,
)
from sievehouse.runtime.filesystem import exists
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import LINES
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.keyed_table import KeyedTable
from sievehouse.sources.streams import (
    FILES_PER_BATCH,
    list_batch_files,
    get_max_records_per_batch,
    stream_file_listing,
    stream_ticks,
)
from sievehouse.sources.text_files import read_listed_files
from sievehouse.streaming.runner import (
    BACKLOG,
    LIVE,
    Schedule,
    get_checkpoint_path,
    run_batches,
)

_RECORD_SCHEMA = "businessdate string, line_text string, file_path string"
_LOAD_LOG_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, n_accepted bigint, n_new bigint"
)
_MAX_DATES_IN_FILTER = 500

_DAILY_KEYS = ("businessdate", "statedesc", "protocol")
_DAILY_SCHEMA = f"businessdate date, statedesc string, protocol string, count_age bigint, {MEAN_STATE_SCHEMA}"


class FileLoader:
    """Cleanses files as they land and appends to three tables under ``output``.

    ``records`` holds the deduplicated accepted lines, each attributed to the first file that contained it.
    ``quarantine`` holds the ragged lines, and ``load_log`` has one row per file.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.records = BatchTable(spark, f"{output}/records", _RECORD_SCHEMA)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", LINES)
        self.load_log = BatchTable(spark, f"{output}/load_log", _LOAD_LOG_SCHEMA)

    def watch(
        self,
        landing_dir: str,
        schedule: Schedule = LIVE,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Load raw files, including empty ones, as they arrive under ``landing_dir``, and return the load log.

        Pending files are processed oldest first. A late-arriving file is ordered after any files already loaded.
        """

        def write_batch(_: DataFrame, batch_id: int) -> None:
            files = Lookup(
                list_batch_files(
                    self.spark, get_checkpoint_path(self.output), batch_id
                ),
                ["file_path"],
            )
            self._load(files, read_listed_files(files.rows), batch_id)

        run_batches(
            stream_file_listing(self.spark, landing_dir, files_per_batch),
            write_batch,
            self.output,
            schedule,
        )
        return self.load_log.read().drop("batch_id")

    def replay(
        self,
        listing: DataFrame,
        lines: DataFrame,
        schedule: Schedule = BACKLOG,
        min_batches: int = 3,
    ) -> DataFrame:
        """Load the files in a stored ``listing`` from a line table in arrival order, and return the load log.

        Files not picked up by an earlier run are split into batches with a bounded line count. Their lines are
        staged once, partitioned by batch, so each batch reads only its own. Lines from unlisted files are ignored.
        """
        staged = _StagedFiles(self.spark, f"{self.output}/staged")
        n_batches = staged.add(listing, lines, min_batches)

        def write_batch(_: DataFrame, batch_id: int) -> None:
            self._load(*staged.batch(batch_id), batch_id)

        if n_batches:
            run_batches(
                stream_ticks(self.spark, f"{staged.path}/ticks", n_batches),
                write_batch,
                self.output,
                schedule,
            )
        return self.load_log.read().drop("batch_id")

    def _load(self, files: Lookup, lines: DataFrame, batch_id: int) -> None:
        classified = classify_by_position(with_file_columns(lines, files))
        inserted, line_counts = run_concurrently(
            self.spark,
            lambda: self.records.append(
                self._never_seen(filter_by_line_class(classified, ACCEPTED), batch_id),
                batch_id,
            ),
            lambda: materialize(count_lines(classified, itemize=RAGGED)),
        )
        accepted_counts = filter_by_line_class(line_counts, ACCEPTED).select(
            "file_path", F.col("n_lines").alias("n_accepted")
        )
        new_counts = inserted.groupBy("file_path").agg(F.count("*").alias("n_new"))
        entries = (
            files.rows.join(accepted_counts, "file_path", "left")
            .join(new_counts, "file_path", "left")
            .fillna(0)
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                filter_by_line_class(line_counts, RAGGED), batch_id
            ),
            lambda: self.load_log.append(entries, batch_id),
        )

    def _never_seen(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct lines that are not yet in the table, sorted by date within partitions.

        Sorting enables data skipping by date in later batches. The remaining stored records are semi-joined to the
        batch's lines before the anti join, so a small batch never shuffles the table.
        """
        first_file = F.min(F.struct("landed_at", "file_path"))["file_path"].alias(
            "file_path"
        )
        incoming = accepted.groupBy(
            text_field("businessdate").alias("businessdate"), "line_text"
        ).agg(first_file)
        if batch_id > 0:
            incoming = materialize(incoming)
            existing = self.records.read(before=batch_id)
            dates = collect_values_if_small(
                incoming.select("businessdate").distinct(), _MAX_DATES_IN_FILTER
            )
            if dates is not None:
                existing = existing.filter(F.col("businessdate").isin(dates))
            incoming = incoming.join(
                existing.join(incoming, "line_text", "left_semi"),
                "line_text",
                "left_anti",
            )
        return incoming.sortWithinPartitions("businessdate")


class _StagedFiles:
    """Stores file-to-batch assignments and the files' lines, partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._plans = BatchTable(
            spark,
            f"{path}/files",
            "file_path string, landed_at timestamp_ntz, batch_no bigint",
        )

    def add(self, listing: DataFrame, lines: DataFrame, min_batches: int) -> int:
        """Stage any new files and return the total number of batches."""
        line_counts = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"))
        new_files = listing.select("file_path", "landed_at").join(
            self._plans.read(), "file_path", "left_anti"
        )
        # Weight each file by its line count plus one, so empty files also count toward the batch size.
        weight = (F.zeroifnull("n_lines") + 1).alias("weight")
        metrics = WriteMetrics(
            new_files.join(line_counts, "file_path", "left").select(
                *new_files.columns, weight
            ),
            total=F.col("weight"),
        )
        pending_files = materialize(metrics.rows)
        if total_weight := metrics.totals()["total"]:
            plan_no = len(self._plans.batch_ids())
            batch_weight = math.ceil(total_weight / min_batches)
            plan = materialize(
                self._cut(
                    pending_files,
                    min(batch_weight, get_max_records_per_batch(self.spark)),
                )
            )
            batch_lookup = Lookup(
                plan.select("file_path", "weight", "batch_no"),
                ["file_path"],
                weight="weight",
            )
            batched_lines = with_file_columns(lines, batch_lookup).drop("weight")
            write_parquet(
                batched_lines, f"{self.path}/lines/{plan_no}", partition_by=["batch_no"]
            )
            self._plans.append(plan, plan_no)
        return self._n_batches()

    def batch(self, batch_no: int) -> tuple[Lookup, DataFrame]:
        """Return a batch's files and their lines."""
        files = (
            self._plans.read()
            .filter(F.col("batch_no") == batch_no)
            .select("file_path", "landed_at")
        )
        partition_paths = (
            f"{self.path}/lines/{plan_no}/batch_no={batch_no}"
            for plan_no in self._plans.batch_ids()
        )
        existing_paths = [
            partition_path
            for partition_path in partition_paths
            if exists(self.spark, partition_path)
        ]
        return Lookup(files, ["file_path"]), self.spark.read.schema(LINES).parquet(
            *existing_paths
        )

    def _cut(self, pending_files: DataFrame, batch_weight: int) -> DataFrame:
        cumulative_weights = with_preceding_aggregates(
            pending_files.withColumn("queue", F.lit(0)),
            group_by=["queue"],
            block_by=[hour_start(F.col("landed_at"))],
            order_by=["landed_at", "file_path"],
            ahead=running_sum(F.col("weight")),
        )
        return cumulative_weights.withColumn(
            "batch_no", F.expr(f"ahead DIV {batch_weight:d}") + self._n_batches()
        )

    def _n_batches(self) -> int:
        return self._plans.read().select(F.zeroifnull(F.max("batch_no") + 1)).first()[0]


def track_daily_ages(
    lines: DataFrame, master_lines: DataFrame, output: str, schedule: Schedule = LIVE
) -> DataFrame:
    """Update ``daily_ages`` from a stream of insurance lines, and return the count and mean age per group.

    Master data is read once per run. Each batch is aggregated before the join, which a stream-static join
    couldn't do. Its sums are added to the table, which has one row per business date, state and protocol.
    """
    spark = lines.sparkSession
    table = KeyedTable(spark, f"{output}/daily_ages", _DAILY_SCHEMA, _DAILY_KEYS)
    master_records = master.split_by_filled_fields(master_lines)
    age_sums, state_name_counts = run_concurrently(
        spark,
        lambda: materialize(sum_ages(master.customers(master_records), "custnum")),
        lambda: materialize(count_state_names(master.states(master_records))),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(
            join_age_sums(
                derive_facts(parse_insurance_records(batch)),
                age_sums,
                state_name_counts,
                _DAILY_KEYS,
            ),
            batch_id,
        )

    run_batches(lines.select("line_text"), write_batch, output, schedule)
    return table.read().select(
        *_DAILY_KEYS, "count_age", finalize_mean().alias("avg_age")
    )
