"""Merging re-sent and corrected rides into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailcast.operators.conform import CONFORM_RIDES_SQL, CONSTRAINT_VIOLATIONS_SQL, RECORD_KEY, TEXT_PREFIX, conform_with_text, violation_reasons
from hailcast.plans.changes import change_rides, corrects, finish_changes, one_per_ride
from hailcast.plans.etl import append_new, table_paths
from hailcast.schemas import RIDE_COLUMNS
from hailcast.session import checkpoint_dir, stored
from hailcast.sources.exports import CSV_SCAN_SQL, csv_scan


def merge_ride_corrections(spark: SparkSession, export_lines: DataFrame, warehouse: str) -> dict[str, int]:
    """Let the latest valid record of every landed ride replace its stored row, or add the ride.

    Of several records the one with the latest ``landed_at`` counts, then the greatest file name and line
    number. Records that break a table rule go to the quarantine; a ride id in several records is no
    such case. Only date partitions that a changed ride leaves or enters are rewritten, and the
    rollup is repaired for those days. Merging the same deliveries again changes nothing.
    """
    checkpoint_dir(spark)
    finish_changes(spark, warehouse)
    checked = conform_with_text(csv_scan(export_lines)).withColumn("reasons", violation_reasons())
    flagged = stored(checked.select(*RECORD_KEY, *RIDE_COLUMNS, TEXT_PREFIX + "ride_id", "reasons"))
    rejected = flagged.where(F.size("reasons") > 0).select(*RECORD_KEY, F.col(TEXT_PREFIX + "ride_id").alias("ride_id"), F.explode("reasons").alias("reason"))
    _, quarantined = append_new(spark, rejected, table_paths(warehouse)["quarantine"], [*RECORD_KEY, "reason"], rejected.schema)
    valid = flagged.where(F.size("reasons") == 0).select(*RECORD_KEY, *RIDE_COLUMNS)
    return {"quarantined": quarantined} | change_rides(spark, warehouse, one_per_ride(valid, F.max_by), corrects)


# DuckDB statement for the stored rides after merging ``ride_exports`` into ``rides``.
MERGED_RIDES_SQL = f"""
WITH records AS ({CSV_SCAN_SQL}), conformed AS ({CONFORM_RIDES_SQL}),
broken AS (SELECT DISTINCT export_file, landed_at, line_no FROM ({CONSTRAINT_VIOLATIONS_SQL}) WHERE reason <> 'duplicate_key'),
latest AS (
  SELECT * FROM conformed ANTI JOIN broken USING (export_file, landed_at, line_no)
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY landed_at DESC, export_file DESC, line_no DESC) = 1
)
SELECT * FROM rides WHERE ride_id NOT IN (SELECT ride_id FROM latest)
UNION ALL SELECT {", ".join(RIDE_COLUMNS)} FROM latest
"""
