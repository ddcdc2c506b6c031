"""Accounting for every landed record before a load: new, repeated, stored already, in conflict, or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.operators.conform import CONFORM_RIDES_SQL, CONSTRAINT_VIOLATIONS_SQL, RECORD_KEY, conform_with_text, flag_violations
from hailcast.schemas import RIDE_COLUMNS
from hailcast.session import checkpoint_dir
from hailcast.sources.exports import CSV_SCAN_SQL, DELIVERY_KEY, csv_scan

LANDING_ORDER = ["landed_at", "export_file", "line_no"]
GROUPS = ["added", "repeated", "unchanged", "conflicting", "rejected"]


def delivery_reconciliation(export_lines: DataFrame, rides: DataFrame) -> DataFrame:
    """One row per delivery, also one without records: its number of ``records`` and how many fall in each group.

    A valid record is ``unchanged`` or ``conflicting`` if its ride is stored with the same 18 values or others. Of the
    other records of a ride the first landed one would be ``added``, and the rest are ``repeated``.
    """
    checkpoint_dir(rides.sparkSession)
    flagged = flag_violations(conform_with_text(csv_scan(export_lines)))
    judged = flagged.select(*RECORD_KEY, F.struct(*RIDE_COLUMNS).alias("ride"), (F.size("reasons") > 0).alias("bad")).checkpoint()
    valid = judged.where("NOT bad").withColumn("id", F.col("ride.ride_id"))
    # Stored rides shrink to those that landed again before they meet the records.
    landed = valid.select(F.col("id").alias("ride_id")).distinct()
    stored = rides.join(landed, "ride_id", "left_semi").select(F.col("ride_id").alias("stored_id"), F.struct(*RIDE_COLUMNS).alias("stored"))
    first = valid.groupBy("id").agg(F.min(F.struct(*LANDING_ORDER)).alias("first"))
    compared = valid.join(first, "id").join(stored, F.col("id") == F.col("stored_id"), "left")
    group = (
        F.when(F.col("stored").isNotNull(), F.when(F.col("ride").eqNullSafe(F.col("stored")), "unchanged").otherwise("conflicting"))
        .when(F.struct(*LANDING_ORDER) == F.col("first"), "added").otherwise("repeated")
    )
    records = compared.select(*DELIVERY_KEY, group.alias("group")).union(judged.where("bad").select(*DELIVERY_KEY, F.lit("rejected")))
    every = export_lines.select(*DELIVERY_KEY, F.lit(None).cast("string").alias("group")).distinct()
    return records.union(every).groupBy(*DELIVERY_KEY).agg(F.count("group").alias("records"), *(F.count_if(F.col("group") == g).alias(g) for g in GROUPS))


DELIVERY_RECONCILIATION_SQL = f"""
WITH records AS ({CSV_SCAN_SQL}), conformed AS ({CONFORM_RIDES_SQL}),
bad AS (SELECT DISTINCT export_file, landed_at, line_no, true AS bad FROM ({CONSTRAINT_VIOLATIONS_SQL})),
judged AS (
  SELECT c.export_file, c.landed_at,
         CASE WHEN bad THEN 'rejected' WHEN s.ride_id IS NOT NULL THEN
              CASE WHEN {" AND ".join(f"c.{c} IS NOT DISTINCT FROM s.{c}" for c in RIDE_COLUMNS)} THEN 'unchanged' ELSE 'conflicting' END
              WHEN row_number() OVER (PARTITION BY c.ride_id, bad ORDER BY landed_at, export_file, line_no) = 1 THEN 'added' ELSE 'repeated' END AS kind
  FROM conformed c LEFT JOIN bad USING (export_file, landed_at, line_no) LEFT JOIN rides s ON c.ride_id = s.ride_id
)
SELECT e.export_file, e.landed_at, count(kind), {", ".join(f"count(*) FILTER (kind = '{g}')" for g in GROUPS)}
FROM (SELECT DISTINCT export_file, landed_at FROM ride_exports) e LEFT JOIN judged j ON e.export_file = j.export_file AND e.landed_at = j.landed_at
GROUP BY 1, 2
"""
