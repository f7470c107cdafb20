"""The monitoring job over the typed JSON-lines landing."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import landing
from cardpulse.plans.monitor import BoundedRun
from cardpulse.plans.outputs import write_table
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.session import new_run_dir
from cardpulse.sources import tables as T


def distinct_landed(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows, one per arrival_seq (a line landed twice is one line)."""
    return T.landing(spark, tables).dropDuplicates(["arrival_seq"])


def landing_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict and reason code of every distinct landed row."""
    return landing.validate(distinct_landed(spark, tables)).select(
        "arrival_seq", "valid", "reason_code"
    )


class LandingRun(BoundedRun):
    """A bounded run whose valid events come from the typed landing (its
    ``records`` are the validated landed rows)."""

    @cached_property
    def valid(self) -> DataFrame:
        return landing.as_valid_events(self.records)

    @cached_property
    def bodies(self) -> DataFrame:
        """Every landed row as JSON text, keyed like the valid events."""
        cols = [c for c in self.records.columns if c not in ("event_ts", "reason_code", "valid")]
        return self.records.select(
            F.lit(0).alias("partition"), F.col("arrival_seq").alias("offset"), F.to_json(F.struct(*cols)).alias("raw")
        )

    def with_raw(self, df: DataFrame, few: bool = False) -> DataFrame:
        return df.join(self.bodies, ["partition", "offset"])

    @cached_property
    def invalid(self) -> DataFrame:
        rejected = self.records.filter(~F.col("valid")).select(
            F.lit(0).alias("partition"), F.col("arrival_seq").alias("offset"), "reason_code"
        )
        return self.with_raw(rejected).select("partition", "offset", "raw", "reason_code")


def landing_run(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> LandingRun:
    return LandingRun(landing.validate(distinct_landed(spark, tables)), policy)


def run_landing_job(spark: SparkSession, tables: str, out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write processed rows, rejected rows with reason codes and alerts keyed
    by alert id below ``out``; returns the written alerts."""
    run = landing_run(spark, tables, policy)
    write_table(run.processed.select("event_id", "arrival_ts", "card", "event_ts", "amount", "country",
                                     "merchant_id", "channel", "status", "raw"), f"{out}/processed")
    rejected = run.dead_letters.select(
        F.col("offset").alias("arrival_seq"), "reason_code", "lag_seconds", "raw"
    )
    write_table(rejected, f"{out}/rejected")
    write_table(run.alerts, f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def landing_file_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts of the monitoring job run over the typed landing."""
    return run_landing_job(spark, tables, new_run_dir(spark, "landing-monitor"))


# Reference SQL (DuckDB dialect) of landing_validation over a view named
# payment_events; tests compare the Spark query with it.
LANDING_VALIDATION_SQL = """
WITH rows AS (SELECT DISTINCT ON (arrival_seq) * FROM payment_events),
checked AS (
    SELECT arrival_seq,
           coalesce(
               event_id IS NOT NULL AND key IS NOT NULL AND event_time IS NOT NULL
               AND customer_id IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL
               AND currency IS NOT NULL AND country IS NOT NULL AND channel IS NOT NULL
               AND status IS NOT NULL AND schema_version IS NOT NULL
               AND schema_version = '1.0' AND currency = 'PYG'
               AND channel IN ('POS', 'WEB', 'ATM') AND status IN ('APPROVED', 'PENDING', 'DECLINED')
               AND length(event_id) > 0 AND length(key) > 0 AND length(customer_id) > 0
               AND length(merchant_id) > 0 AND amount BETWEEN 0 AND 1000000000
               AND regexp_full_match(country, '[A-Z]{2}\\n?'),
               false) AS contract_ok,
           regexp_full_match(event_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}[Zz]')
               AND try_strptime(upper(event_time), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL AS time_ok
    FROM rows
)
SELECT arrival_seq,
       contract_ok AND coalesce(time_ok, false) AS valid,
       CASE WHEN NOT contract_ok THEN 'contrato_invalido'
            WHEN NOT coalesce(time_ok, false) THEN 'event_time_invalido' END AS reason_code
FROM checked
"""
