"""Watch the request stream: daily quality figures, and monthly drift against the training cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import bucketed_running_sum
from ..schema import KEY, PATIENT_SCHEMA
from ..session import materialize
from ..sources.tables import read_cohort, read_requests
from ..streaming import requests as R
from .exchange import INPUT_COLUMNS
from .streams import VALIDATED_REQUESTS_SQL

TEXT_COLUMNS = [f.name for f in PATIENT_SCHEMA.fields if f.name in R.CATEGORY_COLUMNS]
NUMBER_COLUMNS = [c for c in INPUT_COLUMNS if c not in TEXT_COLUMNS]
DELIVERIES_SCHEMA = "request_id long, day date, channel string, late boolean, violations array<string>, n_rows long"


def write_deliveries(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Rows of a micro-batch per request, in a folder of its own that a replay replaces."""
    late = F.col("received_at") >= F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    batch.groupBy("request_id").agg(
        F.first(F.to_date("submitted_at")).alias("day"), F.first("channel").alias("channel"), F.first(late).alias("late"),
        F.first("violations").alias("violations"), F.count(F.lit(1)).alias("n_rows"),
    ).write.mode("overwrite").parquet(f"{out_dir}/deliveries/batch={batch_id}")


def quality_by_day(deliveries: DataFrame) -> DataFrame:
    """Daily figures per channel from all deliveries so far; a late row changes the day it was submitted."""
    requests = materialize(deliveries.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in ("day", "channel", "late", "violations")], F.sum("n_rows").alias("n_rows")))
    keys = ["day", "channel"]
    faults = requests.select(*keys, F.explode("violations").alias("column")).groupBy(*keys, "column").count()
    top = faults.groupBy(*keys).agg(F.min_by("column", F.struct(-F.col("count"), "column")).alias("top_violation"))
    figures = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum(F.col("n_rows") - 1).alias("n_redelivered"),
        F.count_if("late").alias("n_late"), F.count_if(F.size("violations") > 0).alias("n_rejected"))
    same = F.col("f.day").eqNullSafe(F.col("t.day")) & F.col("f.channel").eqNullSafe(F.col("t.channel"))
    return figures.alias("f").join(top.alias("t"), same, "left").select("f.*", "top_violation")


def run_request_quality(spark: SparkSession, root: str, out_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Drain the request files that are new since the last run and return the corrected daily figures."""
    stream = R.validate(R.read_request_stream(spark, root))
    stream.writeStream.foreachBatch(lambda batch, batch_id: write_deliveries(batch, batch_id, out_dir)).option(
        "checkpointLocation", checkpoint or f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return quality_by_day(R.read_routed(spark, out_dir, "deliveries", DELIVERIES_SCHEMA))


def monitor_request_quality(spark: SparkSession, root: str) -> DataFrame:
    """Requests, redeliveries, late arrivals and rejections per day and channel, read as a stream."""
    return run_request_quality(spark, root, R.output_root(spark, "request-quality"))


def value_counts(rows: DataFrame, columns: list[str], kind: str, *keys: str) -> DataFrame:
    """(keys, feature, value, n): rows with each value of each column, nulls included."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])
    return rows.select(*keys, F.explode(values).alias("x")).groupBy(*keys, "x.feature", "x.value").agg(
        F.count(F.lit(1)).alias("n"))


def with_cohort_share(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Each requested value with the cohort's rows up to it (``c_upto``) and at it (``c``), found in one pass over both."""
    values = asked.select("feature", "value", F.lit(0).alias("c")).union(known.select("feature", "value", F.col("n").alias("c")))
    summed = materialize(values.where("value is not null").groupBy("feature", "value").agg(F.sum("c").alias("c")))
    upto = bucketed_running_sum(summed, ["feature"], "value", ["c"]).select("feature", "value", "c", F.col("cum_c").alias("c_upto"))
    return asked.join(upto, ["feature", "value"])


def monitor_request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each month's accepted requests and the cohort, column by column.

    Numbers and flags are compared by the largest gap of their cumulative
    shares, text by half the summed differences in share. Between two values
    of a month's requests only the cohort's share moves, and only upwards, so
    the gap peaks at a requested value or just below one. The cohort is
    counted once for all months.
    """
    accepted = R.validate(read_requests(spark, root)).where("accepted").withColumn(
        "month", F.trunc(F.to_date("submitted_at"), "month"))
    cohort = materialize(R.normalize_categories(read_cohort(spark, root)))
    keys, parts = ["month", "feature"], []
    for columns, kind in ((NUMBER_COLUMNS, "double"), (TEXT_COLUMNS, "string")):
        asked, known = materialize(value_counts(accepted, columns, kind, "month")), materialize(value_counts(cohort, columns, kind))
        filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        in_cohort = known.groupBy("feature").agg(F.sum("n").alias("n_cohort"), filled.alias("c_filled"))  # a row per column
        totals = asked.groupBy(*keys).agg(F.sum("n").alias("n_requests"), filled.alias("n_filled")).join(F.broadcast(in_cohort), "feature")
        share, cohort_share = (lambda x: F.try_divide(x, F.col("n_filled"))), (lambda x: F.try_divide(x, F.col("c_filled")))
        if kind == "double":
            running = bucketed_running_sum(asked.where("value is not null"), keys, "value", ["n"])
            values = with_cohort_share(running, known)
            at = F.abs(share(F.col("cum_n")) - cohort_share(F.col("c_upto")))
            below = F.abs(share(F.col("cum_n") - F.col("n")) - cohort_share(F.col("c_upto") - F.col("c")))
            drift = F.max(F.greatest(at, below))
        else:
            values = asked.join(known.withColumnRenamed("n", "c"), ["feature", "value"], "left")
            common = F.least(share(F.col("n")), cohort_share(F.coalesce("c", F.lit(0))))
            drift = 1 - F.sum(F.when(F.col("value").isNotNull(), common))
        drifts = values.join(totals, keys).groupBy(*keys).agg(drift.alias("drift"))
        parts.append(totals.join(drifts, keys, "left").select(
            *keys, "n_requests", (1 - F.col("n_filled") / F.col("n_requests")).alias("null_share"),
            (1 - F.try_divide(F.col("c_filled"), F.col("n_cohort"))).alias("cohort_null_share"),
            F.when((F.col("n_filled") > 0) & (F.col("c_filled") > 0), F.col("drift")).alias("drift")))
    return parts[0].union(parts[1])


# ================================================================ the same results in DuckDB SQL

MONITOR_REQUEST_QUALITY_SQL = "WITH " + VALIDATED_REQUESTS_SQL + """,
q AS (SELECT *, submitted_at::TIMESTAMP::DATE AS day FROM rv),
f AS (SELECT day, channel, count(*) AS n_requests, count(*) FILTER (WHERE received_at >= submitted_at + INTERVAL 1 HOUR) AS n_late,
             count(*) FILTER (WHERE len(violations) > 0) AS n_rejected FROM q GROUP BY ALL),
a AS (SELECT submitted_at::TIMESTAMP::DATE AS day, channel, count(*) AS n_rows FROM score_requests GROUP BY ALL),
v AS (SELECT day, channel, v, count(*) AS n FROM (SELECT day, channel, unnest(violations) AS v FROM q) GROUP BY ALL),
t AS (SELECT day, channel, v AS top_violation FROM v QUALIFY row_number() OVER (PARTITION BY day, channel ORDER BY n DESC, v) = 1)
SELECT day, channel, n_requests, n_rows - n_requests AS n_redelivered, n_late, n_rejected, top_violation
FROM f JOIN a USING (day, channel) LEFT JOIN t USING (day, channel)
"""


def _drift_sql(column: str) -> str:
    text = column in TEXT_COLUMNS
    value = f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))" if text else f"{column}::DOUBLE"
    gap = "sum(abs(coalesce(r.s, 0) - coalesce(k.s, 0))) / 2" if text else "max(abs(r.s - k.s))"
    share = (
        "(SELECT count(*) FILTER (WHERE x.value = u.value) / nullif(count(x.value), 0) AS s FROM {0} x WHERE {1})" if text
        else "(SELECT count(*) FILTER (WHERE x.value <= u.value) / nullif(count(x.value), 0) AS s FROM {0} x WHERE {1})")
    return f"""SELECT m.month, '{column}' AS feature, (SELECT count(*) FROM ra WHERE ra.month = m.month) AS n_requests,
  (SELECT avg(CASE WHEN {column} IS NULL THEN 1.0 ELSE 0.0 END) FROM ra WHERE ra.month = m.month) AS null_share,
  (SELECT avg(CASE WHEN {column} IS NULL THEN 1.0 ELSE 0.0 END) FROM p) AS cohort_null_share,
  (WITH a AS (SELECT month, {value} AS value FROM ra), b AS (SELECT {value} AS value FROM p),
        u AS (SELECT DISTINCT value FROM (SELECT value FROM a WHERE a.month = m.month UNION ALL SELECT value FROM b)
              WHERE value IS NOT NULL)
   SELECT {gap} FROM u, LATERAL {share.format('a', 'x.month = m.month')} r, LATERAL {share.format('b', 'true')} k) AS drift
FROM (SELECT DISTINCT month FROM ra) m"""


MONITOR_REQUEST_DRIFT_SQL = "WITH " + VALIDATED_REQUESTS_SQL + """,
ra AS (SELECT *, date_trunc('month', submitted_at::TIMESTAMP)::DATE AS month FROM rv WHERE len(violations) = 0),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients)
""" + "\nUNION ALL ".join(_drift_sql(c) for c in INPUT_COLUMNS)
